"""scorewright: course assessment analytics on Apache Spark.

Loads rosters, homework/exam exports and quiz files, reconciles them into one
record per student, grades them by a configurable policy and describes the
results with distributed statistics.  Every operator takes and returns Spark
DataFrames.
"""

from scorewright.policy import DEFAULT_POLICY, GradingPolicy

__all__ = ["DEFAULT_POLICY", "GradingPolicy"]
__version__ = "0.1.0"
