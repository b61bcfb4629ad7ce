"""The grading job: roster, homework/exam export and quiz files in, one graded row per student out.

The plan is three scans, one quiz aggregation and two joins on student keys,
followed by row-wise scoring projections.  No step groups by course alone, so
a course holding a large share of all students is spread over every task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.combine import (
    assignment_columns,
    combine_students,
    export_students,
    join_roster_export,
    quiz_rows,
    roster_students,
)
from scorewright.operators.scoring import score_all
from scorewright.policy import DEFAULT_POLICY, GradingPolicy


def graded_columns(policy: GradingPolicy = DEFAULT_POLICY) -> list[str]:
    """Column order of the graded table."""
    return [
        "course_id", "sid", "first_name", "last_name", "email", "section",
        *assignment_columns(policy), *policy.quiz_items(),
        *[f"{e}_score" for e in policy.exam_items()],
        "total_homework", "average_homework", "homework_score",
        "quiz_score", "total_quizzes", "average_quiz_scores",
        "final_score", "ceiling_score", "final_grade",
    ]


def grade_course(roster: DataFrame, assignments: DataFrame, quizzes: DataFrame,
                 policy: GradingPolicy = DEFAULT_POLICY, tolerant: bool = False) -> DataFrame:
    """One graded row per student and course (lazy; nothing runs until an action).

    Students must appear in all three sources.  Roster login and e-mail lose
    all white space and are lower-cased; the export's sid and the quiz e-mail
    are lower-cased only; names compare byte for byte.  ``tolerant`` relaxes
    the keys (see :func:`combine_students`).
    """
    combined = combine_students(roster, assignments, quizzes, policy, tolerant=tolerant)
    return score_all(combined, policy).select(*graded_columns(policy))


@dataclass
class Stage:
    name: str
    frame: DataFrame


def grading_stages(roster: DataFrame, assignments: DataFrame, quizzes: DataFrame,
                   policy: GradingPolicy = DEFAULT_POLICY) -> list[Stage]:
    """The job's intermediate tables, in order, to show where students are lost."""
    students = roster_students(roster)
    export = export_students(assignments, policy)
    quiz_keys = quiz_rows(quizzes, policy).where(F.col("email").isNotNull()) \
        .select("course_id", "email", "first_name", "last_name").distinct()
    return [
        Stage("roster_rows", roster),
        Stage("export_rows", assignments),
        Stage("quiz_rows", quizzes),
        Stage("roster_students", students),
        Stage("quiz_students", quiz_keys),
        Stage("combined", join_roster_export(students, export)),
        Stage("graded", grade_course(roster, assignments, quizzes, policy)),
    ]


def stage_counts(stages: list[Stage]) -> DataFrame:
    """One row per stage with its row count, as a single Spark job.

    Each stage is counted by its own aggregation and the one-row results are
    combined with ``unionByName``; no rows travel to the driver besides the
    final counts.
    """
    parts = [
        s.frame.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(s.name).alias("stage"), "n_rows")
        for s in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
