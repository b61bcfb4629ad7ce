"""Due times of homework and exams, and submission timing against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.keys import lower_key
from scorewright.functions.timeutil import add_days_utc, add_months_utc
from scorewright.operators.joins import attach_small
from scorewright.operators.summary import to_long
from scorewright.policy import DEFAULT_POLICY, GradingPolicy


def due_time(spark: SparkSession, item: str, first_homework_at: Column, first_exam_at: Column) -> Column:
    """Due time of one item: homework n weekly from the first, exam n monthly from the first."""
    kind, n = item.rsplit("_", 1)
    n = int(n)
    if kind == "homework":
        return add_days_utc(spark, first_homework_at, 7 * (n - 1))
    if kind == "exam":
        return add_months_utc(spark, first_exam_at, n - 1)
    raise ValueError(f"no schedule for {item!r}")


def submission_schedule(offerings: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per course offering and item with its due time."""
    spark = offerings.sparkSession
    fh, fe = F.col("first_homework_at"), F.col("first_exam_at")
    rows = [{"item": F.lit(i), "due_at": due_time(spark, i, fh, fe)} for i in policy.graded_items()]
    return to_long(offerings, ["course_id"], rows)


def attach_item_constants(roster: DataFrame, assignments: DataFrame, offerings: DataFrame,
                          policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every roster student with each item's maximum points and due time.

    The per-course constants (one row per course) are joined to the students
    on ``course_id``, broadcast after a size check, so a large course is not
    gathered in one task.
    """
    spark = roster.sparkSession
    items = policy.graded_items()
    students = roster.select("course_id", lower_key("netid").alias("netid")) \
        .where(F.col("netid").isNotNull()).distinct()
    maxima = assignments.groupBy("course_id").agg(*[F.max(f"{i}_max_points").alias(f"{i}__max") for i in items])
    fh, fe = F.col("first_homework_at"), F.col("first_exam_at")
    due = offerings.select("course_id", *[due_time(spark, i, fh, fe).alias(f"{i}__due") for i in items])
    consts = maxima.join(due, "course_id", "full")
    joined = attach_small(students, consts, ["course_id"], "left")
    rows = [{"item": F.lit(i), "max_points": F.col(f"{i}__max").cast(T.IntegerType()),
             "due_at": F.col(f"{i}__due")} for i in items]
    return to_long(joined, ["course_id", "netid"], rows)


def late_submission_counts(assignments: DataFrame, offerings: DataFrame,
                           policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Submissions and late submissions per course and item (a submission at the due time is on time)."""
    spark = assignments.sparkSession
    items = policy.graded_items()
    fh, fe = F.col("first_homework_at"), F.col("first_exam_at")
    rows = attach_small(assignments.distinct(),
                        offerings.select("course_id", "first_homework_at", "first_exam_at"), ["course_id"])
    aggs = []
    for i in items:
        ts = F.col(f"{i}_submitted_at")
        aggs += [F.count(ts).alias(f"{i}__n"),
                 F.count(F.when(ts > due_time(spark, i, fh, fe), 1)).alias(f"{i}__late")]
    agg = rows.groupBy("course_id").agg(*aggs)
    out = [{"item": F.lit(i), "n_submitted": F.col(f"{i}__n"), "n_late": F.col(f"{i}__late")} for i in items]
    return to_long(agg, ["course_id"], out)
