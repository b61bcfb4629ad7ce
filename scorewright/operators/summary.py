"""Per-course summaries of graded and raw tables.

Each summary aggregates first (partial aggregation runs map-side, so a large
course is pre-reduced in every task) and only then reshapes the handful of
result columns into one row per item with ``inline`` over an array of
structs, which is a generator, not a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.keys import lower_key
from scorewright.policy import DEFAULT_POLICY, GradingPolicy


def to_long(df: DataFrame, keep: Sequence[str], rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Turn fixed columns of each row into several rows (one per dict in ``rows``)."""
    structs = [F.struct(*[v.alias(k) for k, v in r.items()]) for r in rows]
    return df.select(*keep, F.inline(F.array(*structs)))


def course_grade_summary(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per course: students, mean final score, count per letter and ungraded."""
    letters = [label for _, label in policy.letter_scale] + [policy.lowest_letter]
    aggs = [F.count(F.lit(1)).alias("n_students"), F.avg("final_score").alias("mean_final")]
    aggs += [F.count(F.when(F.col("final_grade") == lit, 1)).alias(f"n_{lit.lower()}") for lit in letters]
    aggs.append(F.count(F.when(F.col("final_grade").isNull(), 1)).alias("n_ungraded"))
    return graded.groupBy("course_id").agg(*aggs)


def mean_by_grade_section(graded: DataFrame) -> DataFrame:
    """Mean final score by course, letter and section (graded rows with a letter)."""
    return (graded.where(F.col("final_grade").isNotNull())
            .groupBy("course_id", "final_grade", "section")
            .agg(F.avg("final_score").alias("mean_final_score")))


def count_by_grade_section(graded: DataFrame) -> DataFrame:
    """Number of students by course, letter and section (graded rows with a letter)."""
    return (graded.where(F.col("final_grade").isNotNull())
            .groupBy("course_id", "final_grade", "section")
            .agg(F.count(F.lit(1)).alias("n")))


def distinct_sections(graded: DataFrame) -> DataFrame:
    """Distinct sections among a course's graded students (0, a missing section, counts)."""
    return graded.groupBy("course_id").agg(F.count_distinct("section").alias("n_sections"))


def quiz_means(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Mean points of each quiz per course beside the quiz maximum."""
    agg = graded.groupBy("course_id").agg(
        *[F.avg(q).alias(q) for q in policy.quiz_items()])
    rows = [{"quiz_no": F.lit(n).cast(T.IntegerType()), "mean_points": F.col(f"quiz_{n}"),
             "max_points": F.lit(m).cast(T.IntegerType())}
            for n, m in enumerate(policy.quiz_max_points, start=1)]
    return to_long(agg, ["course_id"], rows)


def item_means(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Mean points of every homework and exam per course beside the item's maximum."""
    items = policy.graded_items()
    aggs = []
    for i in items:
        aggs += [F.avg(i).alias(f"{i}__mean"), F.max(f"{i}_max_points").alias(f"{i}__max")]
    agg = graded.groupBy("course_id").agg(*aggs)
    rows = [{"item": F.lit(i), "mean_points": F.col(f"{i}__mean"),
             "max_points": F.col(f"{i}__max").cast(T.IntegerType())} for i in items]
    return to_long(agg, ["course_id"], rows)


def item_catalog(assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every course's assessed items with kind, number and maximum points.

    Homework and exam maxima are the largest value of the item's maximum
    column among the course's export rows; quiz maxima come from the policy.
    """
    items = policy.graded_items()
    agg = assignments.groupBy("course_id").agg(*[F.max(f"{i}_max_points").alias(i) for i in items])
    rows = []
    for kind, names in (("homework", policy.homework_items()), ("exam", policy.exam_items())):
        for n, i in enumerate(names, start=1):
            rows.append({"item": F.lit(i), "kind": F.lit(kind), "item_no": F.lit(n),
                         "max_points": F.col(i).cast(T.IntegerType())})
    for n, m in enumerate(policy.quiz_max_points, start=1):
        rows.append({"item": F.lit(f"quiz_{n}"), "kind": F.lit("quiz"), "item_no": F.lit(n),
                     "max_points": F.lit(m).cast(T.IntegerType())})
    return to_long(agg, ["course_id"], rows)


def section_enrollment(roster: DataFrame) -> DataFrame:
    """Distinct students per course section, after key clean-up; a student in two sections counts in both."""
    keyed = roster.select("course_id", "section", lower_key("netid").alias("netid")) \
        .where(F.col("netid").isNotNull() & F.col("section").isNotNull())
    return keyed.groupBy("course_id", "section").agg(F.count_distinct("netid").alias("n_students"))


def homework_trend(assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Mean share of the maximum on each homework, per course, over distinct export rows."""
    rows = assignments.distinct()
    aggs = []
    for h in policy.homework_items():
        ok = F.col(h).isNotNull() & (F.col(f"{h}_max_points") > 0)
        aggs += [F.count(F.when(ok, 1)).alias(f"{h}__n"),
                 F.avg(F.when(ok, F.col(h) / F.col(f"{h}_max_points"))).alias(f"{h}__mean")]
    agg = rows.groupBy("course_id").agg(*aggs)
    out = [{"homework_no": F.lit(n), "n_graded": F.col(f"{h}__n"), "mean_ratio": F.col(f"{h}__mean")}
           for n, h in enumerate(policy.homework_items(), start=1)]
    return to_long(agg, ["course_id"], out)


def completion_rates(roster: DataFrame, assignments: DataFrame,
                     policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Share of enrolled students who handed in each homework and exam, per course.

    Handed-in flags are aggregated per (course, sid) before the join, and the
    join is on the student key, so a large course is spread over all tasks.
    """
    items = policy.graded_items()
    enrolled = roster.select("course_id", lower_key("netid").alias("netid")) \
        .where(F.col("netid").isNotNull()).distinct()
    flags = assignments.groupBy("course_id", F.lower("sid").alias("sid")).agg(
        *[F.max(F.when(F.col(i).isNotNull(), 1).otherwise(0)).alias(i) for i in items])
    joined = enrolled.join(flags, (enrolled.course_id == flags.course_id) & (enrolled.netid == flags.sid), "left") \
        .select(enrolled.course_id, *[F.coalesce(flags[i], F.lit(0)).alias(i) for i in items])
    agg = joined.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_enrolled"), *[F.sum(i).cast(T.LongType()).alias(i) for i in items])
    out = [{"item": F.lit(i), "n_enrolled": F.col("n_enrolled"), "n_submitted": F.col(i),
            "rate": F.col(i) / F.col("n_enrolled")} for i in items]
    return to_long(agg, ["course_id"], out)


def grade_distribution_by_term(graded: DataFrame, offerings: DataFrame) -> DataFrame:
    """Letter counts and shares per subject and term (graded students with a letter).

    Students are counted per course first (partial aggregation), then the
    per-course counts meet the course table, which is broadcast after a size
    check; shares come from a window over the small per-term table.
    """
    from pyspark.sql import Window

    from scorewright.operators.joins import attach_small

    per_course = graded.where(F.col("final_grade").isNotNull()) \
        .groupBy("course_id", "final_grade").agg(F.count(F.lit(1)).alias("_n"))
    terms = attach_small(per_course, offerings.select("course_id", "subject", "term"), ["course_id"])
    counts = terms.groupBy("subject", "term", "final_grade").agg(F.sum("_n").cast(T.LongType()).alias("n_students"))
    total = Window.partitionBy("subject", "term")
    return counts.withColumn("share", F.col("n_students") / F.sum("n_students").over(total))


def section_gap_report(graded: DataFrame) -> DataFrame:
    """Per course section: its mean final score against the course's mean and spread.

    ``gap`` is the section mean minus the course mean; ``flagged`` marks
    sections more than one (sample) standard deviation of the course's
    student scores away from the course mean.
    """
    scored = graded.where(F.col("final_score").isNotNull())
    sections = scored.groupBy("course_id", "section").agg(
        F.count(F.lit(1)).alias("n_students"), F.avg("final_score").alias("section_mean"))
    course = scored.groupBy("course_id").agg(
        F.avg("final_score").alias("course_mean"), F.stddev_samp("final_score").alias("course_sd"))
    out = sections.join(course, "course_id")
    gap = F.col("section_mean") - F.col("course_mean")
    return out.select("course_id", "section", "n_students", "section_mean", "course_mean", "course_sd",
                      gap.alias("gap"), F.coalesce(F.abs(gap) > F.col("course_sd"), F.lit(False)).alias("flagged"))


def quiz_difficulty(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per course and quiz: share of students at the maximum or above, share below half, mean ratio."""
    aggs = [F.count(F.lit(1)).alias("n_students")]
    for n, m in enumerate(policy.quiz_max_points, start=1):
        q = F.col(f"quiz_{n}")
        aggs += [F.avg(F.when(q >= m, 1.0).otherwise(0.0)).alias(f"q{n}__full"),
                 F.avg(F.when(q < F.lit(m / 2.0), 1.0).otherwise(0.0)).alias(f"q{n}__low"),
                 F.avg(q / F.lit(float(m))).alias(f"q{n}__ratio")]
    agg = graded.groupBy("course_id").agg(*aggs)
    rows = [{"quiz_no": F.lit(n), "max_points": F.lit(m), "n_students": F.col("n_students"),
             "share_full": F.col(f"q{n}__full"), "share_below_half": F.col(f"q{n}__low"),
             "mean_ratio": F.col(f"q{n}__ratio")} for n, m in enumerate(policy.quiz_max_points, start=1)]
    return to_long(agg, ["course_id"], rows)
