"""Graded results for publication, without anything that leads back to a student."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.scoring import ceiling_percent, letter_grade
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

# Students that every published combination of course and section stands for, at least.
SMALLEST_GROUP = 10


def published_sections(graded: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``course_id``, ``section`` and whether the section is ``shown``, for the courses large enough to publish.

    Sections with fewer than ``smallest`` students are hidden.  Where those
    hidden are together fewer than that, the smallest other section (of equal
    ones the lowest number) is hidden with them.
    """
    sections = graded.groupBy("course_id", "section").agg(F.count("*").alias("students"))
    course = Window.partitionBy("course_id")
    small = F.col("students") < smallest
    hidden = F.coalesce(F.sum(F.when(small, F.col("students"))).over(course), F.lit(0))
    next_smallest = F.row_number().over(course.orderBy(small, "students", "section")) == 1
    return (sections.withColumn("in_course", F.sum("students").over(course))
            .withColumn("shown", ~small & ~(hidden.between(1, smallest - 1) & next_smallest))
            .where(F.col("in_course") >= smallest).select("course_id", "section", "shown"))


def anonymous_release(graded: DataFrame, smallest: int = SMALLEST_GROUP, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row of letters per graded student of a published course; a null section is a hidden one.

    Each component's letter is what its score would give as the final score.
    Rows are sorted by what they show and by nothing else, so their order
    tells no more than they do.
    """
    scores = {"homework": "homework_score", "quiz": "quiz_score", **{e: f"{e}_score" for e in policy.exam_items()}}
    letters = [letter_grade(ceiling_percent(s, policy.round_digits), policy).alias(f"{name}_grade") for name, s in scores.items()]
    sections = published_sections(graded, smallest).withColumnsRenamed({"course_id": "its_course", "section": "its_section"})
    same = (F.col("course_id") == F.col("its_course")) & F.col("section").eqNullSafe(F.col("its_section"))
    released = graded.join(sections, same).select("course_id", F.when(F.col("shown"), F.col("section")).alias("section"), *letters, "final_grade")
    return released.orderBy(*released.columns)
