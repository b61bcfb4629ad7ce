"""Quiz rows that carry another name than the student's export row, and their correction.

Students are matched with quiz rows by course and e-mail alone, so that a
misspelt or differently encoded name is found instead of dropping the student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.keys import lower_key, nfc
from scorewright.operators.combine import export_students, join_roster_export, roster_students
from scorewright.operators.joins import written
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

STUDENT = ["course_id", "sid", "email", "first_name", "last_name"]


def known_students(roster: DataFrame, assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Students found in roster and export, with the roster's e-mail and the export's names."""
    return join_roster_export(roster_students(roster), export_students(assignments, policy)).select(*STUDENT)


def _names_differ():
    return (F.col("quiz_first_name") != F.col("first_name")) | (F.col("quiz_last_name") != F.col("last_name"))


def misnamed_students(students: DataFrame, quizzes: DataFrame) -> DataFrame:
    """One row per student and differing pair of names on quiz rows with the student's e-mail.

    ``n_quizzes`` counts the files with those names; ``encoding_only`` says that
    the names are the same text in another Unicode form; ``is_graded`` that
    the student has a quiz row under the export's names, and so a grade.
    """
    rows = quizzes.select("course_id", "source_file", lower_key("email").alias("email"),
                          F.col("first_name").alias("quiz_first_name"), F.col("last_name").alias("quiz_last_name"))
    # Few students are misnamed, so that only their rows are grouped, and looked up among all others.
    found = written(students.join(rows, ["course_id", "email"]).where(_names_differ()).groupBy(
        *STUDENT, "quiz_first_name", "quiz_last_name").agg(F.count_distinct("source_file").alias("n_quizzes")))
    well_named = quizzes.select("course_id", F.lower("email").alias("email"), "first_name", "last_name")
    graded = found.join(well_named, ["course_id", "email", "first_name", "last_name"], "left_semi").select(
        "course_id", "sid", F.lit(True).alias("_graded")).distinct()
    same_text = [nfc(f"quiz_{c}") == nfc(c) for c in ("first_name", "last_name")]
    return found.join(graded, ["course_id", "sid"], "left").select(
        *STUDENT, "quiz_first_name", "quiz_last_name", "n_quizzes", (same_text[0] & same_text[1]).alias("encoding_only"),
        F.coalesce("_graded", F.lit(False)).alias("is_graded"))


def corrected_quizzes(students: DataFrame, quizzes: DataFrame) -> DataFrame:
    """Every quiz row; misnamed ones get their student's e-mail and names.

    Rows whose e-mail several students of the course share stay as they are,
    since it can't tell whose they are.
    """
    owners = students.where("email IS NOT NULL").groupBy("course_id", "email").agg(
        F.count("*").alias("_sharing"), *(F.first(c).alias(f"_{c}") for c in ("first_name", "last_name"))).where("_sharing = 1")
    owners = owners.select(F.col("course_id").alias("_course"), F.col("email").alias("_email"), "_first_name", "_last_name")
    joined = quizzes.join(owners, (F.col("course_id") == F.col("_course")) & (lower_key("email") == F.col("_email")), "left")
    wrong = (F.col("first_name") != F.col("_first_name")) | (F.col("last_name") != F.col("_last_name"))
    return joined.select(*(F.when(wrong, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in ("email", "first_name", "last_name") else F.col(c)
                           for c in quizzes.columns))
