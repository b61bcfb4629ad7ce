"""Load-side shaping and the join of roster, export and quizzes.

The three sources are keyed differently: the roster by login id, the
homework/exam export by ``sid`` (the login in lower case) and the quiz files
by e-mail and names.  These operators bring each to one row per student and
join them on high-cardinality student keys, so no course, however large,
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.keys import (
    checked_quiz_number,
    lower_key,
    tolerant_name,
    upper_key,
)
from scorewright.operators.columns import fill_numeric_nulls
from scorewright.policy import DEFAULT_POLICY, GradingPolicy


def assignment_columns(policy: GradingPolicy = DEFAULT_POLICY) -> list[str]:
    """Points and maximum of every homework and exam, in export order."""
    cols: list[str] = []
    for item in policy.graded_items():
        cols += [item, f"{item}_max_points"]
    return cols


def load_roster(roster: DataFrame) -> DataFrame:
    """Registrar keys for joining: white space removed from login and e-mail, upper case.

    One row per input row; ``id`` and ``name`` are dropped.
    """
    return roster.select(
        "course_id",
        "section",
        upper_key("email_address").alias("email"),
        upper_key("netid").alias("netid"),
    )


def load_assignments(assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Keys, points and maxima of the export; submission times are dropped.

    Points stay doubles so that ``55.0`` and ``55.5`` are both kept, and each
    homework is paired with its own maximum by number.
    """
    keep = ["course_id", "first_name", "last_name", "sid"] + assignment_columns(policy)
    missing = [c for c in keep if c not in assignments.columns]
    if missing:
        raise ValueError(f"export lacks columns {missing}")
    return assignments.select(*keep)


def quiz_rows(quizzes: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stacked quiz rows with the quiz number; a file outside the policy's quizzes fails the job."""
    return quizzes.select(
        "course_id",
        F.lower("email").alias("email"),
        "first_name",
        "last_name",
        checked_quiz_number("source_file", policy.n_quizzes).alias("quiz_no"),
        "grade",
    )


def pivot_quizzes(rows: DataFrame, policy: GradingPolicy = DEFAULT_POLICY,
                  keys: tuple[str, ...] = ("course_id", "email", "first_name", "last_name")) -> DataFrame:
    """One row per student key with one column per quiz: the best grade, null when missed.

    A single hash aggregation with one conditional ``max`` per quiz; the
    partial aggregation runs before the shuffle, so repeated rows collapse
    map-side.
    """
    aggs = [
        F.max(F.when(F.col("quiz_no") == n, F.col("grade"))).cast(T.IntegerType()).alias(f"quiz_{n}")
        for n in range(1, policy.n_quizzes + 1)
    ]
    return rows.groupBy(*keys).agg(*aggs)


def load_quizzes(quizzes: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merge the stacked quiz files into one row per (course, e-mail, first, last name)."""
    return pivot_quizzes(quiz_rows(quizzes, policy), policy)


def roster_students(roster: DataFrame) -> DataFrame:
    """Distinct students per course: login and e-mail in join form, smallest section.

    Rows without a login cannot be keyed and are left out.
    """
    norm = roster.select(
        "course_id",
        lower_key("netid").alias("netid"),
        lower_key("email_address").alias("email"),
        "section",
    ).where(F.col("netid").isNotNull())
    return norm.groupBy("course_id", "netid").agg(
        F.min("email").alias("email"), F.min("section").alias("section")
    )


def export_students(assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY,
                    tolerant: bool = False, latest: tuple[str, ...] = ()) -> DataFrame:
    """One export row per (course, sid): exact repeats collapse, sid is lower-cased.

    When a student has differing rows, the first in ascending order of names,
    then points and maxima (nulls first) is kept, so reruns agree.  This is
    one aggregation: the minimum of a struct of the row's values, which
    collapses copies map-side and needs a single shuffle on the student key.
    ``latest`` names further columns, of which the largest value is kept.
    """
    if tolerant:
        sid = lower_key("sid")
        first, last = tolerant_name("first_name"), tolerant_name("last_name")
    else:
        sid, first, last = F.lower("sid"), F.col("first_name"), F.col("last_name")
    values = assignment_columns(policy)
    rows = assignments.select(
        "course_id", sid.alias("sid"), first.alias("first_name"), last.alias("last_name"), *values, *latest)
    picked = rows.groupBy("course_id", "sid").agg(
        F.min(F.struct("first_name", "last_name", *values)).alias("_r"), *(F.max(c).alias(c) for c in latest))
    return picked.select("course_id", "sid", *[F.col(f"_r.{c}").alias(c) for c in ["first_name", "last_name", *values]], *latest)


def join_roster_export(students: DataFrame, export: DataFrame) -> DataFrame:
    """Inner join of roster students and export rows on course and login."""
    return students.join(
        export, (students.course_id == export.course_id) & (students.netid == export.sid), "inner"
    ).select(export["*"], students.email, students.section)


def combine_students(roster: DataFrame, assignments: DataFrame, quizzes: DataFrame,
                     policy: GradingPolicy = DEFAULT_POLICY, tolerant: bool = False) -> DataFrame:
    """One row per student found in roster, export and quiz files; null numbers set to 0.

    ``tolerant`` strips white space from every key and compares names in NFC
    form, so padded ids, padded e-mails and differently encoded names match.
    """
    students = roster_students(roster)
    export = export_students(assignments, policy, tolerant=tolerant)
    rows = quiz_rows(quizzes, policy)
    if tolerant:
        rows = rows.withColumn("email", lower_key("email")) \
            .withColumn("first_name", tolerant_name("first_name")) \
            .withColumn("last_name", tolerant_name("last_name"))
    quiz = pivot_quizzes(rows, policy)
    joined = join_roster_export(students, export)
    keys = ["course_id", "first_name", "last_name", "email"]
    combined = joined.join(quiz, keys, "inner")
    cols = ["course_id", "sid", "first_name", "last_name", "email", "section",
            *assignment_columns(policy), *policy.quiz_items()]
    return fill_numeric_nulls(combined.select(*cols))


def student_lookup(df: DataFrame, sid: str, key: str = "sid") -> DataFrame:
    """Rows whose key equals ``sid`` exactly (case and spaces matter)."""
    return df.where(F.col(key) == F.lit(sid))
