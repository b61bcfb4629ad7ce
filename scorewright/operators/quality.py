"""Data-quality operators: who is dropped, which quiz rows match nobody, duplicates, quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.keys import quiz_number, strip_whitespace
from scorewright.operators.combine import export_students, join_roster_export, roster_students
from scorewright.policy import DEFAULT_POLICY, GradingPolicy


def dropped_students(roster: DataFrame, assignments: DataFrame, graded: DataFrame,
                     policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Roster students without a grade and why.

    ``no_export_row``: no export row for the course and login;
    ``no_quiz_match``: no quiz row with the student's e-mail and the export's names.
    """
    students = roster_students(roster)
    export = export_students(assignments, policy).select("course_id", "sid", "first_name", "last_name")
    keyed = students.join(export, (students.course_id == export.course_id) & (students.netid == export.sid), "left") \
        .select(students.course_id, students.netid, students.email, export.sid, export.first_name, export.last_name)
    done = graded.select("course_id", F.col("sid").alias("netid"))
    missing = keyed.join(done, ["course_id", "netid"], "left_anti")
    reason = F.when(F.col("sid").isNull(), F.lit("no_export_row")).otherwise(F.lit("no_quiz_match"))
    return missing.select("course_id", "netid", reason.alias("reason"), "email", "first_name", "last_name")


def unmatched_quiz_rows(roster: DataFrame, assignments: DataFrame, quizzes: DataFrame,
                        policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Quiz rows (as read, repeats kept) that belong to no student joined from roster and export."""
    students = join_roster_export(roster_students(roster), export_students(assignments, policy)) \
        .select("course_id", "first_name", "last_name", "email").distinct()
    rows = quizzes.withColumn("_email", F.lower("email"))
    cond = ((rows.course_id == students.course_id) & (rows.first_name == students.first_name)
            & (rows.last_name == students.last_name) & (rows._email == students.email))
    return rows.join(students, cond, "left_anti").select(
        "course_id", "source_file", quiz_number("source_file").alias("quiz_no"),
        "last_name", "first_name", "email", "grade")


def duplicate_quiz_grades(quizzes: DataFrame) -> DataFrame:
    """Student keys seen more than once in one quiz file, with the grade that is kept (the highest)."""
    keyed = quizzes.select("course_id", quiz_number("source_file").alias("quiz_no"),
                           F.lower("email").alias("email"), "first_name", "last_name", "grade")
    return (keyed.groupBy("course_id", "quiz_no", "email", "first_name", "last_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("grade").alias("n_grades"),
                 F.max("grade").alias("kept_grade"))
            .where(F.col("n_rows") > 1))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_whitespace(c) == "")


def valid_item(c: str, policy: GradingPolicy = DEFAULT_POLICY) -> Column:
    return F.col(c).isin(*policy.graded_items())


@dataclass(frozen=True)
class Rule:
    table: str
    reason: str
    invalid: Column


def quarantine_rules(policy: GradingPolicy = DEFAULT_POLICY) -> list[Rule]:
    """The validity rules of the raw inputs: a row breaking one cannot be keyed or read."""
    quiz_ok = F.coalesce(quiz_number("source_file").between(1, policy.n_quizzes), F.lit(False))
    return [
        Rule("roster", "roster_no_netid", _blank("netid")),
        Rule("roster", "roster_no_email", _blank("email_address")),
        Rule("assignment_grades", "export_no_sid", _blank("sid")),
        Rule("quiz_grades", "quiz_no_email", _blank("email")),
        Rule("quiz_grades", "quiz_bad_file", ~quiz_ok),
        Rule("grade_events", "event_bad_item", ~F.coalesce(valid_item("item", policy), F.lit(False))),
    ]


def invalid_rows(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Rows of ``df`` breaking a rule of ``table``: one output row per row and broken rule.

    Output columns: table_name, reason and the row itself as JSON text.
    """
    mine = [r for r in rules if r.table == table]
    if not mine:
        return df.sparkSession.createDataFrame([], "table_name string, reason string, row string")
    reasons = F.filter(F.array(*[F.when(r.invalid, F.lit(r.reason)) for r in mine]), lambda x: x.isNotNull())
    return (df.select(F.to_json(F.struct(*df.columns)).alias("row"), reasons.alias("_reasons"))
            .where(F.size("_reasons") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_reasons").alias("reason"), "row"))


def valid_rows(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Rows of ``df`` breaking none of ``table``'s rules, to pass on."""
    bad = [r.invalid for r in rules if r.table == table]
    if not bad:
        return df
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    return df.where(~F.coalesce(any_bad, F.lit(False)))


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
