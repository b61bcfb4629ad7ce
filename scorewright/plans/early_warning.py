"""Predicting final scores at the first exam, from what earlier terms taught."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.keys import quiz_number
from scorewright.functions.scoring import ceiling_percent, letter_grade, ratio, zero_if_null
from scorewright.operators.combine import combine_students
from scorewright.operators.regression import fit_linear
from scorewright.plans.grading import grade_course
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

# What is known at the first exam.
HOMEWORKS, QUIZZES, EXAMS = 6, 2, 1


def _mean(columns: list[Column]) -> Column:
    return sum(columns[1:], columns[0]) / F.lit(float(len(columns)))


def early_features(policy: GradingPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Shares of the maximum in early work, none of them null.

    Missing work counts 0.  An excused exam (maximum 0) counts as much as the
    student's homeworks and quizzes do on average.
    """
    homeworks = {f"{h}_share": F.coalesce(ratio(zero_if_null(h), f"{h}_max_points"), F.lit(0.0)) for h in policy.homework_items()[:HOMEWORKS]}
    quizzes = {f"{q}_share": zero_if_null(q) / F.lit(float(m)) for q, m in list(zip(policy.quiz_items(), policy.quiz_max_points))[:QUIZZES]}
    usual = _mean([_mean(list(homeworks.values())), _mean(list(quizzes.values()))])
    exams = {f"{e}_share": F.coalesce(ratio(zero_if_null(e), f"{e}_max_points"), usual) for e in policy.exam_items()[:EXAMS]}
    points = sum((zero_if_null(h) for h in policy.homework_items()[:HOMEWORKS]), F.lit(0.0))
    maxima = sum((zero_if_null(f"{h}_max_points") for h in policy.homework_items()[:HOMEWORKS]), F.lit(0))
    return {**homeworks, **quizzes, **exams, "homework_so_far": F.coalesce(ratio(points, maxima), F.lit(0.0))}


def without_later_work(assignments: DataFrame, quizzes: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """The inputs as if nothing after the first exam had been graded; no row is left out."""
    later = [*policy.homework_items()[HOMEWORKS:], *policy.exam_items()[EXAMS:]]
    emptied = {c: F.lit(None).cast(assignments.schema[c].dataType) for item in later for c in (item, f"{item}_max_points")}
    return assignments.withColumns(emptied), quizzes.withColumn("grade", F.when(quiz_number("source_file") <= QUIZZES, F.col("grade")))


def early_warning(roster: DataFrame, assignments: DataFrame, quizzes: DataFrame, offerings: DataFrame,
                  policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """``predicted_score`` and ``predicted_grade`` of every student who would be graded in the current term.

    The current term is that of the latest first homework.  A line through
    the final scores of all other terms' students is fitted to the shares that
    they had reached by their first exam; later work of the current term
    plays no part.  Without graded students in other terms there are no rows.
    """
    current = F.col("term") == offerings.where("term IS NOT NULL").agg(F.max(F.struct("first_homework_at", "term"))["term"]).scalar()

    def of(courses: DataFrame, *inputs: DataFrame) -> list[DataFrame]:
        return [rows.join(courses.select("course_id"), "course_id", "left_semi") for rows in inputs]

    features = early_features(policy)
    past = grade_course(*of(offerings.where(~current), roster, assignments, quizzes), policy)
    model = fit_linear(past.select("final_score", *(c.alias(name) for name, c in features.items())), list(features), "final_score")
    students = combine_students(*of(offerings.where(current), roster, *without_later_work(assignments, quizzes, policy)), policy)
    early = students.select("course_id", "sid", *(c.alias(name) for name, c in features.items()))
    if model is None:
        predicted = early.where("false").withColumn("predicted_score", F.lit(0.0))
    else:
        predicted = early.withColumn("predicted_score", model.predicted())
    return predicted.select("course_id", "sid", "predicted_score", letter_grade(
        ceiling_percent("predicted_score", policy.round_digits), policy).alias("predicted_grade"))
