"""Scoring operators: exam, homework and quiz scores, the weighted final score and the letter.

All of them are projections over one row per student (``withColumns``), so
they add no exchange and stay inside whole-stage code generation.  They return
one row per input row; nothing is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.scoring import (
    ceiling_percent,
    family_sum,
    letter_grade,
    ratio,
    weighted_sum,
    zero_if_null,
)
from scorewright.policy import DEFAULT_POLICY, MEAN_OF_RATIOS, GradingPolicy

SCORE_COLUMNS = [
    "exam_1_score", "exam_2_score", "exam_3_score", "total_homework", "average_homework",
    "homework_score", "quiz_score", "total_quizzes", "average_quiz_scores", "final_score",
    "ceiling_score", "final_grade",
]


def exam_score_columns(policy: GradingPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """``exam_n_score`` = points / maximum; null points count 0, a 0 or null maximum gives null."""
    return {f"{e}_score": ratio(zero_if_null(e), F.col(f"{e}_max_points")) for e in policy.exam_items()}


def homework_score_columns(policy: GradingPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Expressions of ``total_homework``, ``average_homework`` and ``homework_score``."""
    items = policy.homework_items()
    points = [zero_if_null(c).cast(T.DoubleType()) for c in items]
    maxima = [zero_if_null(f"{c}_max_points") for c in items]
    pts_sum, max_sum = family_sum(points), family_sum(maxima)
    total = F.when(max_sum == 0, F.lit(0.0)).otherwise(pts_sum / max_sum)
    if policy.homework_average == MEAN_OF_RATIOS:
        ratios = [F.coalesce(ratio(p, m), F.lit(0.0)) for p, m in zip(points, maxima)]
        average = family_sum(ratios) / F.lit(len(items))
    else:
        average = total / F.lit(len(items))
    return {"total_homework": total, "average_homework": average, "homework_score": F.greatest(total, average)}


def quiz_score_columns(policy: GradingPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Expressions of ``total_quizzes``, ``average_quiz_scores`` and ``quiz_score``."""
    grades = [zero_if_null(q) for q in policy.quiz_items()]
    total = family_sum(grades).cast(T.DoubleType()) / F.lit(float(policy.quiz_total_max))
    average = family_sum(
        [g.cast(T.DoubleType()) / F.lit(float(m)) for g, m in zip(grades, policy.quiz_max_points)]
    ) / F.lit(float(policy.n_quizzes))
    return {"total_quizzes": total, "average_quiz_scores": average, "quiz_score": F.greatest(total, average)}


def letter_columns(policy: GradingPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Expressions of ``final_score``, ``ceiling_score`` and ``final_grade`` from the component scores."""
    final = final_score_expr(policy)
    ceiling = ceiling_percent(final, policy.round_digits)
    return {"final_score": final, "ceiling_score": ceiling, "final_grade": letter_grade(ceiling, policy)}


def _check_quizzes(df: DataFrame, policy: GradingPolicy) -> None:
    quizzes = policy.quiz_items()
    present = sorted(c for c in df.columns if c.startswith("quiz_") and c[5:].isdigit())
    if sorted(quizzes) != present:
        raise ValueError(f"quiz columns {present} do not match the policy's {quizzes}")


def exam_scores(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add each exam's share of its maximum."""
    return df.withColumns(exam_score_columns(policy))


def homework_scores(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Homework total, "average" and score.

    ``total_homework`` = sum of points / sum of maxima (0 when the maxima sum
    to 0).  ``average_homework`` is, by default, that total divided by the
    number of homeworks; with ``mean_of_ratios`` it is the mean of the
    per-homework ratios (a 0 or null maximum gives a ratio of 0).
    ``homework_score`` is the larger of the two.  Null points and maxima count
    as 0; scores are not capped, so extra credit can exceed 1.
    """
    return df.withColumns(homework_score_columns(policy))


def quiz_scores(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Quiz total, mean of quiz ratios and the better of the two.

    ``total_quizzes`` = sum of grades / sum of the quiz maxima;
    ``average_quiz_scores`` = mean over the quizzes of grade / maximum.  Null
    grades count as 0.  The quiz columns must match the policy's quizzes.
    """
    _check_quizzes(df, policy)
    return df.withColumns(quiz_score_columns(policy))


def final_score_expr(policy: GradingPolicy = DEFAULT_POLICY):
    terms = [(f"{e}_score", w) for e, w in zip(policy.exam_items(), policy.exam_weights)]
    terms += [("quiz_score", policy.quiz_weight), ("homework_score", policy.homework_weight)]
    return weighted_sum(terms)


def letter_grades(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Weighted final score, its ceiling percentage and the letter.

    The weighted terms are added left to right in doubles; the ceiling is
    taken on ``100 * final_score`` (optionally rounded first, see the
    policy), and the letter comes from the ceiling.  A null term gives a null
    score, a null ceiling and a null letter, never an F.
    """
    return df.withColumns(letter_columns(policy))


def score_all(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Exam, homework and quiz scores, then the final score and letter.

    Two projections: the component scores (independent of each other), then
    the weighted total, ceiling and letter.  Each expression repeats its
    inputs instead of reading a column added in the same step, so the plan is
    built with two analyses; the operations, and so the doubles, are the same.
    """
    _check_quizzes(df, policy)
    parts = {**exam_score_columns(policy), **homework_score_columns(policy), **quiz_score_columns(policy)}
    return df.withColumns(parts).withColumns(letter_columns(policy))


def score_components(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each student's five weighted contributions to the final score."""
    parts = {
        f"{e}_part": F.col(f"{e}_score") * F.lit(float(w))
        for e, w in zip(policy.exam_items(), policy.exam_weights)
    }
    parts["quiz_part"] = F.col("quiz_score") * F.lit(float(policy.quiz_weight))
    parts["homework_part"] = F.col("homework_score") * F.lit(float(policy.homework_weight))
    return df.select("course_id", "sid", *[v.alias(k) for k, v in parts.items()])
