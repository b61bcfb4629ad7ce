"""Chart statistics of a graded table, and the analysis report that produces them all.

Each function takes the graded table (one row per student and course) and
returns the small table a chart draws.  :func:`analysis_report` writes every
statistic as its own table and lists what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators import quantiles, scoring, stats, summary
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

SCORE_COLUMNS = ["homework_score", "quiz_score", "exam_1_score", "exam_2_score", "exam_3_score", "final_score"]


def with_letter(graded: DataFrame) -> DataFrame:
    return graded.where(F.col("final_grade").isNotNull() & F.col("final_score").isNotNull())


def item_points(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Every quiz, homework and exam value in long form, and the items' maxima."""
    items = policy.quiz_items() + policy.graded_items()
    return stats.long_points(graded, items), stats.item_maxima(graded, policy, items)


def score_histogram(graded: DataFrame) -> DataFrame:
    return stats.histogram(graded, ["course_id"], "final_score", bins=20)


def score_density(graded: DataFrame) -> DataFrame:
    kde = stats.kernel_density(graded, ["course_id"], "final_score", grid_points=200, cut=0.0)
    scaled = F.col("density") * F.col("_n") * (F.col("_max") - F.col("_min")) / F.lit(20.0)
    return kde.select("course_id", "i", "x", "density", scaled.alias("scaled"))


def item_density(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    items = policy.quiz_items() + policy.homework_items()
    kde = stats.kernel_density(stats.long_points(graded, items), ["course_id", "item"], "points",
                               grid_points=200, cut=3.0, about=stats.item_maxima(graded, policy, items))
    return kde.select("course_id", "item", "i", "x", "density", "max_points")


def box_by_grade(graded: DataFrame) -> DataFrame:
    return quantiles.box_summary(with_letter(graded), ["course_id", "final_grade"], "final_score")


def box_by_grade_outliers(graded: DataFrame) -> DataFrame:
    return quantiles.box_outliers(with_letter(graded), ["course_id", "final_grade"], "final_score",
                                  ["sid", "final_score"])


def box_by_item(graded: DataFrame, approximate: bool = False) -> DataFrame:
    points, maxima = item_points(graded)
    return quantiles.box_summary(points, ["course_id", "item"], "points", approximate=approximate) \
        .join(maxima, ["course_id", "item"])


def box_by_item_outliers(graded: DataFrame) -> DataFrame:
    points, _ = item_points(graded)
    return quantiles.box_outliers(points, ["course_id", "item"], "points", ["sid", "points"])


def score_quantiles_approx(graded: DataFrame) -> DataFrame:
    return quantiles.approx_quantiles(graded, ["course_id"], "final_score", [0.1, 0.25, 0.5, 0.75, 0.9],
                                      ["p10", "p25", "p50", "p75", "p90"])


def correlation_matrix(graded: DataFrame) -> DataFrame:
    return stats.correlation_matrix(graded, ["course_id"], SCORE_COLUMNS)


def linear_fit(graded: DataFrame) -> DataFrame:
    return stats.linear_fit(graded, ["course_id"], "quiz_score", "final_score")


def linear_fit_band(graded: DataFrame, n_boot: int = 1000, seed: int = 11111) -> DataFrame:
    return stats.bootstrap_fit_band(graded, ["course_id"], "quiz_score", "final_score", row_key="sid",
                                    n_boot=n_boot, seed=seed)


def report_statistics() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Every statistic the analysis notebook charts, by name."""
    return {
        "count_by_grade_section": summary.count_by_grade_section,
        "mean_by_grade_section": summary.mean_by_grade_section,
        "distinct_sections": summary.distinct_sections,
        "course_grade_summary": summary.course_grade_summary,
        "score_components": scoring.score_components,
        "score_histogram": score_histogram,
        "score_density": score_density,
        "box_by_grade": box_by_grade,
        "box_by_grade_outliers": box_by_grade_outliers,
        "box_by_item": box_by_item,
        "box_by_item_outliers": box_by_item_outliers,
        "item_density": item_density,
        "item_means": summary.item_means,
        "quiz_means": summary.quiz_means,
        "correlation_matrix": correlation_matrix,
        "linear_fit": linear_fit,
        "linear_fit_band": linear_fit_band,
    }


def analysis_report(graded: DataFrame, out_dir: str) -> DataFrame:
    """Write every chart statistic as a table below ``out_dir``; list them with their row counts.

    ``graded`` should be a stored table (each statistic scans it again).
    """
    from scorewright.sources import sinks

    spark = graded.sparkSession
    written = []
    for name, fn in report_statistics().items():
        path = sinks.publish(fn(graded), f"{out_dir.rstrip('/')}/{name}")
        written.append((name, path))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("statistic"), "n_rows", F.lit(path).alias("path"))
             for name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_rows", F.col("n_rows").cast(T.LongType()))
