"""Exact and approximate quantiles per group, and box-plot summaries.

Exact quantiles need order statistics.  Collecting a group's values into one
task (what ``percentile`` does) fails when one course holds a large share of
all rows, so ranks are computed in blocks instead, for groups of every size:

1. values are counted per (group, value), which collapses repeats map-side;
2. the counts are range-partitioned by group and value; each partition is a
   block of about as many values as the others, however they are spread;
3. block totals (a small table) give each block's rank offset;
4. a running sum inside each block gives every distinct value its rank range;
5. only the few values holding a wanted rank are kept and interpolated.

The blocks are written once, so reruns and retried tasks agree on them.
Approximate quantiles use ``percentile_approx`` (a mergeable sketch).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators.joins import attach_small, written

QUARTILES = (0.25, 0.5, 0.75)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, _cnt) over non-null values; repeats collapse before the shuffle."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))


def ranked_values(df: DataFrame, keys: Sequence[str], value: str,
                  n_blocks: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rank range of every distinct value within its group.

    Returns ``(ranked, groups, blocks)``: ``ranked`` has keys, value,
    ``_cnt``, ``_blk`` and the 0-based rank range ``[_start, _end)`` of the
    value; ``groups`` has keys and ``n``; ``blocks`` has keys, ``_blk``,
    ``_offset`` and ``_total`` (a small table).  ``n_blocks`` is the number of
    range partitions, by default the session's number of shuffle partitions.
    """
    keys = list(keys)
    by_range = [*([n_blocks] if n_blocks else []), *keys, value]
    counts = written(value_counts(df, keys, value).repartitionByRange(*by_range).withColumn("_blk", F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(counts.groupBy(*keys, "_blk").agg(F.sum("_cnt").alias("_total"))
                     .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))))
    groups = blocks.groupBy(*keys).agg(F.sum("_total").alias("n"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("_local_end", F.sum("_cnt").over(inside))
              .join(blocks.drop("_total"), [*keys, "_blk"])
              .withColumn("_end", F.col("_offset") + F.col("_local_end"))
              .withColumn("_start", F.col("_end") - F.col("_cnt")))
    return ranked.select(*keys, value, "_cnt", "_blk", "_start", "_end"), groups, blocks


def _prob_name(p: float) -> str:
    return f"q{p:g}".replace(".", "_")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, n_blocks: int | None = None) -> DataFrame:
    """Per group: ``n`` and each quantile, interpolating linearly at position p*(n-1)."""
    keys = list(keys)
    names = list(names or [_prob_name(p) for p in probs])
    ranked, groups, blocks = ranked_values(df, keys, value, n_blocks)
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1).cast(T.DoubleType())
        targets.append(F.struct(F.lit(i).alias("_q"), F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi"),
                                (pos - F.floor(pos)).alias("_frac")))
    wanted = groups.select(*keys, "n", F.inline(F.array(*targets)))
    ranks = wanted.select(*keys, "_q", F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    # Locate the block holding each wanted rank (small joins), then look the
    # value up inside that block only.
    located = ranks.join(blocks, keys).where(
        (F.col("_offset") <= F.col("_rank")) & (F.col("_rank") < F.col("_offset") + F.col("_total"))) \
        .select(*keys, "_blk", "_q", "_rank")
    hits = attach_small(ranked, located, [*keys, "_blk"]) \
        .where((F.col("_start") <= F.col("_rank")) & (F.col("_rank") < F.col("_end"))) \
        .select(*keys, "_q", "_rank", F.col(value).cast(T.DoubleType()).alias("_v"))
    at = wanted.join(hits.withColumnRenamed("_rank", "_lo").withColumnRenamed("_v", "_vlo"), [*keys, "_q", "_lo"]) \
        .join(hits.withColumnRenamed("_rank", "_hi").withColumnRenamed("_v", "_vhi"), [*keys, "_q", "_hi"])
    at = at.withColumn("_val", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    return at.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_q") == i, F.col("_val"))).alias(nm) for i, nm in enumerate(names)])


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``n`` and approximate quantiles (rank error at most n / accuracy)."""
    names = list(names or [_prob_name(p) for p in probs])
    q = F.percentile_approx(F.col(value).cast(T.DoubleType()), [float(p) for p in probs], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_qs"))
    return agg.select(*keys, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])


def _fences(quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("_lo_f", F.col("q1") - F.lit(1.5) * iqr) \
        .withColumn("_hi_f", F.col("q3") + F.lit(1.5) * iqr)


def box_from_quartiles(df: DataFrame, keys: Sequence[str], value: str, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts given per-group ``n``, ``q1``, ``median``, ``q3``.

    The low whisker is the smallest value at least ``q1 - 1.5 iqr`` but never
    above ``q1``; the high whisker mirrors it.  Values below ``q1 - 1.5 iqr``
    or above ``q3 + 1.5 iqr`` are exactly those outside the whiskers.
    """
    keys = list(keys)
    fenced = _fences(quartiles)
    vc = value_counts(df, keys, value)
    v = F.col(value).cast(T.DoubleType())
    j = attach_small(vc, fenced.select(*keys, "_lo_f", "_hi_f"), keys)
    edges = j.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo_f"), v)).alias("_wlo"),
        F.max(F.when(v <= F.col("_hi_f"), v)).alias("_whi"),
        F.sum(F.when((v < F.col("_lo_f")) | (v > F.col("_hi_f")), F.col("_cnt")).otherwise(0))
        .cast(T.LongType()).alias("n_outliers"))
    out = fenced.join(edges, keys)
    return out.select(
        *keys, F.col("n").cast(T.LongType()).alias("n"), "q1", "median", "q3",
        F.least(F.coalesce("_wlo", "q1"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.coalesce("_whi", "q3"), F.col("q3")).alias("whisker_hi"),
        "n_outliers")


def box_summary(df: DataFrame, keys: Sequence[str], value: str, approximate: bool = False,
                n_blocks: int | None = None) -> DataFrame:
    """Box-plot summary per group: n, q1, median, q3, whiskers and number of outliers."""
    names = ["q1", "median", "q3"]
    if approximate:
        quartiles = approx_quantiles(df, keys, value, QUARTILES, names)
    else:
        quartiles = exact_quantiles(df, keys, value, QUARTILES, names, n_blocks)
    return box_from_quartiles(df, keys, value, quartiles)


def box_outliers(df: DataFrame, keys: Sequence[str], value: str, row_cols: Sequence[str],
                 n_blocks: int | None = None) -> DataFrame:
    """Rows whose value lies outside their group's whiskers (exact quartiles)."""
    keys = list(keys)
    quartiles = exact_quantiles(df, keys, value, QUARTILES, ["q1", "median", "q3"], n_blocks)
    fenced = _fences(quartiles).select(*keys, "_lo_f", "_hi_f")
    v: Column = F.col(value).cast(T.DoubleType())
    return (attach_small(df.where(F.col(value).isNotNull()), fenced, keys)
            .where((v < F.col("_lo_f")) | (v > F.col("_hi_f")))
            .select(*keys, *row_cols))
