"""Distribution statistics behind the course charts, as distributed aggregations.

Every statistic returns a small DataFrame of the numbers a chart draws:
histogram counts, kernel densities on a grid, box summaries, correlations
and least-squares lines.  Rows are first reduced per (group, value) or by
partial aggregation, so a large course never lands whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators.joins import attach_small, written
from scorewright.operators.quantiles import value_counts
from scorewright.policy import DEFAULT_POLICY, GradingPolicy


def long_points(graded: DataFrame, items: Sequence[str], id_cols: Sequence[str] = ("course_id", "sid")) -> DataFrame:
    """Unpivot item columns of the graded table into (ids, item, points double)."""
    cast = graded.select(*id_cols, *[F.col(i).cast(T.DoubleType()).alias(i) for i in items])
    return cast.unpivot(list(id_cols), list(items), "item", "points")


def item_maxima(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY,
                items: Sequence[str] | None = None) -> DataFrame:
    """(course_id, item, max_points): fixed quiz maxima; homework/exam maxima from the rows."""
    graded_items = [i for i in (items or policy.graded_items() + policy.quiz_items())]
    from_rows = [i for i in graded_items if i in policy.graded_items()]
    agg = graded.groupBy("course_id").agg(*[F.max(f"{i}_max_points").alias(i) for i in from_rows]) \
        if from_rows else graded.select("course_id").distinct()
    quiz_max = dict(zip(policy.quiz_items(), policy.quiz_max_points))
    structs = []
    for i in graded_items:
        m = F.col(i) if i in from_rows else F.lit(quiz_max[i])
        structs.append(F.struct(F.lit(i).alias("item"), m.cast(T.IntegerType()).alias("max_points")))
    return agg.select("course_id", F.inline(F.array(*structs)))


def histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram per group, empty bins included.

    Bin b spans ``lo + (b-1) w`` to ``lo + b w`` (closed below, open above;
    the last bin also holds the maximum).  A group whose values are all equal
    has one bin holding them all.
    """
    keys = list(keys)
    v = F.col(value).cast(T.DoubleType())
    vals = df.where(F.col(value).isNotNull()).select(*keys, v.alias("_v"))
    stats = vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(b):
        return F.col("_lo") + (b - F.lit(1)).cast(T.DoubleType()) * w

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / w) + 1, F.lit(1)), F.lit(bins))
    g = F.col("_guess")
    # Move the guess by one where rounding put it on the wrong side of an edge.
    fixed = (F.when((g > 1) & (F.col("_v") < edge(g)), g - 1)
             .when((g < bins) & (F.col("_v") >= edge(g + 1)), g + 1)
             .otherwise(g))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(fixed).cast(T.IntegerType())
    placed = attach_small(vals, stats, keys).withColumn(
        "_guess", F.when(F.col("_hi") > F.col("_lo"), guess).cast(T.LongType()))
    counts = placed.select(*keys, b.alias("bin")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*keys, "_lo", "_hi", F.explode(
        F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
    ).alias("bin"))
    grid = grid.select(
        *keys, "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(edge(F.col("bin"))).alias("bin_lo"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_hi"))
    return grid.join(counts, [*keys, "bin"], "left") \
        .select(*keys, "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("n"))


# Rows whose vectors are held at once.
VECTOR_ROWS = 2048

# Rows up to which one task adds up all vectors of a group.
WHOLE_ROWS = 20_000


def _as_they_are(sums: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return sums


def sums_by_group(rows: DataFrame, groups: DataFrame, keys: Sequence[str], spread_by: str, vectors: Callable[[pa.RecordBatch], np.ndarray],
                  names: Sequence[str], size: int, finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = _as_they_are,
                  result: str | None = None) -> DataFrame:
    """Sums of long vectors per group ``_gid``: one row per group, with an array per name, or what ``finish`` makes of these rows.

    ``groups``, a written table, has keys, ``_gid``, the group's number of
    ``_rows`` and what else ``vectors`` needs to turn rows into an array (row,
    name, place).  A group lies in one task, which passes on nothing but its sums;
    only groups of more than ``WHOLE_ROWS`` rows are spread over many tasks by
    ``spread_by``, whose sums are then added up.
    """

    def packed(found: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(found) + 1, dtype=np.int32) * size
        return pa.record_batch({"_gid": found, **{
            name: pa.ListArray.from_arrays(offsets, np.ascontiguousarray(sums[:, k]).ravel()) for k, name in enumerate(names)}})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in (batch.slice(k, VECTOR_ROWS) for k in range(0, batch.num_rows, VECTOR_ROWS)):
                ids = part.column("_gid").to_numpy()
                starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
                found, sums = ids[starts], np.add.reduceat(vectors(part), starts, axis=0)
                # The last group may go on in the next rows.
                if held and held[0][0] == found[0]:
                    sums[0] += held[1][0]
                elif held:
                    yield packed(*held)
                if len(found) > 1:
                    yield packed(found[:-1], sums[:-1])
                held = found[-1:], sums[-1:].copy()
        if held:
            yield packed(*held)

    def placed(some: DataFrame) -> DataFrame:
        return rows.join(some.drop("_rows"), list(keys)).drop(*keys)

    schema = ", ".join(["_gid long", *(f"{name} array<double>" for name in names)])
    whole = placed(groups.where(F.col("_rows") <= WHOLE_ROWS)).repartition("_gid").sortWithinPartitions("_gid") \
        .mapInArrow(lambda batches: finish(added(batches)), result or schema)
    large = groups.where(F.col("_rows") > WHOLE_ROWS)
    if large.isEmpty():
        return whole
    parts = placed(large).repartitionByRange("_gid", spread_by).sortWithinPartitions("_gid").mapInArrow(added, schema)
    places = parts.select("_gid", F.posexplode(F.arrays_zip(*names)).alias("i", "at")).groupBy("_gid", "i").agg(
        *(F.sum(f"at.{name}").alias(name) for name in names))
    sums = places.groupBy("_gid").agg(F.array_sort(F.collect_list(F.struct("i", *names))).alias("at")).select(
        "_gid", *(F.col(f"at.{name}").alias(name) for name in names))
    return whole.union(sums.mapInArrow(finish, result or schema))


def kernel_density(df: DataFrame, keys: Sequence[str], value: str, grid_points: int = 200,
                   cut: float = 0.0, about: DataFrame | None = None) -> DataFrame:
    """Gaussian kernel density per group on an even grid (Scott's bandwidth).

    ``h = stddev_samp * n^(-1/5)``; the grid runs from ``min - cut*h`` to
    ``max + cut*h``.  Groups with fewer than two values or a single distinct
    value give no rows.  Every distinct value adds a vector of kernels over the
    grid, times its multiplicity (see ``sums_by_group``).

    Returns keys, ``i``, ``x``, ``density`` and the group's ``_n``, ``_min``,
    ``_max`` (for callers that rescale).  ``about`` has further columns of each
    group by its keys; they are joined before the grid makes many rows of it.
    """
    keys = list(keys)
    v = F.col(value).cast(T.DoubleType())
    vals = df.where(F.col(value).isNotNull()).select(*keys, v.alias("_v"))
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.stddev_samp("_v").alias("_sd"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min"))) \
        .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast(T.DoubleType()), F.lit(-0.2)))
    stats = stats.withColumn("_g0", F.col("_min") - F.lit(float(cut)) * F.col("_h")) \
        .withColumn("_g1", F.col("_max") + F.lit(float(cut)) * F.col("_h"))
    further = [c for c in about.columns if c not in keys] if about else []
    # Written once, so that every group keeps its id.
    stats = written((stats.join(about, keys) if about else stats).withColumn("_gid", F.monotonically_increasing_id()))

    def kernels(rows: pa.RecordBatch) -> np.ndarray:
        v, n, h, g0, g1 = (rows.column(c).to_numpy()[:, None] for c in ("_v", "_cnt", "_h", "_g0", "_g1"))
        x = g0 + np.arange(grid_points) * ((g1 - g0) / (grid_points - 1))
        x[:, -1:] = g1
        return (n * np.exp(-0.5 * ((x - v) / h) ** 2))[:, None, :]

    groups = stats.select(*keys, "_gid", F.col("_n").alias("_rows"), "_h", "_g0", "_g1")
    sums = sums_by_group(value_counts(vals, keys, "_v"), groups, keys, "_v", kernels, ["_s"], grid_points)
    step = (F.col("_g1") - F.col("_g0")) / F.lit(float(grid_points - 1))
    x = F.when(F.col("i") == grid_points - 1, F.col("_g1")).otherwise(
        F.col("_g0") + F.col("i").cast(T.DoubleType()) * step)
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    return sums.join(stats, "_gid").select("*", F.posexplode("_s").alias("i", "_at")).select(
        *keys, "i", x.alias("x"), (F.col("_at") / norm).alias("density"), "_n", "_min", "_max", *further)


def correlation_matrix(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` per group, over pairwise complete rows.

    One aggregation computes every pair's co-moments; r is null with fewer
    than two rows or a constant column.  r(a, b) and r(b, a) are the same value.
    """
    keys = list(keys)
    aggs, pairs = [], []
    for ia, a in enumerate(cols):
        for b in cols[ia:]:
            tag = f"{a}__{b}"
            aggs += [F.regr_count(b, a).alias(f"{tag}__n"), F.regr_sxy(b, a).alias(f"{tag}__sxy"),
                     F.regr_sxx(b, a).alias(f"{tag}__sxx"), F.regr_syy(b, a).alias(f"{tag}__syy")]
            pairs.append((a, b, tag))
    agg = df.groupBy(*keys).agg(*aggs)
    structs = []
    for a, b, tag in pairs:
        n, sxy, sxx, syy = (F.col(f"{tag}__{s}") for s in ("n", "sxy", "sxx", "syy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r")))
    return agg.select(*keys, F.inline(F.array(*structs)))


def linear_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group over rows with both values."""
    keys = list(keys)
    agg = df.groupBy(*keys).agg(
        F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"),
        F.regr_avgx(y, x).alias("_ax"), F.regr_avgy(y, x).alias("_ay"))
    slope = F.when((F.col("n") >= 2) & (F.col("_sxx") > 0), F.col("_sxy") / F.col("_sxx"))
    return agg.select(*keys, F.col("n").cast(T.LongType()).alias("n"), slope.alias("slope"),
                      (F.col("_ay") - slope * F.col("_ax")).alias("intercept"))


def _poisson1_cdf(k_max: int = 16) -> list[float]:
    """CDF of Poisson(1) at 0..k_max, from the formula e^-1 * sum 1/j!."""
    out, term, acc = [], math.exp(-1.0), 0.0
    for j in range(k_max + 1):
        acc += term
        out.append(acc)
        term /= (j + 1)
    return out


def poisson1_weights(row_hashes: np.ndarray, replicates: int) -> np.ndarray:
    """Poisson(1) resampling weights (row, replicate), drawn from a hash of each row and the replicate's number.

    Independent across rows and replicates, and the same on every rerun, so
    the bootstrap is reproducible and needs no shuffle of the rows.
    """
    step = np.uint64(0x9E3779B97F4A7C15)
    mixed = row_hashes.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * step
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_poisson1_cdf(), uniform).astype(np.float64)


def bootstrap_fit_band(df: DataFrame, keys: Sequence[str], x: str, y: str, row_key: str,
                       n_boot: int = 1000, seed: int = 11111, points: int = 100,
                       level: float = 0.95) -> DataFrame:
    """Bootstrap confidence band of the least-squares line at ``points`` x values per group.

    Each replicate reweights rows with Poisson(1) weights (the Poisson
    bootstrap).  A row adds its weighted moments to vectors over all replicates
    (see ``sums_by_group``), so that every replicate's line comes from five
    sums.  The band is the ``(1-level)/2`` and ``(1+level)/2`` percentiles of
    the replicate lines at each x, beside the fitted line itself.
    """
    keys = list(keys)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(*keys, F.col(x).cast(T.DoubleType()).alias("_x"), F.col(y).cast(T.DoubleType()).alias("_y"),
                F.xxhash64(F.lit(seed), F.col(row_key).cast(T.StringType())).alias("_hash"))
    ranges = rows.groupBy(*keys).agg(F.min("_x").alias("_x0"), F.max("_x").alias("_x1"))
    lines = written(ranges.join(linear_fit(rows, keys, "_x", "_y"), keys).where("slope IS NOT NULL")
                    .withColumn("_gid", F.monotonically_increasing_id()))

    def moments(part: pa.RecordBatch) -> np.ndarray:
        # On the group's range from 0 to 1, so that little is lost when sums are subtracted.
        x0, x1 = part.column("_x0").to_numpy(), part.column("_x1").to_numpy()
        x, y = (part.column("_x").to_numpy() - x0) / (x1 - x0), part.column("_y").to_numpy()
        weights = poisson1_weights(part.column("_hash").to_numpy(), n_boot)
        return np.stack([np.ones(len(x)), x, y, x * x, x * y], axis=1)[:, :, None] * weights[:, None, :]

    names, percents = ["w", "wx", "wy", "wxx", "wxy"], [50 * (1 - level), 50 * (1 + level)]

    def bands(sums: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sums:
            for row in range(batch.num_rows):
                w, wx, wy, wxx, wxy = (batch.column(c)[row].values.to_numpy() for c in names)
                # Replicates without any row, or with rows at one x only, have no line.
                spread = np.where(w > 0, w * wxx - wx * wx, 0)
                usable = spread > 1e-12 * w * wxx
                w, wx, wy, wxy, spread = (c[usable] for c in (w, wx, wy, wxy, spread))
                slope = (w * wxy - wx * wy) / spread
                if not len(slope):
                    continue
                at = np.linspace(0, 1, points)
                low, high = np.percentile(((wy - slope * wx) / w)[:, None] + slope[:, None] * at, percents, axis=0)
                yield pa.record_batch({"_gid": pa.array([batch.column("_gid")[row].as_py()] * points, pa.int64()), "i": np.arange(points, dtype=np.int32),
                                       "lo": low, "hi": high, "n_replicates": pa.array([len(slope)] * points, pa.int64())})

    groups = lines.select(*keys, "_gid", F.col("n").alias("_rows"), "_x0", "_x1")
    band = sums_by_group(rows, groups, keys, "_hash", moments, names, n_boot, bands, "_gid long, i int, lo double, hi double, n_replicates long")
    at = F.when(F.col("i") == points - 1, F.col("_x1")).otherwise(
        F.col("_x0") + F.col("i").cast(T.DoubleType()) * ((F.col("_x1") - F.col("_x0")) / F.lit(float(points - 1))))
    return band.join(lines, "_gid").withColumn("x", at).select(
        *keys, "i", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"), "lo", "hi", "n_replicates")
