"""Whitening of embeddings by shifted CholeskyQR.

The distinct vectors are written once as whole numbers.  Each pass over them
adds up one Gram matrix: tasks centre their rows, solve them through the
triangular factors found so far and return one matrix each.  The first factor
is shifted, so that it exists however alike the dimensions are; the next ones
make the rows orthonormal to double precision.  The product of the factors has
the singular values and directions of all rows, and gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import stored

# Entries are kept as whole multiples of one over this.
STEPS = 256

# Tasks that add up the matrices of all others before the last one does.
ADDING_TASKS = 16

EPSILON = np.finfo(np.float64).eps

# Three factors orthonormalise any rows that doubles can tell apart; rounding may ask for one more.
MOST_FACTORS = 5

# A dimension counts as a combination of others when this share of its squared length is left.
NOTHING_LEFT = 1e-16


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors: ``sums`` of the ``n`` distinct ones, and unit ``components`` (one per row) with their
    ``eigenvalues``, falling.  Dimensions without any spread add no component."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of usable vectors, with ``x``: entries times 256, rounded down.

    Null vectors and those with null or non-finite entries are left out.
    Shorter vectors are filled up with zeros.  Entries too large for a long
    count as the largest or smallest long.
    """
    usable = embeddings.where(F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))))
    width = usable.agg(F.max(F.size(column))).first()[0] or 0
    x = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))
    return usable.withColumn("x", F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(column))))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], dtype: str) -> np.ndarray | None:
    """The sum of ``part`` over all batches of ``x``; None without rows.

    Every task returns one array, some tasks add those up, and a last one
    adds up theirs, so that the driver receives one.
    """

    def summed(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for value in values:
            total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch({"part": pa.array([np.ascontiguousarray(total, dtype).tobytes()], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(part(_matrix(b.column("x"))) for b in batches if b.num_rows)

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(np.frombuffer(value, dtype) for b in batches for value in b.column("part").to_pylist())

    parts = rows.select("x").mapInArrow(first, "part binary")
    for tasks in (ADDING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(further, "part binary")
    found = parts.first()
    return None if found is None else np.frombuffer(bytes(found["part"]), dtype)


def _exact_sums(x: np.ndarray) -> np.ndarray:
    """Number of rows, then per dimension the sums of the upper and the lower 32 bits, none of which overflows."""
    return np.concatenate([[len(x)], (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])


def _triangle(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Upper triangular ``r`` with ``r.T @ r == gram``, and which dimensions add nothing to those before them."""
    left, r = gram.copy(), np.zeros_like(gram)
    empty = np.zeros(len(gram), bool)
    for j in range(len(gram)):
        if left[j, j] <= NOTHING_LEFT:
            empty[j], r[j, j] = True, 1.0
            continue
        r[j, j:] = left[j, j:] / np.sqrt(left[j, j])
        left[j + 1 :, j + 1 :] -= np.outer(r[j, j + 1 :], r[j, j + 1 :])
    return r, empty


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` through the inverse of each triangular factor in turn, by forward substitution."""
    q = np.array(rows.T, order="C")
    for r in factors:
        for j in range(len(q)):
            q[j] = (q[j] - r[:j, j] @ q[:j]) / r[j, j]
    return q.T


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Components of the distinct ``x`` vectors, each counted once; None without rows."""
    fit = stored(vectors.select("x").distinct(), "whitening")
    counted = _added_up(fit, _exact_sums, "<i8")
    if counted is None:
        return None
    n, (high, low) = int(counted[0]), counted[1:].reshape(2, -1).tolist()
    sums = tuple((a << 32) + b for a, b in zip(high, low))
    mean, width = np.array([total / n for total in sums]), len(sums)
    if not width:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)

    factors: list[np.ndarray] = []
    composed = np.eye(width)

    def gram() -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            q = _solved(x - mean, factors)
            return q.T @ q

        return _added_up(fit, of, "<f8").reshape(width, width)

    products = gram()
    length = np.trace(products)
    if not length:
        return Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0, 0.0)
    shift = 11 * (n * width + width * (width + 1)) * EPSILON * length
    r, empty = _triangle((products + shift * np.eye(width)) / length)
    r = r * np.sqrt(length)
    for _ in range(MOST_FACTORS):
        factors.append(r)
        composed = np.where(empty[:, None], 0.0, r) @ composed
        products = gram()
        # A projection: columns are orthonormal, but for directions without any spread.
        if np.abs(products @ products - products).max() < 1e-12:
            break
        r, empty = _triangle(products)

    _, lengths, directions = np.linalg.svd(products @ composed)
    kept = lengths > 1e-12 * lengths[0]
    components = directions[kept]
    # One sign for all runs: the entry furthest from zero is positive.
    furthest = np.take_along_axis(components, np.abs(components).argmax(axis=1)[:, None], axis=1)
    components, eigenvalues = components * np.sign(furthest), lengths[kept] ** 2 / n

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ components.T / np.sqrt(eigenvalues)
        return y.T @ y

    covariance = _added_up(fit, whitened_products, "<f8").reshape(len(components), -1) / n
    error = float(np.abs(covariance - np.eye(len(components))).max())
    return Whitening(n, sums, components, eigenvalues, float((lengths**2).sum() / n), error)


def _deviations(x: np.ndarray, n: int, sums: tuple[int, ...]) -> list[Decimal | None]:
    """The exact squared length of ``n * x - sums`` of every row; None beyond 38 digits."""
    largest = max(int(np.abs(x.astype(np.float64)).max(initial=1)) + 1, *map(abs, sums), 1)
    dtype = np.int64 if largest**2 * max(1, x.shape[1]) < 2**62 else object
    x, s = x.astype(dtype), np.array(sums, dtype)
    squares, products, own = (x * x).sum(axis=1).tolist(), (x @ s).tolist(), sum(total * total for total in sums)
    exact = (n * n * a - 2 * n * b + own for a, b in zip(squares, products))
    return [Decimal(value) if value < 10**38 else None for value in exact]


def whitened(embeddings: DataFrame, components: int | None = None, column: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """``embeddings`` whitened, and the ``Whitening`` that did it.

    The components are the directions of largest spread among the distinct
    vectors (see ``whole_vectors`` for how entries are rounded and which rows
    are left out); ``components`` of them are kept, or all.  Every remaining
    row, repeated ones too, keeps its ``vec_id``, a null one too, and gets
    ``whitened``, an array of doubles, and ``deviation``, the exact squared
    length of n times its vector less the sum of the n distinct ones (null
    beyond 38 digits).  Where all vectors are equal there is no component and
    the arrays are empty; without a usable vector there are no rows, and no
    ``Whitening``.
    """
    vectors = whole_vectors(embeddings.select("vec_id", F.col(column).alias("embedding")))
    found = fit_whitening(vectors)
    schema = "vec_id long, whitened array<double>, deviation decimal(38,0)"
    if found is None:
        return embeddings.sparkSession.createDataFrame([], schema), None
    mean, n, sums = found.mean, found.n, found.sums
    kept = found.components[:components]
    scaled = (kept / np.sqrt(found.eigenvalues[:components])[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            y = (x - mean) @ scaled if len(kept) else np.zeros((len(x), 0))
            offsets = np.arange(len(x) + 1, dtype=np.int32) * y.shape[1]
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "whitened": pa.ListArray.from_arrays(offsets, y.ravel()),
                "deviation": pa.array(_deviations(x, n, sums), pa.decimal128(38, 0))})

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema), found


def leading_components(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable vector and leading component.

    Returns ``vec_id``; ``component``, from 1; ``n``, the number of distinct
    vectors; ``deviation`` (see ``whitened``; null beyond a long); ``whitened``,
    the vector's coordinate; ``explained``, the component's share of all
    spread; ``identity_error``, how far the covariance of the whitened distinct
    vectors is from the identity at most.  Fewer components than asked for
    are returned where the vectors spread in fewer directions.
    """
    rows, found = whitened(embeddings, components)
    if found is None:
        found = Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    shares = [float(e / found.trace) for e in found.eigenvalues[:components]]
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(found.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
