"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Both halves of a vector are quantized separately; a pair of centroids is a
cell.  A query visits cells in order of the summed nearness of its halves to
the two centroids, and all vectors in them are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import stored

TRAINING_VECTORS = 20_000
CENTROIDS = 64  # per half

# Vectors that a query is compared with: so many, and this share of all.  Where vectors spread evenly in
# all directions, recall depends on the share visited, so a fixed number alone would lose recall as a table grows.
VISITED = 10_000
VISITED_SHARE = 0.45

# Vectors that one task compares with its queries, and queries compared at a time.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 200


def _centroids(vectors: np.ndarray, n: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """k-means; fewer centroids where there are fewer distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:n]]
    for _ in range(rounds):
        nearest = _nearest(vectors, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> Iterator[tuple[int, int]]:
    """Cells by falling sum of nearness to their two centroids, until they hold ``wanted`` vectors.

    A heap holds the front between visited cells and the rest, so only few of
    all pairs are looked at.
    """
    by_first, by_second = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    front, seen, held = [(-(first[by_first[0]] + second[by_second[0]]), 0, 0)], {(0, 0)}, 0
    while front and held < wanted:
        _, i, j = heapq.heappop(front)
        a, b = int(by_first[i]), int(by_second[j])
        if sizes[a, b]:
            held += sizes[a, b]
            yield a, b
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(by_first) and y < len(by_second) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(front, (-(first[by_first[x]] + second[by_second[y]]), x, y))


def _best(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest entries in a block for every query that visits one of their cells."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(entries):
        entries = entries.sort_values("vec_id", ignore_index=True)
        ids, cells = entries["vec_id"].to_numpy(), entries["second"].to_numpy()
        vectors = np.stack(entries["vector"].to_numpy()).astype(np.float64)
        longest = np.linalg.norm(vectors, axis=1).max()
        for begin in range(0, len(queries), BLOCK_QUERIES):
            some = queries.iloc[begin : begin + BLOCK_QUERIES]
            asked = np.stack(some["vector"].to_numpy()).astype(np.float64)
            products = asked @ vectors.T
            for query_id, vector, visits, near in zip(some["query_id"], asked, some["seconds"], products):
                near[~np.isin(cells, visits) | (ids == query_id)] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                # A matrix product may round equal vectors differently; those near the last place are summed again, all alike.
                rows = np.flatnonzero((near > -np.inf) & (near >= least - 1e-12 * longest * np.linalg.norm(vector)))
                scores = np.einsum("nd,d->n", vectors[rows], vector)
                best = np.argsort(-scores, kind="stable")[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += ids[rows[best]].tolist()
                found["score"] += scores[best].tolist()
    return pd.DataFrame(found)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, centroids: int = CENTROIDS,
                    visited: int = VISITED, visited_share: float = VISITED_SHARE) -> DataFrame:
    """The ``k`` nearest vectors of every query vector, by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries among its rows.  The centroids are fitted on about
    ``TRAINING_VECTORS`` of them; every vector is indexed.  A query is compared
    with at least ``visited`` vectors and ``visited_share`` of all, those in the
    nearest cells.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties by smaller vec_id.  A query has all others where there are
    fewer than ``k``.  Rows without an id, and vectors that are null, zero, of
    another length than most or hold null or non-finite components, take no
    part.  Repeated rows count once; of different vectors with one id the
    nearest counts.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.exists(values, lambda x: x != 0))
    valid = vectors.where(usable).select(F.col("vec_id").cast("long"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    width = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == width["width"]).distinct()
    every = max(1, width["count"] // TRAINING_VECTORS)
    sample = valid.where(F.pmod(F.xxhash64(F.lit(2), "vec_id"), F.lit(every)) == 0).select("vec_id", "vector").toArrow()
    trained = np.array(sample.column("vector").to_pylist() or valid.select("vector").limit(1).toArrow().column("vector").to_pylist(), np.float64)
    half = width["width"] // 2
    centres = [_centroids(trained[:, :half], centroids), _centroids(trained[:, half:], centroids)]

    @F.pandas_udf("first int, second int")
    def cell(vector: pd.Series) -> pd.DataFrame:
        rows = np.stack(vector.to_numpy())
        return pd.DataFrame({"first": _nearest(rows[:, :half], centres[0]), "second": _nearest(rows[:, half:], centres[1])})

    index = stored(valid.withColumn("cell", cell("vector")).select("vec_id", "vector", "is_query", "cell.*"), "vector_search")
    sizes = np.zeros((len(centres[0]), len(centres[1])), np.int64)
    for row in index.groupBy("first", "second").count().collect():  # one row per cell, at most centroids squared
        sizes[row["first"], row["second"]] = row["count"]
    # A query can take no more than k vectors from a cell, so a crowded cell counts as few.
    wanted = visited + visited_share * sizes.sum()
    useful = np.minimum(sizes, np.maximum(5 * k, int(np.median(sizes[sizes > 0])) * 4))

    @F.pandas_udf("array<struct<first:int,seconds:array<int>>>")
    def route(vector: pd.Series) -> pd.Series:
        routes = []
        for row in vector:
            visits: dict[int, list[int]] = {}
            for a, b in visited_cells(centres[0] @ row[:half], centres[1] @ row[half:], useful, wanted):
                visits.setdefault(a, []).append(b)
            routes.append([{"first": a, "seconds": b} for a, b in visits.items()])
        return pd.Series(routes)

    # A row of cells with many vectors is cut into blocks; its queries go to each of them.
    blocks = F.element_at(F.array(*(F.lit(int(-(-n // BLOCK_VECTORS)) or 1) for n in sizes.sum(axis=1))), F.col("first") + 1)
    entries = index.select("vec_id", "vector", "first", "second", F.pmod(F.xxhash64("vec_id"), blocks).alias("block"))
    # Slices of the queries keep a row of cells from being one task's work.
    slices = max(1, int(sizes.sum()) // 200_000)
    queries = (index.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", F.explode(route("vector")).alias("to"))
               .select("query_id", "vector", "to.*").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))
               .withColumn("slice", F.pmod(F.xxhash64(F.lit(4), "query_id"), F.lit(slices))))
    entries = entries.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    keys = ["first", "block", "slice"]
    near = queries.groupBy(keys).cogroup(entries.groupBy(keys)).applyInPandas(
        lambda q, e: _best(q, e, k), "query_id long, vec_id long, score double")
    best = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
