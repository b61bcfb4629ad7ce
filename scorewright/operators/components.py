"""Connected components of a graph given as edges, without ever holding the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.session import checkpoint_root


def _towards_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link each neighbour of a node to the node's smallest neighbour.

    The smallest is found by an aggregation and joined back, so that the
    neighbours of a node with very many of them need not meet in one task.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
    linked = edges.join(smallest, "a").select("a", "b", "m")
    if only_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    both = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b"))))
    return linked.select(both.alias("e")).select("e.*").where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``-``b``.

    Alternating large-star and small-star steps shorten all paths until every
    node points at its component's smallest node; the number of steps grows
    with the logarithm of the longest path.  Nodes of any ordered type work;
    edges with a null end or from a node to itself carry no link and are left
    out.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    fingerprint = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    stars = stars.checkpoint()
    before = stars.agg(*fingerprint).first()
    while True:
        both_ways = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both_ways, only_larger=True)
        stars = _towards_smallest(large, only_larger=False).checkpoint()
        after = stars.agg(*fingerprint).first()
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
