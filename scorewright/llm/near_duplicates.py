"""Near-duplicate documents: a similarity join on word n-grams.

Texts whose n-gram sets are equal form one class and are compared once.
MinHash bands, shuffled on their hashes, say which classes may be alike; their
connected groups are then compared exactly, on the full n-gram sets, in blocks
of bounded size.  A group of any size is spread over as many tasks as it has
pairs of blocks, and each task returns one row per class instead of one per
pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.components import connected_components
from scorewright.llm.shingles import MinHash, bands_for, set_digest, shingle_set
from scorewright.llm.storage import stored

# Classes, and n-grams, that one block of a comparison holds on average.
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 1_000_000


def _sketches(docs: DataFrame, words: int, minhash: MinHash) -> DataFrame:
    """Per document its id, a hash of its text, the class of its n-gram set, the set's size and its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(t, words) for t in part.column("text").to_pylist()]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "text_hash": part.column("text_hash"),
                    "class": pa.array([set_digest(s) for s in sets], pa.binary()),
                    "shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "bands": pa.array([minhash.band_hashes(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                })

    source = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return source.mapInArrow(sketch, "doc_id long, text_hash long, class binary, shingles long, bands array<long>")


def _within_block(a: list[np.ndarray], b: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``a`` and ``b`` have at least this Jaccard similarity, from exact intersection sizes."""
    size_a, size_b = (np.array([len(s) for s in x]) for x in (a, b))
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    common = np.zeros((len(a), len(b)), np.float32)
    columns = [[np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) for s in x] for x in (a, b)]
    for low in range(0, len(shared), 4096):
        marks = []
        for x in columns:
            mark = np.zeros((len(x), min(4096, len(shared) - low)), np.float32)
            for i, c in enumerate(x):
                mark[i, c[np.searchsorted(c, low) : np.searchsorted(c, low + 4096)] - low] = 1
            marks.append(mark)
        common += marks[0] @ marks[1].T
    return common >= similarity * (size_a[:, None] + size_b[None, :] - common) - 1e-6


def _linked_classes(rows: pd.DataFrame, words: int, similarity: float) -> pd.DataFrame:
    """Links and smallest linked class of each class in one pair of blocks."""
    rows = rows.sort_values("class", ignore_index=True)
    sets = [shingle_set(t, words) for t in rows["text"]]
    first, second = rows["block_a"].iloc[0], rows["block_b"].iloc[0]
    a, b = np.flatnonzero(rows["block"] == first), np.flatnonzero(rows["block"] == second)
    linked = np.zeros((len(rows), len(rows)), bool)
    if len(a) and len(b):
        linked[np.ix_(a, b)] = _within_block([sets[i] for i in a], [sets[i] for i in b], similarity)
    linked |= linked.T
    np.fill_diagonal(linked, False)
    nearest = np.arange(len(rows))
    while True:  # the smallest class reachable within these blocks
        reached = np.minimum(nearest, np.where(linked, nearest[None, :], len(rows)).min(axis=1, initial=len(rows)))
        reached = reached[reached]
        if (reached == nearest).all():
            break
        nearest = reached
    out = pd.DataFrame({"class": rows["class"], "links": linked @ rows["copies"].to_numpy(),
                        "towards": rows["class"].to_numpy()[nearest]})
    return out[linked.any(axis=1)]


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.997) -> DataFrame:
    """The near-duplicate group and number of links of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word n-grams is at least ``similarity``; ``recall`` is the share
    of pairs at exactly that similarity that the MinHash bands find (nearer
    pairs are found with higher probability).

    Returns one row per input row: ``doc_id``; ``class_id``, the smallest
    doc_id of the group of documents connected by links (its own for a document
    without links); ``links``, how many other documents are linked to it,
    copies included; ``text_hash``, Spark's xxhash64 of the text; ``copy_class``,
    equal for documents with equal n-gram sets.  Texts without words (null,
    empty, blank) are copies of each other; a text shorter than the n-gram is
    compared as a whole.  Repeated rows count as documents.  A group whose
    documents all lack an id has a null class_id.  An empty table gives none.
    """
    minhash = MinHash(bands_for(similarity, recall), 8)
    sketches = stored(_sketches(docs, words, minhash), "near_duplicates")
    id_and_text = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    classes = stored(sketches.groupBy("class").agg(
        F.min(id_and_text).alias("first"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"),
        F.first("bands").alias("bands")), "near_duplicates")

    # Classes that share a band are candidates.
    met = Window.partitionBy("band")
    banded = classes.select(F.xxhash64("class").alias("a"), F.explode("bands").alias("band"))
    edges = banded.select("a", F.min("a").over(met).alias("b")).where("a <> b").distinct()
    groups = connected_components(edges).withColumnRenamed("component", "group")
    candidates = classes.drop("bands").join(groups, F.xxhash64("class") == F.col("node")).drop("node")

    # Each group is cut into blocks; every pair of its blocks is compared once.
    sizes = candidates.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_CLASSES, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = candidates.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64(F.lit(7), "class"), "blocks").cast("int"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    with_text = (placed.join(texts.hint("merge"), F.col("first.doc_id").eqNullSafe(F.col("id")) & (F.col("first.text_hash") == F.col("hash")))
                 .groupBy("class").agg(*(F.first(c).alias(c) for c in ("group", "blocks", "block", "copies", "text"))))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = (with_text.select("class", "group", "block", "copies", "text", other)
              .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other")))
    links = stored(
        paired.groupBy("group", "block_a", "block_b").applyInPandas(
            lambda rows: _linked_classes(rows, words, similarity), "class binary, links long, towards binary"),
        "near_duplicates")

    linked = links.groupBy("class").agg(F.sum("links").alias("linked"))
    joined = connected_components(links.select(F.col("class").alias("a"), F.col("towards").alias("b")))
    grouped = (classes.select("class", "copies", F.col("first.doc_id").alias("first_id"))
               .join(linked, "class", "left").join(joined.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("component", F.coalesce("component", "class")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    grouped = grouped.join(smallest, "component").select(
        "class", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sketches.select("doc_id", "text_hash", "class").join(grouped, "class").select(
        "doc_id", "class_id", "links", "text_hash", F.col("class").alias("copy_class"))


def keep_one_of_each_group(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, left of every near-duplicate group.

    All columns stay as they are.  Of documents without an id, one per class of
    copies stays unless the group has a document with an id.
    """
    found = near_duplicates(docs, similarity)
    group = F.when(F.col("class_id").isNull(), F.col("copy_class")).alias("unnamed")
    kept = found.groupBy("class_id", group).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash"))
    keys = {"_kept_id": F.col("doc_id").cast("long"), "_kept_hash": F.xxhash64("text")}
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), *(v.alias(k) for k, v in keys.items()))
    same = whole["_kept_id"].eqNullSafe(kept["_kept_id"]) & (whole["_kept_hash"] == kept["_kept_hash"])
    return (whole.join(kept, same, "left_semi")
            .groupBy("_kept_id", "_kept_hash").agg(F.first("_row").alias("_row")).select("_row.*"))
