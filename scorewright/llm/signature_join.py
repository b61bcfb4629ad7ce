"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature holds the lowest bits of 64 minima; the distance of two is the
number of minima that differ.  Signatures are split into chunks, so few that two
within the allowed distance differ at most once in some chunk.  Each chunk
gives one key for every place that may differ, and signatures that agree
in a key meet: no pair within the distance is missed.  Pairs that met are
compared by signature, those near enough by their full shingle sets.

Large groups are cut into blocks.  Their blocks are first compared with
themselves and with one other; only what that leaves apart from the group's
largest part is compared with everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.components import connected_components
from scorewright.llm.shingles import BASE, MinHash, _mixed, set_digest, shingle_set
from scorewright.llm.storage import stored

MINIMA = 64

# Minima of a chunk that may differ.
CHUNK_ERRORS = 1

# Sets, and shingles, that one block of a comparison holds on average.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000

EDGES = "a long, b long"


class SignatureIndex:
    """Signatures and their keys for pairs of a Jaccard similarity.

    ``distance`` is what a pair of exactly ``similarity`` keeps to with
    probability ``recall`` at least.
    """

    def __init__(self, similarity: float, recall: float):
        self.minhash = MinHash(1, MINIMA, seed=2)
        within, self.distance = 0.0, -1
        while within < recall and self.distance < MINIMA:
            self.distance += 1
            within += comb(MINIMA, self.distance) * (1 - similarity) ** self.distance * similarity ** (MINIMA - self.distance)
        # With one error more than allowed in every chunk, a pair would be too far apart.
        chunks = min(self.distance // (CHUNK_ERRORS + 1) + 1, MINIMA // (CHUNK_ERRORS + 1))
        kept = [np.setdiff1d(chunk, gone) for chunk in np.array_split(np.arange(MINIMA), chunks) for gone in combinations(chunk, CHUNK_ERRORS)]
        factors = _mixed(np.arange(1, MINIMA + 1, dtype=np.uint64) * BASE) | np.uint64(1)
        self.weights = np.zeros((MINIMA, len(kept)), np.uint64)
        for key, places in enumerate(kept):
            self.weights[places, key] = factors[places]

    def signature(self, shingles: np.ndarray) -> bytes:
        return self.minhash.minima(shingles).astype("<u2").tobytes()

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """One row of keys per signature; keys of different chunks or places never agree by design."""
        own = np.arange(self.weights.shape[1], dtype=np.uint64) * BASE
        return _mixed(signatures.astype(np.uint64) @ self.weights + own).view(np.int64)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), MINIMA)


def _sketches(docs: DataFrame, words: int, index: SignatureIndex) -> DataFrame:
    """Per document its id, a hash of its text, a digest and the size of its shingle set, and its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(t, words, ascii_case=True) for t in part.column("text").to_pylist()]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
                    "digest": pa.array([set_digest(s) for s in sets], pa.binary()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "signature": pa.array([index.signature(s) for s in sets], pa.binary())})

    source = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return source.mapInArrow(sketch, "doc_id long, text_hash long, digest binary, n_shingles long, signature binary")


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows with equal keys, which follow each other, together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links the first row that it is connected with."""
    nearest = np.arange(len(linked))
    while True:
        reached = np.minimum(nearest, np.where(linked, nearest[None, :], len(linked)).min(axis=1, initial=len(linked)))
        reached = reached[reached]
        if (reached == nearest).all():
            return nearest
        nearest = reached


def _links(nodes: np.ndarray, linked: np.ndarray, known: np.ndarray | None = None) -> pa.RecordBatch:
    """Few edges that connect what ``linked`` connects, together with the links in ``known``, which have theirs elsewhere."""
    nearest = _smallest_reachable(linked | linked.T)
    own = np.arange(len(nodes))
    first = own if known is None or not known.any() else _smallest_reachable(known | known.T)
    apart = np.flatnonzero((first == own) & (nearest != own))
    return pa.record_batch({"a": nodes[apart], "b": nodes[nearest[apart]]})


def _shared_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    common = np.zeros((len(a), len(b)), np.int64)
    places = [[np.searchsorted(both, s[np.isin(s, both, assume_unique=True)]) for s in sets] for sets in (a, b)]
    for low in range(0, len(both), 4096):
        width = min(4096, len(both) - low)
        marks = [np.zeros((len(x), width), np.float32) for x in places]
        for mark, x in zip(marks, places):
            for row, at in zip(mark, x):
                row[at[np.searchsorted(at, low) : np.searchsorted(at, low + width)] - low] = 1
        common += (marks[0] @ marks[1].T).astype(np.int64)
    return common


def _near_signatures(classes: DataFrame, index: SignatureIndex) -> DataFrame:
    """Edges that connect all classes whose signatures are within the distance."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                keys = index.keys(_signatures(part.column("signature")))
                places = np.tile(np.arange(keys.shape[1], dtype=np.int32), len(keys))
                yield pa.record_batch({"node": np.repeat(part.column("node").to_numpy(), keys.shape[1]), "key": keys.ravel(), "place": places})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in _runs(batches, "meeting", "first", "second"):
            nodes, signatures = met["node"].to_numpy(), _signatures(met["signature"])
            left, right = (np.flatnonzero(met["block"].to_numpy() == met[side][0].as_py()) for side in ("first", "second"))
            linked, known = np.zeros((2, len(nodes), len(nodes)), bool)
            # Near signatures that agree in an earlier key have met and been connected there.
            earlier = index.keys(signatures)[:, : met["place"][0].as_py()]
            for i in left:
                near = right[(signatures[right] != signatures[i]).sum(axis=1) <= index.distance]
                linked[i, near] = True
                known[i, near] = (earlier[near] == earlier[i]).any(axis=1)
            yield _links(nodes, linked, known)

    # Keys that bring the same classes together count once, as the first of them.
    met = Window.partitionBy("key")
    members = (F.count("*").over(met), F.min("node").over(met), F.bit_xor(F.xxhash64("node")).over(met))
    meetings = (classes.select("node", "signature").mapInArrow(keyed, "node long, key long, place int")
                .select("node", "place", members[0].alias("size"), F.xxhash64(*members).alias("meeting")).where("size > 1")
                .groupBy("node", "size", "meeting").agg(F.min("place").alias("place")))
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    block = F.pmod(F.xxhash64(F.lit(3), "node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = (meetings.join(classes.select("node", "signature"), "node").select("*", block.alias("block"), other.alias("other"))
             .select("node", "signature", "meeting", "place", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    where = ["meeting", "first", "second"]
    return dealt.repartition(*where).sortWithinPartitions(*where).mapInArrow(compared, EDGES).distinct()


def _alike(cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges that connect alike sets: in each cell of a group, those on its left with those on its right."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in _runs(batches, "group", "cell"):
            sets = [shingle_set(t, words, ascii_case=True) for t in met["text"].to_pylist()]
            nodes, sizes = met["node"].to_numpy(), np.array([len(s) for s in sets])
            left, right = (np.flatnonzero(met[side].to_numpy()) for side in ("left", "right"))
            linked = np.zeros((len(nodes), len(nodes)), bool)
            if len(left) and len(right):
                common = _shared_shingles([sets[i] for i in left], [sets[i] for i in right])
                linked[np.ix_(left, right)] = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
            yield _links(nodes, linked)

    where = ["group", "cell"]
    return cells.select(*where, "left", "right", "node", "text").repartition(*where).sortWithinPartitions(*where).mapInArrow(compared, EDGES)


def _cells(members: DataFrame, cells: F.Column) -> DataFrame:
    """``members`` once for each of their ``cells``, an array of structs with cell, left and right."""
    return members.select("group", "node", "text", F.inline(cells))


def _confirmed(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges that connect all alike sets of each group."""
    def cell(number, left: bool, right: bool):
        return F.struct(F.lit(number).cast("long").alias("cell") if isinstance(number, int) else number.cast("long").alias("cell"),
                        F.lit(left).alias("left"), F.lit(right).alias("right"))

    block, blocks = F.col("block"), F.col("blocks")
    # Every block with itself, and every later one with block 0.
    own = F.array(cell(block, True, True))
    with_first = F.when(block == 0, F.transform(F.sequence(F.lit(1), F.greatest(blocks - 1, F.lit(1))), lambda k: cell(blocks + k, False, True))).otherwise(
        F.array(cell(blocks + block, True, False)))
    first = stored(_alike(_cells(members, F.when(blocks == 1, own).otherwise(F.concat(own, with_first))), words, percent), "signature_join")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return first
    parts = connected_components(first).withColumnRenamed("component", "part")
    large = large.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    sizes = large.groupBy("group", "part").count()
    largest = sizes.groupBy("group").agg(
        F.max_by("part", F.struct("count", "part")).alias("largest"), (F.sum("count") - F.max("count")).alias("apart"))
    left_over = stored(large.join(largest.where("apart > 0"), "group"), "signature_join")
    # What lies apart from the largest part, in blocks of its own, with everything.
    own_blocks = F.ceil(F.col("apart") / BLOCK_SETS).cast("int")
    own_block = F.pmod(F.xxhash64(F.lit(5), "node"), own_blocks).cast("int")
    as_right = F.transform(F.sequence(F.lit(0), own_blocks - 1), lambda k: cell(k * blocks + block, False, True))
    as_left = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: cell(own_block * blocks + k, True, False))
    both = F.when(F.col("part") == F.col("largest"), as_right).otherwise(F.concat(as_right, as_left))
    return first.union(_alike(_cells(left_over, both), words, percent))


def linked_documents(docs: DataFrame, percent: int = 85, words: int = 3, recall: float = 0.999) -> DataFrame:
    """The connected group of near-duplicates that every document belongs to.

    Two documents are linked when 100 times the shingles they share are at
    least ``percent`` times those that either has.  Shingles are ``words``
    successive words; only A to Z are lower-cased, and a shorter text is one
    shingle.  ``recall`` is the share of pairs at exactly that similarity whose
    signatures are near enough to be compared; nearer pairs are found more
    surely.

    Returns one row per input row: ``doc_id``; ``n_shingles``;
    ``component_id``, the smallest doc_id that links lead to, its own included;
    ``kept``, whether that is its own.  Texts without words (null, empty, blank)
    have no shingles and are linked with nothing.  Repeated rows are linked.
    Rows without a doc_id have the component_id of those they are linked with;
    where no row of a group has one, it is null and all are kept.  An empty
    table gives no rows.
    """
    index = SignatureIndex(percent / 100, recall)
    sketches = stored(_sketches(docs, words, index), "signature_join")
    id_and_text = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    classes = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min(id_and_text).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
    ).withColumn("node", F.monotonically_increasing_id()), "signature_join")

    groups = connected_components(_near_signatures(classes, index)).withColumnRenamed("component", "group")
    candidates = classes.select("node", "first", "n_shingles").join(groups, "node")
    blocks = candidates.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = stored(candidates.join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(4), "node"), "blocks").cast("int")), "signature_join")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    same = F.col("first.doc_id").eqNullSafe(F.col("id")) & (F.col("first.text_hash") == F.col("hash"))
    # Dealt by document whatever the size: candidates that just fit into a broadcast would soon outgrow it.
    members = stored(placed.join(texts.hint("merge"), same).groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("group", "blocks", "block", "text"))), "signature_join")

    parts = connected_components(_confirmed(members, words, percent))
    found = classes.select("digest", "node", F.col("first.doc_id").alias("first_id")).join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = found.join(smallest, "component").select("digest", "component_id")
    return sketches.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
