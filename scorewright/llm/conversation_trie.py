"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

Every turn becomes an id of 128 bits.  Distinct conversations are range-sharded
by their turn ids, so that a shard holds neighbours of the trie.  Within a
shard, padded matrices of turn ids are sorted; where a row differs from the
one before, nodes start, and sums between those starts give every node's
figures at each depth.  A node that reaches over a shard's edge has a part in
each of the shards; those parts are added up by a digest of the node's turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import stored
from scorewright.session import checkpoint_root

# Turns that one shard holds, about; a shard is worked on in the memory of one task.
SHARD_TURNS = 1_000_000

# Turns that one padded matrix is wide; rows alike in all of them go on to the next matrix.
PANEL_TURNS = 8

NO_ID = np.iinfo(np.int64).max

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends binary, shared binary, parent_shared binary")


def gather_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """``conv_id`` and ``turns``, an array of role and text in the order of ``turn`` (null first), from one row per turn.

    A null role or text becomes an empty one.  Turns of equal number follow by
    role, then text; repeated rows stay.  ``keys`` are further columns that
    keep conversations apart; turns already dealt to tasks by one of them are not
    dealt again.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id", *keys).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _turn_ids(turns: str) -> Column:
    """Two hashes for every turn, one after the other."""
    def of(turn: Column) -> Column:
        parts = [F.coalesce(turn[c].cast("string"), F.lit("")) for c in ("role", "text")]
        return F.array(F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts))

    return F.flatten(F.transform(turns, of))


def _end_digests(members: DataFrame) -> DataFrame:
    """Per sequence the SHA-256 of its conversations' ids, ascending and joined by commas.

    Ids are joined in runs where they lie in order; only the runs of a
    sequence meet in one task, which hashes them one after the other.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
            texts = list(map(str, ids.tolist()))
            joined = [",".join(texts[i:j]) for i, j in zip(starts, [*starts[1:], len(a)])]
            yield pa.record_batch({"a": a[starts], "b": b[starts], "first_id": ids[starts], "ids": pa.array(joined, pa.string())})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()), batch.column("ids").to_pylist()):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((*last, digest.digest()))
                last, digest = key, sha256(ids.encode())
            yield _digest_rows(done)
        if last is not None:
            yield _digest_rows([(*last, digest.digest())])

    key = ["a", "b"]
    named = members.where("conv_id IS NOT NULL").select(*key, "conv_id")
    joined = named.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id").mapInArrow(
        runs, "a long, b long, first_id long, ids string")
    return joined.repartition(*key).sortWithinPartitions(*key, "first_id").mapInArrow(digests, "a long, b long, ends binary")


def _digest_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    a, b, ends = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "ends": pa.array(ends, pa.binary())})


def _panel(ids: np.ndarray, first: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Turn ids ``depth`` to ``depth + PANEL_TURNS`` of each row, padded with the smallest long."""
    turns = depth + np.arange(PANEL_TURNS)
    there = turns < lengths[:, None]
    at = np.where(there, first[:, None] + turns, 0)
    return np.where(there[:, :, None], ids[at] if len(ids) else np.int64(0), np.iinfo(np.int64).min)


def sorted_paths(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of turn ids, shorter ones first, and how many turns each shares with the row before it.

    ``ids`` holds the two hashes of all rows' turns, one row after the other.
    The first row shares -1 turns.
    """
    first = np.cumsum(lengths) - lengths
    order, shared = np.arange(len(lengths)), np.full(len(lengths), -1)
    at, run, depth = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), 0
    while len(at):
        rows = order[at]
        panel = _panel(ids, first[rows], lengths[rows], depth).reshape(len(rows), -1)
        by = np.lexsort((*panel.T[::-1], run))
        rows, panel, run = rows[by], panel[by].reshape(len(rows), PANEL_TURNS, 2), run[by]
        order[at] = rows
        changed = np.ones((len(rows), PANEL_TURNS), bool)
        changed[1:] = np.logical_or.accumulate((panel[1:] != panel[:-1]).any(axis=2), axis=1)
        within = np.concatenate([[False], run[1:] == run[:-1]])
        alike = depth + PANEL_TURNS - changed.sum(axis=1)
        shorter = np.minimum(lengths[rows], np.concatenate([[0], lengths[rows[:-1]]]))
        shared[at[within]] = np.minimum(alike, shorter)[within]
        # Rows that go on and are alike so far meet again in the next matrix.
        tied = within & ~changed[:, -1]
        run = np.cumsum(~tied)
        more = (tied | np.concatenate([tied[1:], [False]])) & (lengths[rows] > depth + PANEL_TURNS)
        at, run, depth = at[more], run[more], depth + PANEL_TURNS
    return order, shared


def _prefix_digests(path: np.ndarray, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns of a path."""
    so_far = blake2b(digest_size=16)
    found = [so_far.digest()]
    for turn in path[:depth]:
        so_far.update(turn.tobytes())
        found.append(so_far.copy().digest())
    return found


def _shard_nodes(table: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, depth by depth.

    ``before`` and ``after`` say how many turns its first and its last row
    share with the neighbouring shards (-1: there is none).
    """
    lengths = pc.list_value_length(table["words"]).to_numpy().astype(np.int64)
    ids = pc.list_flatten(table["path"]).to_numpy().reshape(-1, 2)
    order, shared = sorted_paths(ids, lengths)
    first = (np.cumsum(lengths) - lengths)[order]
    lengths, shared[0] = lengths[order], before
    words = pc.list_flatten(table["words"]).to_numpy()
    convs = table["n_convs"].to_numpy()[order]
    conv_id = pc.fill_null(table["conv_id"], NO_ID).to_numpy()[order]
    ends = table["ends"].combine_chunks().take(pa.array(order))
    edges = (_prefix_digests(ids[first[0] :], before), _prefix_digests(ids[first[-1] :], after))

    # Words of each row's turns from the current depth on, and of those turns that no earlier row has.
    total = np.concatenate([[0], np.cumsum(words)])
    rest = total[first + lengths] - total[first]
    new = total[first + lengths] - total[first + np.clip(shared, 0, None)]
    leaf = np.concatenate([shared[1:], [after]]) < lengths

    alive = np.arange(len(lengths))
    parent, parent_edge = np.full(len(lengths), NO_ID), np.zeros(len(lengths), np.int8)
    depth = 0
    while len(alive):
        starts = np.flatnonzero((shared[alive] < depth) | (np.arange(len(alive)) == 0))
        sizes = np.diff([*starts, len(alive)])

        def summed(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(np.int64), starts)

        smallest = np.minimum.reduceat(conv_id[alive], starts)
        edge = np.zeros(len(starts), np.int8)
        if alive[-1] == len(lengths) - 1 and depth <= after:
            edge[-1] = 2
        if alive[0] == 0 and depth <= before:
            edge[0] = 1
        heads = alive[starts]
        own_end = pa.array(heads, mask=lengths[heads] != depth)
        yield pa.record_batch({
            "conv_id": pa.array(smallest, mask=smallest == NO_ID),
            "depth": np.full(len(starts), depth),
            "parent_conv_id": pa.array(parent[heads], mask=parent[heads] == NO_ID),
            "n_convs": summed(convs[alive]),
            "n_children": summed((shared[alive] <= depth) & (lengths[alive] > depth)),
            "n_leaves": summed(leaf[alive]),
            "saved_tokens": summed(convs[alive] * rest[alive] - np.minimum(new, rest)[alive]),
            "ends": ends.take(own_end),
            "shared": pa.array([edges[e - 1][depth] if e else None for e in edge.tolist()], pa.binary()),
            "parent_shared": pa.array([edges[e - 1][depth - 1] if e else None for e in parent_edge[heads].tolist()], pa.binary())})
        parent[alive], parent_edge[alive] = np.repeat(smallest, sizes), np.repeat(edge, sizes)
        alive = alive[lengths[alive] > depth]
        if depth:
            rest[alive] -= words[first[alive] + depth - 1]
        depth += 1


def _alike(a: list[int], b: list[int]) -> int:
    """How many turns two paths share at their beginning."""
    differing = (i for i, (x, y) in enumerate(zip(a, b)) if x != y)
    return next(differing, min(len(a), len(b))) // 2


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all beginnings of conversations, one row per node.

    ``conversations`` has one row per conversation: ``conv_id`` and ``turns``,
    an array of structs with ``role`` and ``text`` (see ``gather_turns``); null
    ones count as empty.  Each distinct sequence of first turns is a node, the
    empty one too; the conversations that begin with it are its members.
    Returns ``conv_id``, the smallest of its members; ``depth``, its number of
    turns; ``parent_conv_id``, the same of its parent (null for the root);
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes
    of its subtree, itself included; ``saved_tokens``, the words that its
    subtree need not repeat when every node's last text is kept once instead
    of once per member; ``ends_sha256``, the SHA-256 of the ids of those
    members that end here, ascending and joined by commas.

    Repeated rows are members of their own.  A null ``conv_id`` counts as a
    member, but is never the smallest one where another is, nor among the ids
    that are hashed.  No conversations give no nodes.  The turns of a single
    conversation, 16 bytes each, must fit into the memory of a task.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    words = F.transform("turns", lambda turn: F.coalesce(
        F.regexp_count(turn["text"].cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    members = stored(
        conversations.select(F.col("conv_id").cast("long"), turns.alias("turns"))
        .select("conv_id", _turn_ids("turns").alias("path"), words.alias("words"))
        .withColumn("a", F.xxhash64("path")).withColumn("b", F.xxhash64(F.lit(1), "path")), "conversation_trie")
    sequences = members.groupBy("a", "b").agg(
        F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    sequences = stored(sequences.join(_end_digests(members), ["a", "b"], "left").drop("a", "b"), "conversation_trie")

    turns_in_all = sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    checkpoint_root(conversations.sparkSession)
    shards = sequences.repartitionByRange(-(-turns_in_all // SHARD_TURNS) or 1, "path").withColumn(
        "shard", F.spark_partition_id()).checkpoint()
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    shared = [_alike(a["last"], b["first"]) for a, b in zip(edges, edges[1:])]
    around = {e["shard"]: pair for e, pair in zip(edges, zip([-1, *shared], [*shared, -1]))}

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            yield from _shard_nodes(table, *around[table["shard"][0].as_py()])

    nodes = stored(shards.mapInArrow(nodes_of, NODES), "conversation_trie")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    over_edges = stored(nodes.where("shared IS NOT NULL").groupBy("shared").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in sums), F.max("ends").alias("ends"), F.max("parent_shared").alias("parent_shared")), "conversation_trie")
    whole = nodes.where("shared IS NULL").unionByName(over_edges.select(*nodes.columns))
    parents = over_edges.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("whole_parent"))
    no_ends = F.lit(sha256(b"").hexdigest())
    return whole.join(parents, "parent_shared", "left").select(
        "conv_id", "depth", F.coalesce("whole_parent", "parent_conv_id").alias("parent_conv_id"), *sums,
        F.coalesce(F.lower(F.hex("ends")), no_ends).alias("ends_sha256"))
