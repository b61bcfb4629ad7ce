"""Packing documents into fixed-length training sequences.

Documents are tokenized once; each is cut into full sequences and one rest.
The rests are packed from the histogram of their lengths: lengths are placed
longest first, each on the shortest pack that still has room, and only counts
of packing patterns change.  The patterns are as few as the sequence length
allows, however many documents there are; pieces find their place in them by
their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.llm.storage import stored

SEQUENCE_TOKENS = 2048

PIECES = ("doc_id long, start long, length int, ids_crc32 long, doc_tokens long, task int, nth int")
SLOTS = "length int, first long, last long, sequence long, offset int"


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in a sequence) and how many sequences follow each.

    ``counts`` gives the pieces per length.  Every piece is placed; no pattern
    is longer than ``capacity``.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by tokens so far
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fill = next((f for f in range(capacity - length + 1) if packs.get(f)), None)
            if fill is None:
                packs[length].append(((length,), left))
                break
            pattern, n = packs[fill].pop()
            used = min(left, n)
            if n > used:
                packs[fill].append((pattern, n - used))
            packs[fill + length].append(((*pattern, length), used))
            left -= used
    return [pack for _, found in sorted(packs.items()) for pack in found]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in each pattern, which ranks of its length go there and to which sequence and offset."""
    taken: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return slots


def _pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    from scorewright.llm.token_ids import END_BYTES, encoder

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(encode(text) + END_BYTES)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, task, int(seen[length])))
                    seen[length] += 1
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    names = StructType.fromDDL(PIECES).names
    schema = pa.schema([(n, pa.int32() if n in ("length", "task", "nth") else pa.int64()) for n in names])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies in sequences of at most ``capacity`` tokens.

    A document's tokens are its ids and
    an end id, so that a null or empty text has one.  Returns one row per piece:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of the piece's little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    Repeated rows are packed as often as they occur.  An empty table gives no
    sequences.
    """
    spark = docs.sparkSession
    pieces = stored(_pieces(docs, tokenizer_file, capacity), "packing")
    # At most one count per length reaches the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    slots = spark.createDataFrame(_slots(pack_histogram(counts, capacity)), SLOTS)

    # A piece's rank in its length: those of earlier tasks, then those before it in its own.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = pieces.groupBy("length", "task").count().select(
        "length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # Slots are cut where tasks change, so that a piece meets only the slots of its own task.
    last = F.coalesce(F.lead("before").over(Window.partitionBy("length").orderBy("task")), F.lit(2**62))
    by_task = by_task.withColumn("after", last)
    own = (by_task.join(slots, "length").where("first < after and last > before")
           .groupBy("length", "task", "before").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "offset"))).alias("own")))
    rank = F.col("before") + F.col("nth")
    slot = F.element_at(F.filter("own", lambda s: s["first"] <= rank), -1)
    return pieces.join(own, ["length", "task"]).withColumn("slot", slot).select(
        "doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens",
        (F.col("slot.sequence") + rank - F.col("slot.first")).alias("sequence_id"), F.col("slot.offset").cast("long").alias("offset"))
