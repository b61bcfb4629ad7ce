"""Fingerprints of documents that stay alike when a text is edited.

A fingerprint counts the hashed byte triplets of a text in buckets and keeps,
for every bucket, only the quartile that its count falls into, and the text's
length on a logarithmic scale.  Two fingerprints are compared by how far apart
their quartiles are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.storage import stored

BUCKETS = 1024
LENGTH_STEP = 1.2  # lengths within one step get the same or the next code

# Bytes that make up a triplet with the one at the same place: near and farther neighbours.
TRIPLETS = ((1, 2), (1, 3), (2, 5))


def _bucket_counts(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (second, third) in enumerate(TRIPLETS):
        n = len(codes) - third
        if n > 0:
            triplets = codes[:n] | codes[second : second + n] << np.uint32(8) | codes[third:] << np.uint32(16)
            hashed = (triplets + np.uint32(salt << 24)) * np.uint32(2654435761)
            counts += np.bincount((hashed ^ hashed >> np.uint32(15)) * np.uint32(2246822519) >> np.uint32(22), minlength=BUCKETS)
    return counts


def fingerprint(text: str | None) -> str:
    """The digest of a text in hexadecimal: a length code, then two bits per bucket.

    Equal texts have equal fingerprints; a null text counts as empty.
    """
    content = (text or "").encode()
    counts = _bucket_counts(content)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = (codes << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8)
    length = min(255, round(np.log(len(content) + 1) / np.log(LENGTH_STEP)))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1 (equal fingerprints).

    Each bucket adds the square of the steps between its quartiles, and each
    step between the lengths beyond the first adds a hundredth of the range; at
    the difference that unrelated quartiles have on average, or beyond it, the
    likeness is 0.
    """
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    shifts = np.array([6, 4, 2, 0], np.uint8)
    steps = (a[1:, None] >> shifts & 3).astype(np.int64) - (b[1:, None] >> shifts & 3)
    unrelated = 2.5 * BUCKETS
    length = max(0, abs(int(a[0]) - int(b[0])) - 1)
    return float(max(0.0, 1 - (steps**2).sum() / unrelated - length / 100))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter of code points replaced by as many, or all, from the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


ROWS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compared(doc_id: int | None, text: str, mark: str, following: str, following_mark: str) -> tuple:
    changed = edited(text, following)
    changed_mark = fingerprint(changed)
    return (doc_id, len(text), sha256(changed.encode()).hexdigest(), mark, changed_mark,
            likeness(mark, changed_mark), likeness(mark, following_mark))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, compared with each other and with the next document's.

    The next document is that of the next higher doc_id; after the last comes
    the first.  Documents without an id come first, and those with the same id
    are ordered by text.  Returns one row per input row: ``doc_id``,
    ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text
    counts as empty; an empty table gives no rows.
    """
    names = [field.split()[0] for field in ROWS.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Complete rows for all but the last document of a partition; the first and last texts as rows of their own."""
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()

        def batch_of(rows: list[tuple], first: str | None = None, last: str | None = None) -> pa.RecordBatch:
            columns = [list(c) for c in zip(*rows)] if rows else [[]] * len(names)
            for i in (2, 3, 4):  # half as long as bytes
                columns[i] = [value and bytes.fromhex(value) for value in columns[i]]
            types = [pa.int64(), pa.int64(), *[pa.binary()] * 3, pa.float64(), pa.float64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            n = len(rows)
            return pa.record_batch([*arrays, pa.array([part] * n, pa.int32()), pa.array([first] * n, pa.string()),
                                    pa.array([last] * n, pa.string())], names=[*names, "part", "first", "last"])

        first = before = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                here = (doc_id, text, fingerprint(text))
                if before is None:
                    first = text
                else:
                    rows.append(_compared(*before, *here[1:]))
                before = here
            yield batch_of(rows)
        if before is not None:
            yield batch_of([(before[0], None, None, None, None, None, None)], first, before[1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = stored(ordered.mapInArrow(
        compare, f"{ROWS.replace('string', 'binary')}, part int, first string, last string"), "fingerprints")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compared(r["doc_id"], r["last"], fingerprint(r["last"]), r["next"], fingerprint(r["next"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], batch_schema)

    batch_schema = pa.schema([(n, t) for n, t in zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()])])
    # One row per partition that has documents.
    by_part = Window.orderBy("part")
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = found.where("last is not null").select(
        "doc_id", "last", F.coalesce(F.lead("first").over(by_part), F.first("first").over(whole)).alias("next"))
    digests = {"edited_sha256", "fingerprint", "edited_fingerprint"}
    return found.where("last is null").select(*(F.lower(F.hex(n)).alias(n) if n in digests else n for n in names)).union(ends.mapInArrow(finish, ROWS))
