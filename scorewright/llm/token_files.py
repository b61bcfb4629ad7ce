"""A file format for tokenized documents, small on disk and readable one document at a time.

The files are Parquet tables of blocks.  A block holds consecutive documents,
each compressed by itself with one zstandard dictionary that was trained on
serialized id arrays, plus the index of where each document's bytes begin and
a hash of the dictionary.  The dictionary lies beside the blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.session import run_folder

# Documents that the dictionary is trained on, about; the files are exact whatever it learned.
DICTIONARY_DOCUMENTS = 1_000
DICTIONARY_BYTES = 64 * 1024

# Compressed bytes after which a block is closed.
BLOCK_BYTES = 1024 * 1024

BLOCKS = ("part int, block int, dictionary_hash string, doc_ids array<long>, starts array<long>, "
          "n_tokens array<long>, offsets array<int>, frames binary")


def _ids(encode, text: str | None) -> bytes:
    from scorewright.llm.token_ids import END_BYTES

    return encode(text) + END_BYTES


def train_dictionary(docs: DataFrame, tokenizer_file: str, documents: int = DICTIONARY_DOCUMENTS) -> bytes:
    """A zstandard dictionary from about so many documents, spread evenly over the table.

    Too few or too uniform samples give an empty dictionary, with which frames
    are compressed on their own.
    """
    import zstandard

    from scorewright.llm.token_ids import encoder

    n = docs.count()
    spread = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(max(1, n // documents))) == 0
    texts = docs.where(spread).select("text").limit(2 * documents).toLocalIterator()
    encode = encoder(tokenizer_file).encode
    samples = [_ids(encode, r["text"]) for r in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Write the ids of every text, each with an end id, to ``folder`` in ascending doc_id order.

    A null text counts as empty.  Documents without an id come first; those
    with the same id are ordered by text.
    """
    import zstandard

    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file)
    name = sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        from scorewright.llm.token_ids import encoder

        encode, part = encoder(tokenizer_file).encode, TaskContext.get().partitionId()
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        block, start, rows, frames, size = 0, 0, [], [], 0

        def closed() -> pa.RecordBatch:
            doc_ids, starts, n_tokens, offsets = map(list, zip(*rows))
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "dictionary_hash": [name],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "starts": pa.array([starts], pa.list_(pa.int64())),
                "n_tokens": pa.array([n_tokens], pa.list_(pa.int64())), "offsets": pa.array([offsets], pa.list_(pa.int32())),
                "frames": pa.array([b"".join(frames)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = _ids(encode, text)
                frames.append(compress(ids))
                rows.append((doc_id, start, len(ids) // 4, size))
                start, size = start + len(ids) // 4, size + len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield closed()
                    block, rows, frames, size = block + 1, [], [], 0
        if rows:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{folder}/blocks")


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    """The dictionary of a folder (at most 64 KB) and its hash."""
    row = spark.read.parquet(f"{folder}/dictionary").first()
    return row["dictionary_hash"], bytes(row["dictionary"])


def _decompressor(name: str, dictionary: bytes, expected: str):
    import zstandard

    if name != expected:
        raise ValueError(f"the block was written with dictionary {expected}, not {name}")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).decompress


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), all from the files."""
    name, dictionary = _dictionary(spark, folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                decompress = _decompressor(name, dictionary, row["dictionary_hash"])
                ends = [*row["offsets"][1:], len(row["frames"])]
                ids = [decompress(row["frames"][a:b]) for a, b in zip(row["offsets"], ends)]
                yield pa.record_batch({
                    "part": pa.array([row["part"]] * len(ids), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["starts"], pa.int64()),
                    "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(i) for i in ids], pa.int64())})

    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per written partition
    before = sizes.select(F.col("part").alias("of"), F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    rows = blocks.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(before, rows["part"] == before["of"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, of which only its own bytes are decompressed; None where the folder has no such document."""
    name, dictionary = _dictionary(spark, folder)
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    begin = F.element_at("offsets", F.col("at"))
    end = F.coalesce(F.get("offsets", F.col("at")), F.length("frames"))
    found = (spark.read.parquet(f"{folder}/blocks").withColumn("at", at).where("at > 0")
             .select("dictionary_hash", F.substring("frames", begin + 1, end - begin).alias("frame")).first())
    if found is None:
        return None
    return np.frombuffer(_decompressor(name, dictionary, found["dictionary_hash"])(bytes(found["frame"])), "<u4")


def tokenized_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files in a new folder of the shared storage and read them back (see ``read_token_files``).

    Every row gives one; repeated rows repeat, and an empty table gives none.
    """
    folder = run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, folder, tokenizer_file)
    return read_token_files(docs.sparkSession, folder)
