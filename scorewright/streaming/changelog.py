"""An append-only change log written from ``foreachBatch``, read back as "latest row per key".

Each micro-batch appends the rows it changed under ``batch=<id>/attempt=<uuid>``.
A batch that is replayed after a failure (same id, same input, same state)
writes a second attempt instead of touching the first.  An attempt is marked
after its last row; readers keep one marked attempt per batch, so every batch
counts exactly once and unfinished attempts never.

Every ``FOLD_EVERY`` batches the log is folded: the latest row of every key is
written as a snapshot.  Readers take the newest snapshot and the few batches
after it, however long the stream has run.  Nothing is deleted or overwritten;
folded batches and older snapshots may be removed once no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.sources import folders

# Batches after which a log is folded; their marks share a folder.
FOLD_EVERY = 20


def _marks(log_dir: str) -> str:
    return f"{log_dir.rstrip('/')}-marks"


def _snapshots(log_dir: str) -> str:
    return f"{log_dir.rstrip('/')}-snapshots"


def _written(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_batch(df: DataFrame, log_dir: str, batch_id: int, partition_by: Sequence[str] = (),
                 fold_by: Sequence[str] = ()) -> str:
    """Append one micro-batch's rows to the log; returns the folder written.

    ``partition_by`` splits the batch into sub-folders (e.g. a key bucket) so
    that readers interested in a few keys can prune the rest.  With ``fold_by``,
    the keys of which only the latest row counts, the log is folded when due.
    """
    spark, attempt = df.sparkSession, uuid.uuid4().hex
    path = f"{log_dir.rstrip('/')}/batch={int(batch_id):012d}/attempt={attempt}"
    _written(df, path, partition_by)
    folders.mark(spark, f"{_marks(log_dir)}/{int(batch_id) // FOLD_EVERY:012d}/{int(batch_id):012d}.{attempt}")
    if fold_by and (batch_id + 1) % FOLD_EVERY == 0:
        fold(spark, log_dir, df.schema, fold_by, batch_id, partition_by)
    return path


def fold(spark: SparkSession, log_dir: str, schema: T.StructType, keys: Sequence[str], batch_id: int,
         partition_by: Sequence[str] = ()) -> None:
    """Write the latest row of every key, up to this batch, as the log's newest snapshot."""
    name = f"{int(batch_id):012d}.{uuid.uuid4().hex}"
    latest = latest_per_key(read_log(spark, log_dir, schema), keys, keep_batch=True)
    _written(latest, f"{_snapshots(log_dir)}/{name}", partition_by)
    folders.mark(spark, f"{_marks(log_dir)}/snapshots/{name}")


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """The committed rows that count, with their ``batch`` number: the newest snapshot's and those of later batches.

    An empty or missing log gives an empty DataFrame of ``schema`` plus ``batch``.
    """
    log_dir = log_dir.rstrip("/")
    full = T.StructType([*(f for f in schema.fields if f.name != "batch"), T.StructField("batch", T.LongType())])
    snapshot = next(reversed(folders.names(spark, f"{_marks(log_dir)}/snapshots")), None)
    folded = int(snapshot.split(".")[0]) if snapshot else -1
    attempts: dict[int, str] = {}
    for batches in folders.names(spark, _marks(log_dir)):
        if batches != "snapshots" and int(batches) >= (folded + 1) // FOLD_EVERY:
            for batch, attempt in (name.split(".") for name in folders.names(spark, f"{_marks(log_dir)}/{batches}")):
                if int(batch) > folded:
                    attempts.setdefault(int(batch), f"{log_dir}/batch={batch}/attempt={attempt}")
    parts = []
    if snapshot:
        parts.append(spark.read.schema(full).parquet(f"{_snapshots(log_dir)}/{snapshot}"))
    if attempts:
        parts.append(spark.read.schema(full).option("basePath", log_dir).parquet(*attempts.values()).select(*full.names))
    if not parts:
        return spark.createDataFrame([], full)
    return parts[0] if len(parts) == 1 else parts[0].select(*full.names).unionByName(parts[1])


def latest_per_key(log: DataFrame, keys: Sequence[str], keep_batch: bool = False) -> DataFrame:
    """Per key, the row written by the highest batch (a partially aggregated max)."""
    keys = list(keys)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    agg = log.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [*values, *(["batch"] if keep_batch else [])]])
