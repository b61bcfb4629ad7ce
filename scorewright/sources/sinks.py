"""Writers: versioned table publication and per-course CSV files.

Nothing here deletes a caller's folder.  A table folder holds immutable
versions; a version becomes current only after its data has been committed
and a small pointer record naming it has been written, so readers never see a
half-written table and a failed run leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.sources import folders

_POINTER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("version", T.StringType()),
])


# Which folder holds each bucket of a table.
_PLACES = "bucket int, path string"


def new_version_name() -> str:
    """Sortable, unique version name: milliseconds since the epoch and a random suffix."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet",
            partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of ``table_dir`` and make it current.

    Returns the version's folder.  The data is written by the executors in
    parallel; only the one-row pointer is created on the driver.
    """
    spark = df.sparkSession
    version = new_version_name()
    path = f"{table_dir.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    pointer = spark.createDataFrame([(path,)], "path string")
    pointer.coalesce(1).write.mode("errorifexists").json(f"{table_dir.rstrip('/')}/versions/version={version}")
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest published version, or None when nothing was published."""
    try:
        pointers = spark.read.schema(_POINTER).json(f"{table_dir.rstrip('/')}/versions")
    except Exception as exc:  # the pointer folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = pointers.agg(F.max(F.struct("version", "path")).alias("v")).first()
    return row["v"]["path"] if row and row["v"] else None


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published version below {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish_buckets(df: DataFrame, table_dir: str, bucket: str = "bucket") -> dict[int, str]:
    """Replace the buckets of a stored table that ``df`` has rows of, and keep the files of all others.

    A list of where each bucket lies is written last and makes the new version
    current; returns that list.
    """
    spark = df.sparkSession
    version = new_version_name()
    path = f"{table_dir.rstrip('/')}/{version}"
    df.hint("rebalance", bucket).write.mode("errorifexists").partitionBy(bucket).parquet(path)
    new = {int(name.partition("=")[2]): f"{path}/{name}" for name in folders.names(spark, path) if name.startswith(f"{bucket}=")}
    places = {**current_buckets(spark, table_dir), **new}
    spark.createDataFrame(sorted(places.items()), _PLACES).coalesce(1).write.mode("errorifexists").json(
        f"{table_dir.rstrip('/')}/places/{version}")
    return places


def current_buckets(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Where each bucket of a stored table lies; empty when nothing was published."""
    folder = f"{table_dir.rstrip('/')}/places"
    complete = [v for v in folders.names(spark, folder) if "_SUCCESS" in folders.names(spark, f"{folder}/{v}")]
    return {r["bucket"]: r["path"] for r in spark.read.schema(_PLACES).json(f"{folder}/{complete[-1]}").collect()} if complete else {}
