"""Structured Streaming jobs over the grade change feed.

Every job reads the feed as a file stream with a declared schema, drops
redelivered events with streaming de-duplication on ``event_id`` (the state
keeps every id seen, so copies are dropped however far apart they arrive),
and keeps its results in a change log written from ``foreachBatch`` (see
:mod:`scorewright.streaming.changelog`).  The checkpoint folder holds offsets
and state, so a stopped job resumes where it stopped and a replayed batch
writes nothing twice.  No watermark is used: late events are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorewright.functions.timeutil import utc_date
from scorewright.sources import schemas
from scorewright.streaming import changelog

LATE_AFTER_HOURS = 48
MICROS_PER_HOUR = 3600 * 1_000_000


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its change log."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    @property
    def log(self) -> str:
        return f"{self.root.rstrip('/')}/log"

    def sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of new files below ``path`` (declared schema, no inference)."""
    reader = spark.readStream.schema(schemas.GRADE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_events(stream: DataFrame) -> DataFrame:
    """Each event once, across batches and restarts (state: every event id seen)."""
    return stream.dropDuplicates(["event_id"])


def run_stream(query_df: DataFrame, paths: StreamPaths, mode: str, handler, available_now: bool = True) -> StreamingQuery:
    writer = (query_df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def await_stream(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


# ---------------------------------------------------------------- ingest

def start_ingest(spark: SparkSession, events_path: str, paths: StreamPaths,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each new event once to the event table."""
    events = distinct_events(event_stream(spark, events_path, max_files_per_trigger))

    def handler(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, paths.log, batch_id)

    return run_stream(events, paths, "append", handler, available_now)


def ingested_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return changelog.read_log(spark, paths.log, schemas.GRADE_EVENTS).drop("batch")


# ---------------------------------------------------------------- grade cells

CELL_KEYS = ["course_id", "sid", "item"]
CELL_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()), T.StructField("sid", T.StringType()),
    T.StructField("item", T.StringType()), T.StructField("points", T.DoubleType()),
    T.StructField("max_points", T.IntegerType()), T.StructField("last_recorded_at", T.TimestampType()),
    T.StructField("last_event_id", T.LongType()), T.StructField("n_events", T.LongType()),
])


def cell_state(events: DataFrame) -> DataFrame:
    """Streaming aggregation: the winning event and the event count of every cell."""
    keyed = distinct_events(events).withColumn("sid", F.lower("sid"))
    agg = keyed.groupBy(*CELL_KEYS).agg(
        F.max(F.struct("recorded_at", "event_id", "points", "max_points")).alias("_w"),
        F.count(F.lit(1)).alias("n_events"))
    return agg.select(*CELL_KEYS, F.col("_w.points").alias("points"), F.col("_w.max_points").alias("max_points"),
                      F.col("_w.recorded_at").alias("last_recorded_at"),
                      F.col("_w.event_id").alias("last_event_id"), "n_events")


def start_grade_cells(spark: SparkSession, events_path: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert the changed cells into the cell table after every micro-batch."""
    cells = cell_state(event_stream(spark, events_path, max_files_per_trigger))

    def handler(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, paths.log, batch_id, fold_by=CELL_KEYS)

    return run_stream(cells, paths, "update", handler, available_now)


def current_cells(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return changelog.latest_per_key(changelog.read_log(spark, paths.log, CELL_SCHEMA), CELL_KEYS)


# ---------------------------------------------------------------- daily submissions

DAILY_KEYS = ["course_id", "item", "day", "sid"]
DAILY_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("sid", T.StringType()),
    T.StructField("n_events", T.LongType()),
])


def start_daily_submissions(spark: SparkSession, events_path: str, paths: StreamPaths,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Event-time counts per course, item, UTC day and student, updated every micro-batch."""
    events = distinct_events(event_stream(spark, events_path, max_files_per_trigger))
    per_student = events.select("course_id", "item", utc_date(spark, F.col("submitted_at")).alias("day"),
                                F.lower("sid").alias("sid")) \
        .groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("n_events"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, paths.log, batch_id, fold_by=DAILY_KEYS)

    return run_stream(per_student, paths, "update", handler, available_now)


def daily_submissions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    current = changelog.latest_per_key(changelog.read_log(spark, paths.log, DAILY_SCHEMA), DAILY_KEYS)
    return current.groupBy("course_id", "item", "day").agg(
        F.sum("n_events").cast(T.LongType()).alias("n_events"), F.count(F.lit(1)).alias("n_students"))


# ---------------------------------------------------------------- late events

LATE_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()), T.StructField("n_events", T.LongType()),
    T.StructField("n_late", T.LongType()), T.StructField("max_delay_hours", T.DoubleType()),
])


def start_late_events(spark: SparkSession, events_path: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per course: distinct events, events recorded more than 48 hours late, largest delay."""
    events = distinct_events(event_stream(spark, events_path, max_files_per_trigger))
    delay = (F.unix_micros("recorded_at") - F.unix_micros("submitted_at"))
    per_course = events.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(delay > F.lit(LATE_AFTER_HOURS * MICROS_PER_HOUR), 1).otherwise(0))
        .cast(T.LongType()).alias("n_late"),
        F.max(delay.cast(T.DoubleType()) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, paths.log, batch_id, fold_by=["course_id"])

    return run_stream(per_course, paths, "update", handler, available_now)


def late_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return changelog.latest_per_key(changelog.read_log(spark, paths.log, LATE_SCHEMA), ["course_id"])
