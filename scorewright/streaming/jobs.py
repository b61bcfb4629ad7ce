"""Streaming job entry points: each runs its stream over the feed below ``data_dir`` to the end.

Each function takes ``(spark, data_dir)``, runs its Structured Streaming query
with an available-now trigger (every file present is processed, in as many
micro-batches as the source options give, and the query stops), and returns
the job's result table.  ``state_dir`` holds the checkpoint and the change
log; pass the same folder again to resume, or leave it out for a fresh run
below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.session import run_folder
from scorewright.sources import tables
from scorewright.streaming import course_grades, grade_events
from scorewright.streaming.grade_events import StreamPaths


def _events_path(data_dir: str) -> str:
    # A glob matches both a single Parquet file and a folder of files.
    return tables.table_path(data_dir, "grade_events") + "*"


def _paths(spark: SparkSession, job: str, state_dir: str | None) -> StreamPaths:
    return StreamPaths(state_dir or run_folder(spark, job))


def ingest_grade_events(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming ingest: each event stored once across redeliveries and restarts."""
    paths = _paths(spark, "ingest_grade_events", state_dir)
    grade_events.await_stream(grade_events.start_ingest(spark, _events_path(data_dir), paths))
    return grade_events.ingested_events(spark, paths)


def stream_grade_cells(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming upsert of the current value of every grade cell."""
    paths = _paths(spark, "stream_grade_cells", state_dir)
    grade_events.await_stream(grade_events.start_grade_cells(spark, _events_path(data_dir), paths))
    return grade_events.current_cells(spark, paths).select(
        "course_id", "sid", "item", "points", "max_points", "last_recorded_at", "n_events")


def stream_daily_submissions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Event-time counts of submissions per course, item and UTC day."""
    paths = _paths(spark, "stream_daily_submissions", state_dir)
    grade_events.await_stream(grade_events.start_daily_submissions(spark, _events_path(data_dir), paths))
    return grade_events.daily_submissions(spark, paths)


def stream_late_events(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """How late grade changes reach the records, per course."""
    paths = _paths(spark, "stream_late_events", state_dir)
    grade_events.await_stream(grade_events.start_late_events(spark, _events_path(data_dir), paths))
    return grade_events.late_events(spark, paths)


def stream_course_grades(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Final grades kept current while change events stream in, regrading only affected students."""
    paths = _paths(spark, "stream_course_grades", state_dir)
    q = course_grades.start_course_grades(
        spark, tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir),
        tables.read_quiz_grades(spark, data_dir), _events_path(data_dir), paths)
    grade_events.await_stream(q)
    return course_grades.current_grades(spark, paths)
