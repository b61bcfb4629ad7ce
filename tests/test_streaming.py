"""Streaming jobs: results equal the batch answer whatever the batch boundaries, and survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorewright.operators import events as cell_ops
from scorewright.plans import jobs
from scorewright.sources import schemas, tables
from scorewright.streaming import grade_events as ge
from scorewright.streaming.grade_events import StreamPaths
from scorewright.streaming import jobs as streams


def _split_feed(spark, small_dir, folder, parts):
    """Write the feed as ``parts`` files in arrival order, each event's copy one file later."""
    ev = tables.read_grade_events(spark, small_dir)
    ordered = ev.withColumn("_part", F.pmod(F.col("event_id"), F.lit(parts)))
    for p in range(parts):
        chunk = ordered.where(F.col("_part") == p).drop("_part")
        copies = ordered.where(F.col("_part") == (p - 1) % parts).limit(3).drop("_part") if p else None
        if copies is not None:
            chunk = chunk.unionByName(copies)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part_{p:03d}"))
    return ev


@pytest.fixture()
def feed(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    ev = _split_feed(spark, small_dir, folder, parts=4)
    return folder, ev


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cells_equal_batch_merge_over_many_batches(spark, feed, scratch_dir):
    folder, ev = feed
    paths = StreamPaths(os.path.join(scratch_dir, "cells"))
    q = ge.start_grade_cells(spark, os.path.join(folder, "*", "*.parquet"), paths, max_files_per_trigger=1)
    ge.await_stream(q)
    got = ge.current_cells(spark, paths).select("course_id", "sid", "item", "points", "max_points",
                                                "last_recorded_at", "n_events")
    want = cell_ops.cell_winners(ev).select("course_id", "sid", "item", "points", "max_points",
                                            "last_recorded_at", "n_events")
    assert _sorted(got) == _sorted(want)
    batches = spark.read.parquet(paths.log).select("batch").distinct().count()
    assert batches >= 2


def test_ingest_restart_keeps_each_event_once(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "arriving")
    ev = tables.read_grade_events(spark, small_dir)
    half = ev.where(F.col("event_id") % 2 == 0)
    rest = ev.where(F.col("event_id") % 2 == 1)
    half.coalesce(1).write.parquet(os.path.join(folder, "a"))
    paths = StreamPaths(os.path.join(scratch_dir, "ingest"))
    glob = os.path.join(folder, "*", "*.parquet")
    ge.await_stream(ge.start_ingest(spark, glob, paths))
    # The job stops; more events arrive, including copies of events already stored.
    rest.unionByName(half.limit(5)).coalesce(1).write.parquet(os.path.join(folder, "b"))
    ge.await_stream(ge.start_ingest(spark, glob, paths))
    got = ge.ingested_events(spark, paths)
    assert got.count() == ev.select("event_id").distinct().count()
    assert _sorted(got) == _sorted(ev.distinct())


def test_late_events_and_daily_counts_match_batch(spark, small_dir):
    late = {r.course_id: r for r in streams.stream_late_events(spark, small_dir).collect()}
    ev = tables.read_grade_events(spark, small_dir).dropDuplicates(["event_id"])
    delay = (F.unix_micros("recorded_at") - F.unix_micros("submitted_at"))
    want = ev.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.when(delay > 48 * 3600 * 10**6, 1).otherwise(0)).alias("late"))
    for r in want.collect():
        assert late[r.course_id].n_events == r.n
        assert late[r.course_id].n_late == r.late
    daily = streams.stream_daily_submissions(spark, small_dir)
    assert daily.agg(F.sum("n_events")).first()[0] == ev.count()


def test_stream_course_grades_equal_full_regrade(spark, small_dir):
    streamed = streams.stream_course_grades(spark, small_dir)
    batch = jobs.regrade_after_events(spark, small_dir)
    cols = ["course_id", "sid", "final_score", "final_grade"]
    assert _sorted(streamed.select(*cols)) == _sorted(batch.select(*cols))


def test_course_grades_over_many_batches(spark, small_dir, feed, scratch_dir):
    from scorewright.streaming import course_grades

    folder, _ = feed
    paths = StreamPaths(os.path.join(scratch_dir, "grades"))
    q = course_grades.start_course_grades(
        spark, tables.read_roster(spark, small_dir), tables.read_assignment_grades(spark, small_dir),
        tables.read_quiz_grades(spark, small_dir), os.path.join(folder, "*", "*.parquet"), paths,
        max_files_per_trigger=1)
    ge.await_stream(q)
    streamed = course_grades.current_grades(spark, paths)
    batch = jobs.regrade_after_events(spark, small_dir)
    cols = ["course_id", "sid", "final_score", "final_grade"]
    assert _sorted(streamed.select(*cols)) == _sorted(batch.select(*cols))


def test_feed_schema_is_declared(spark, small_dir):
    s = ge.event_stream(spark, tables.table_path(small_dir, "grade_events") + "*")
    assert s.isStreaming
    assert s.schema == schemas.GRADE_EVENTS
