"""Stored state stays right when inputs change, runs stop halfway or settings differ between runs."""

from __future__ import annotations

import os

from scorewright.functions.keys import quiz_number
from scorewright.plans import jobs
from scorewright.plans.resumable import ResumableGrading
from scorewright.sources import tables
from scorewright.streaming import changelog


def test_grades_follow_a_roster_replaced_in_place(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "inputs")
    for name in ("roster", "assignment_grades", "quiz_grades"):
        tables.read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    before = jobs.letter_grades(spark, folder).count()
    tables.read_roster(spark, small_dir).where("section = 1").write.mode("overwrite").parquet(f"{folder}/roster.parquet")
    assert 0 < jobs.letter_grades(spark, folder).count() < before


def test_a_run_resumed_with_other_units_grades_every_course(spark, small_dir, scratch_dir):
    inputs = (tables.read_roster(spark, small_dir), tables.read_assignment_grades(spark, small_dir),
              tables.read_quiz_grades(spark, small_dir))
    folder = os.path.join(scratch_dir, "units")
    assert ResumableGrading(folder, n_units=8).run(*inputs, max_units=3) == 3
    resumed = ResumableGrading(folder, n_units=4)
    assert resumed.run(*inputs) == 5
    assert resumed.result(spark).count() == jobs.graded_students(spark, small_dir).count()


def test_an_unfinished_attempt_is_never_read(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    complete = spark.range(10)
    changelog.append_batch(complete, log, 0)
    # As a stopped writer leaves it: some rows, no commit record, and a name that sorts first.
    spark.range(3).write.parquet(f"{log}/batch=000000000000/attempt=0")
    assert changelog.read_log(spark, log, complete.schema).count() == 10


def test_reads_of_a_long_log_stay_small(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_EVERY", 5)
    log = os.path.join(scratch_dir, "long")
    expected, most = {}, 0
    for batch in range(17):
        rows = [(k, batch * 10 + k, k % 2) for k in range(batch % 3, 6)]
        expected |= {k: v for k, v, _ in rows}
        frame = spark.createDataFrame(rows, "k long, v long, part int").coalesce(1)
        changelog.append_batch(frame, log, batch, partition_by=["part"], fold_by=["k"])
        found = changelog.read_log(spark, log, frame.schema)
        batches = {f.split("batch=")[1][:12] if "batch=" in f else "snapshot" for f in found.inputFiles()}
        most = max(most, len(batches))
    assert {r.k: r.v for r in changelog.latest_per_key(found, ["k"]).collect()} == expected
    assert most <= 5
    # A batch that is replayed after it was folded changes nothing.
    changelog.append_batch(spark.createDataFrame([(0, -1, 0)], frame.schema), log, 3, partition_by=["part"])
    assert {r.k: r.v for r in changelog.latest_per_key(changelog.read_log(spark, log, frame.schema), ["k"]).collect()} == expected


def test_upserts_leave_the_files_of_unchanged_buckets(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from scorewright.sources import sinks

    inputs, kept = os.path.join(scratch_dir, "inputs"), os.path.join(scratch_dir, "kept")
    export, events = tables.read_assignment_grades(spark, small_dir), tables.read_grade_events(spark, small_dir)
    export.write.parquet(f"{inputs}/assignment_grades.parquet")
    events.write.parquet(f"{inputs}/grade_events.parquet")
    before = {(r.course_id, r.sid, r.item): r.points for r in jobs.apply_grade_events(spark, inputs, table_dir=kept).collect()}
    places = sinks.current_buckets(spark, kept)
    jobs.apply_grade_events(spark, inputs, table_dir=kept)
    assert sinks.current_buckets(spark, kept) == places
    one = events.orderBy("event_id").limit(1).withColumns({
        "event_id": F.lit(10**9), "points": F.lit(-5.0), "recorded_at": F.lit("2030-01-01").cast("timestamp")})
    one.write.mode("append").parquet(f"{inputs}/grade_events.parquet")
    after = {(r.course_id, r.sid, r.item): r.points for r in jobs.apply_grade_events(spark, inputs, table_dir=kept).collect()}
    assert [v for k, v in after.items() if before[k] != v] == [-5.0]
    changed = [b for b, path in sinks.current_buckets(spark, kept).items() if path != places[b]]
    assert len(changed) == 1


def test_quiz_numbers_too_large_for_a_number_are_null(spark):
    files = spark.createDataFrame([("quiz_3_grades.csv",), ("quiz_99999999999_grades.csv",)], "file string")
    assert [r[0] for r in files.select(quiz_number("file")).collect()] == [3, None]


def test_valid_rows_are_published_beside_the_quarantine(spark, small_dir, scratch_dir):
    from scorewright.sources import sinks

    out = os.path.join(scratch_dir, "quarantine")
    jobs.quarantine_invalid_rows(spark, small_dir, out_dir=out)
    for name, valid in jobs.valid_inputs(spark, small_dir).items():
        assert sinks.read_current(spark, f"{out}/valid_{name}").count() == valid.count() > 0


def test_kept_cells_follow_a_grown_export(spark, small_dir, scratch_dir):
    early = os.path.join(scratch_dir, "early")
    tables.read_assignment_grades(spark, small_dir).where("sid < 'h'").write.parquet(f"{early}/assignment_grades.parquet")
    tables.read_grade_events(spark, small_dir).where("event_id % 2 = 0").write.parquet(f"{early}/grade_events.parquet")
    kept = os.path.join(scratch_dir, "kept")
    before = jobs.apply_grade_events(spark, early, table_dir=kept).count()
    grown = jobs.apply_grade_events(spark, small_dir, table_dir=kept)
    fresh = jobs.apply_grade_events(spark, small_dir, table_dir=os.path.join(scratch_dir, "fresh"))
    assert before < grown.count() == fresh.count()
    assert grown.exceptAll(fresh).count() == 0
