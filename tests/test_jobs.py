"""Whole jobs: resumable grading, idempotent event merges, reports and tolerant keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scorewright.plans import jobs
from scorewright.plans.resumable import ResumableGrading
from scorewright.sources import tables


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_resumable_grading_after_stops(spark, small_dir, scratch_dir):
    table_dir = os.path.join(scratch_dir, "resumable")
    inputs = (tables.read_roster(spark, small_dir), tables.read_assignment_grades(spark, small_dir),
              tables.read_quiz_grades(spark, small_dir))
    job = ResumableGrading(table_dir, n_units=4)
    assert job.run(*inputs, max_units=1) == 1
    # A unit interrupted after writing rows but before its commit record.
    staged, _ = job.stage(*inputs)
    unfinished = [u for u in range(4) if u not in job.finished_units(spark)][0]
    from scorewright.plans.grading import grade_course

    part = spark.read.parquet(f"{staged}/roster").where(F.col("unit") == unfinished).drop("unit")
    grade_course(part, inputs[1], inputs[2]).write.parquet(
        os.path.join(table_dir, "units", f"unit={unfinished}", "attempt=interrupted"))
    partial = job.result(spark)
    assert partial.count() < jobs.graded_students(spark, small_dir).count()
    from scorewright.plans.resumable import unit_of

    assert partial.where(unit_of(F.col("course_id"), 4) == unfinished).count() == 0
    assert job.run(*inputs) == 3
    assert job.run(*inputs) == 0
    final = job.result(spark)
    assert _sorted(final) == _sorted(jobs.graded_students(spark, small_dir))


def test_apply_grade_events_is_idempotent(spark, small_dir, scratch_dir):
    table_dir = os.path.join(scratch_dir, "cells")
    first = _sorted(jobs.apply_grade_events(spark, small_dir, table_dir=table_dir))
    second = _sorted(jobs.apply_grade_events(spark, small_dir, table_dir=table_dir))
    assert first == second


def test_event_winner_rules(spark):
    from scorewright.operators import events

    # Made-up events for one cell: a later record wins, ties go to the larger id, copies count once.
    rows = [
        (1, "C", "ABC", "homework_1", 5.0, 10, "2020-01-01 00:00:00", "2020-01-02 00:00:00"),
        (2, "C", "abc", "homework_1", 7.0, 10, "2020-01-01 00:00:00", "2020-01-03 00:00:00"),
        (3, "C", "abc", "homework_1", None, 10, "2020-01-01 00:00:00", "2020-01-03 00:00:00"),
        (3, "C", "abc", "homework_1", None, 10, "2020-01-01 00:00:00", "2020-01-03 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "event_id long, course_id string, sid string, item string, points double, "
                                     "max_points int, submitted_at string, recorded_at string") \
        .withColumn("submitted_at", F.to_timestamp("submitted_at")) \
        .withColumn("recorded_at", F.to_timestamp("recorded_at"))
    w = events.cell_winners(df).collect()
    assert len(w) == 1
    assert (w[0].sid, w[0].points, w[0].last_event_id, w[0].n_events) == ("abc", None, 3, 3)


def test_stage_counts_are_consistent(spark, small_dir):
    counts = {r.stage: r.n_rows for r in jobs.grade_course_stage_counts(spark, small_dir).collect()}
    assert counts["graded"] <= counts["combined"] <= counts["roster_students"]
    assert counts["roster_rows"] == tables.read_roster(spark, small_dir).count()


def test_tolerant_keys_keep_every_strictly_graded_student(spark, small_dir):
    strict = {(r.course_id, r.sid): r.final_score for r in jobs.letter_grades(spark, small_dir).collect()}
    tolerant = {(r.course_id, r.sid): r.final_score
                for r in jobs.letter_grades_stripped_keys(spark, small_dir).collect()}
    # Quiz rows under a padded e-mail join their student's other rows, so a
    # score can only rise: the merged quiz columns keep the best grade.
    for key, score in strict.items():
        assert tolerant[key] is not None and score is not None
        assert tolerant[key] >= score
    assert len(tolerant) >= len(strict)


def test_report_lists_every_statistic(spark, small_dir, scratch_dir):
    report = {r.statistic: r.n_rows for r in jobs.grading_analysis_report(
        spark, small_dir, out_dir=os.path.join(scratch_dir, "report")).collect()}
    assert {"score_histogram", "box_by_item", "linear_fit_band", "correlation_matrix"} <= set(report)
    assert all(n > 0 for n in report.values())


def test_letter_changes_only_list_changes(spark, small_dir):
    changes = jobs.letter_changes_after_events(spark, small_dir).collect()
    assert changes
    for r in changes:
        assert r.letter_before != r.letter_after


def test_resumable_units_without_courses_count_as_finished(spark, small_dir, scratch_dir):
    inputs = (tables.read_roster(spark, small_dir), tables.read_assignment_grades(spark, small_dir),
              tables.read_quiz_grades(spark, small_dir))
    job = ResumableGrading(os.path.join(scratch_dir, "many_units"), n_units=32, parallel_units=8)
    assert job.run(*inputs) == 32
    assert job.run(*inputs) == 0
    assert job.result(spark).count() == jobs.graded_students(spark, small_dir).count()


def test_statistics_do_not_depend_on_adaptive_execution(spark, small_dir):
    from oracle import compare, duck

    from scorewright.plans import reference_sql as sql

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        con = duck(small_dir)
        for job, query in ((jobs.box_by_grade, sql.BOX_BY_GRADE), (jobs.item_density, sql.ITEM_DENSITY),
                           (jobs.sorted_assignment_export, sql.SORTED_ASSIGNMENT_EXPORT)):
            assert not compare(job(spark, small_dir), con, query)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
