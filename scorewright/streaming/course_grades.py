"""Keep every course's final grades current while grade changes stream in.

The job starts from a graded baseline.  Each micro-batch receives the cells
whose winning event changed (a streaming aggregation in update mode), stores
them in the cell log partitioned by a hash bucket of the student, and regrades
only the students owning those cells, reading back only their buckets:
their rows are picked from roster, export and quiz tables by a semi-join on
the small set of affected keys, merged with their current cells and scored.
The regraded rows go to the grade log; the current grades are the newest row
per (course, sid) across baseline and log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorewright.functions.keys import lower_key
from scorewright.operators import events as cell_ops
from scorewright.plans.grading import grade_course
from scorewright.sources import sinks
from scorewright.streaming import changelog
from scorewright.streaming.grade_events import (
    CELL_KEYS,
    CELL_SCHEMA,
    StreamPaths,
    run_stream,
    cell_state,
    event_stream,
)


# Students are spread over this many buckets of the cell log; a micro-batch
# reads back only the buckets of the students it changed.
CELL_BUCKETS = 64
BUCKETED_CELLS = T.StructType(list(CELL_SCHEMA.fields) + [T.StructField("bucket", T.IntegerType())])


def student_bucket(course_id, sid):
    """Bucket of a student's cells: a stable hash of (course, sid)."""
    return F.pmod(F.xxhash64(course_id, sid), F.lit(CELL_BUCKETS)).cast(T.IntegerType())


def start_course_grades(spark: SparkSession, roster: DataFrame, assignments: DataFrame, quizzes: DataFrame,
                        events_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Publish the baseline grades (once) and start regrading affected students per micro-batch."""
    baseline_dir = paths.sub("baseline")
    if sinks.current_version(spark, baseline_dir) is None:
        sinks.publish(grade_course(roster, assignments, quizzes), baseline_dir)
    cells_log, grades_log = paths.sub("cells"), paths.sub("grades")
    stream = cell_state(event_stream(spark, events_path, max_files_per_trigger))

    def handler(changed: DataFrame, batch_id: int) -> None:
        bucketed = changed.withColumn("bucket", student_bucket(F.col("course_id"), F.col("sid")))
        written = changelog.append_batch(bucketed, cells_log, batch_id, partition_by=["bucket"], fold_by=CELL_KEYS)
        # The batch is read back from what was written, so the stateful
        # aggregation behind it runs once.
        this_batch = spark.read.schema(BUCKETED_CELLS).parquet(written)
        buckets = [r["bucket"] for r in this_batch.select("bucket").distinct().collect()]
        if not buckets:
            return
        affected = this_batch.select("course_id", "sid").distinct()
        log = changelog.read_log(spark, cells_log, BUCKETED_CELLS).where(F.col("bucket").isin(buckets))
        cells = changelog.latest_per_key(log.join(affected, ["course_id", "sid"], "left_semi"), CELL_KEYS)
        mine = assignments.join(affected, (assignments.course_id == affected.course_id)
                                & (F.lower(assignments.sid) == affected.sid), "left_semi")
        export = cell_ops.cells_to_export(cells, mine)
        keyed_roster = roster.withColumn("_netid", lower_key("netid"))
        roster_rows = keyed_roster.join(
            affected, (keyed_roster.course_id == affected.course_id) & (keyed_roster._netid == affected.sid),
            "left_semi").drop("_netid")
        # Quiz rows are matched by e-mail, so only those of affected students are merged.
        emails = roster_rows.select(F.col("course_id").alias("_course"), lower_key("email_address").alias("_email")).distinct()
        quiz_rows = quizzes.join(emails, (F.col("course_id") == F.col("_course")) & (F.lower("email") == F.col("_email")), "left_semi")
        regraded = grade_course(roster_rows, export, quiz_rows)
        changelog.append_batch(regraded, grades_log, batch_id, fold_by=["course_id", "sid"])

    return run_stream(stream, paths, "update", handler, available_now)


def current_grades(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Newest graded row per (course, sid): the baseline, overridden by regraded rows."""
    base = sinks.read_current(spark, paths.sub("baseline"))
    log = changelog.read_log(spark, paths.sub("grades"), base.schema)
    both = base.withColumn("batch", F.lit(-1).cast("long")).unionByName(log)
    return changelog.latest_per_key(both, ["course_id", "sid"]).select(*base.columns)
