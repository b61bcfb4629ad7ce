"""Merging the grade change feed into homework/exam cells.

A cell is (course_id, sid in lower case, item).  Among a cell's events the one
recorded last wins, ties going to the larger event id; a redelivered event
(same id, identical row) counts once.  Winners are found with one partially
aggregated ``max`` over (recorded_at, event_id, ...) structs, so no cell or
course is collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators.combine import export_students
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

CELL_KEYS = ["course_id", "sid", "item"]


# Buckets of students that a stored cell table is kept in.
CELL_BUCKETS = 64


def in_buckets(cells: DataFrame) -> DataFrame:
    """``cells`` with ``bucket``, the same for all cells of a student."""
    return cells.withColumn("bucket", F.pmod(F.xxhash64("course_id", "sid"), F.lit(CELL_BUCKETS)).cast("int"))


def event_cells(events: DataFrame) -> DataFrame:
    """Events keyed by cell: lower-cased sid; everything else unchanged."""
    return events.withColumn("sid", F.lower("sid"))


def cell_winners(events: DataFrame) -> DataFrame:
    """Per cell: the winning event's points, maximum, recorded_at and id, and the distinct event count."""
    keyed = event_cells(events)
    win = F.max(F.struct("recorded_at", "event_id", "points", "max_points")).alias("_w")
    agg = keyed.groupBy(*CELL_KEYS).agg(win, F.count_distinct("event_id").alias("n_events"))
    return agg.select(*CELL_KEYS, F.col("_w.points").alias("points"), F.col("_w.max_points").alias("max_points"),
                      F.col("_w.recorded_at").alias("last_recorded_at"), F.col("_w.event_id").alias("last_event_id"),
                      "n_events")


def export_cells(assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The export's cells: one row per student (as graded) and item with points and maximum."""
    rows = export_students(assignments, policy)
    structs = [F.struct(F.lit(i).alias("item"), F.col(i).alias("points"),
                        F.col(f"{i}_max_points").alias("max_points")) for i in policy.graded_items()]
    return rows.select("course_id", "sid", F.inline(F.array(*structs)))


def merge_cells(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply event winners to stored cells (an upsert on the cell key).

    ``current`` has the cell key, points, max_points, source, last_recorded_at
    and last_event_id (null for export values).  An event replaces a cell only
    when it is newer than the event that last decided it, so applying the same
    events again changes nothing.
    """
    w = winners.select(*CELL_KEYS, F.col("points").alias("_ep"), F.col("max_points").alias("_em"),
                       F.col("last_recorded_at").alias("_er"), F.col("last_event_id").alias("_ei"))
    j = current.join(w, CELL_KEYS, "full")
    newer = F.col("_er").isNotNull() & (
        F.col("last_recorded_at").isNull()
        | (F.struct(F.col("_er"), F.col("_ei")) > F.struct(F.col("last_recorded_at"), F.col("last_event_id"))))
    return j.select(
        *CELL_KEYS,
        F.when(newer, F.col("_ep")).otherwise(F.col("points")).alias("points"),
        F.when(newer, F.col("_em")).otherwise(F.col("max_points")).cast(T.IntegerType()).alias("max_points"),
        F.when(newer, F.lit("event")).otherwise(F.col("source")).alias("source"),
        F.when(newer, F.col("_er")).otherwise(F.col("last_recorded_at")).alias("last_recorded_at"),
        F.when(newer, F.col("_ei")).otherwise(F.col("last_event_id")).alias("last_event_id"),
    )


def initial_cells(assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stored-cell form of the export, before any event."""
    return export_cells(assignments, policy).select(
        *CELL_KEYS, F.col("points").cast(T.DoubleType()).alias("points"),
        F.col("max_points").cast(T.IntegerType()).alias("max_points"), F.lit("export").alias("source"),
        F.lit(None).cast(T.TimestampType()).alias("last_recorded_at"),
        F.lit(None).cast(T.LongType()).alias("last_event_id"))


def follow_export(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Stored cells brought up to the current export: an event's value stays, others follow the export.

    Both have the columns of ``initial_cells``.  New cells are added; a cell
    that the export no longer holds keeps its last value.
    """
    values = ["points", "max_points", "source", "last_recorded_at", "last_event_id"]
    both = stored.select(*CELL_KEYS, F.struct(*values).alias("_stored")).join(
        exported.select(*CELL_KEYS, F.struct(*values).alias("_exported")), CELL_KEYS, "full")
    cell = F.when(F.col("_stored.source") == "event", F.col("_stored")).otherwise(F.coalesce("_exported", "_stored"))
    return both.select(*CELL_KEYS, cell.alias("_cell")).select(*CELL_KEYS, "_cell.*")


def apply_events(assignments: DataFrame, events: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Current value of every cell: the export's cells with the event winners applied."""
    return merge_cells(initial_cells(assignments, policy), cell_winners(events))


def cell_history(assignments: DataFrame, events: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every value that a cell has had, with the time from which and until which it stood.

    A cell starts with the export's value, if it has one, since ever; of events
    recorded at the same time only the one with the largest id stands.  The
    value that still stands has no end.
    """
    standing = event_cells(events).groupBy(*CELL_KEYS, "recorded_at").agg(
        F.max(F.struct("event_id", "points", "max_points")).alias("_e")).select(
        *CELL_KEYS, "_e.*", F.col("recorded_at").alias("valid_from"))
    exported = initial_cells(assignments, policy).select(
        *CELL_KEYS, F.col("last_event_id").alias("event_id"), "points", "max_points",
        F.col("last_recorded_at").alias("valid_from"))
    by_time = Window.partitionBy(*CELL_KEYS).orderBy(F.col("event_id").isNotNull(), "valid_from")
    return exported.unionByName(standing).withColumn("valid_to", F.lead("valid_from").over(by_time)).select(
        *CELL_KEYS, "event_id", "points", "max_points", "valid_from", "valid_to")


def cells_to_export(cells: DataFrame, assignments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Export rows with their points and maxima replaced by the current cells.

    Names come from the export (students known only from events have no
    names and cannot be matched to quiz rows, so they are not added).
    """
    items = policy.graded_items()
    wide = cells.groupBy("course_id", "sid").agg(
        *[F.max(F.when(F.col("item") == i, F.struct(F.lit(1).alias("has"), "points", "max_points"))).alias(f"_c_{i}")
          for i in items])
    base = export_students(assignments, policy)
    j = base.join(wide, ["course_id", "sid"], "left")
    cols = []
    for i in items:
        has = F.col(f"_c_{i}.has").isNotNull()
        cols += [F.when(has, F.col(f"_c_{i}.points")).otherwise(F.col(i)).alias(i),
                 F.when(has, F.col(f"_c_{i}.max_points")).otherwise(F.col(f"{i}_max_points"))
                 .alias(f"{i}_max_points")]
    return j.select("course_id", "first_name", "last_name", "sid", *cols)
