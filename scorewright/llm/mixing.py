"""Mixing the sources of a corpus to target weights.

Every source gets a target number of words.  Its documents are then taken a
whole number of times by dependent rounding: two documents with fractional
copy counts exchange words until one count is whole, so that the words taken
stay as they were.  Each group of documents leaves one fractional document;
these meet in the next, smaller level of groups, until one per source is left.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)

# Documents that one group rounds; each further level of groups meets one of so many.
GROUP_DOCUMENTS = 1_000

ITEMS = "doc_id long, text_hash long, source string, size long, source_size long, target double, source_docs long, " \
        "draw double, copies double"


def word_count(text: str) -> F.Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """A target for each row of ``source``, ``source_size``: its weight's part of ``share`` times all sizes.

    Weights go round by source in code-point order, null last.  A target above
    ``most`` times its source's size is cut to that, and what it exceeded is
    dealt again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    fullest = Window.partitionBy(F.lit(0)).orderBy("full_at", F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    # Sources in the order in which a rising level per weight fills them.
    levels = (sizes.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
              .withColumn("left", share * F.sum("source_size").over(everything)
                          - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    level = F.first(F.when(F.col("full_at") > F.col("level"), F.col("level")), ignorenulls=True).over(
        fullest.rowsBetween(Window.unboundedPreceding, 0))
    return levels.withColumn("target", F.coalesce(F.col("weight") * level, most * F.col("source_size"))).drop(
        "weight", "full_at", "left", "level")


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Make all copy counts of a group whole but one, keeping the words they take together."""
    # From long to short, so that the one left open is a short one.
    # Not in the order of the draws, which would favour some documents.
    rows = rows.sort_values(["size", "doc_id", "text_hash"], ascending=False, ignore_index=True)
    whole = np.floor(rows["copies"].to_numpy())
    part, size, draw = rows["copies"].to_numpy() - whole, rows["size"].to_numpy(np.float64), rows["draw"].to_numpy()
    open_ = None
    for i in np.flatnonzero((part > 0) & (size > 0)):
        if open_ is None:
            open_ = i
            continue
        j = open_
        up, down = min(size[i] * (1 - part[i]), size[j] * part[j]), min(size[i] * part[i], size[j] * (1 - part[j]))
        gains, loses, words = (i, j, up) if draw[i] * (up + down) < down else (j, i, down)
        gain, loss = part[gains] + words / size[gains], part[loses] - words / size[loses]
        if size[gains] * (1 - part[gains]) <= size[loses] * part[loses]:
            part[gains], part[loses], open_ = 1.0, max(loss, 0.0), loses
        else:
            part[gains], part[loses], open_ = min(gain, 1.0), 0.0, gains
        if part[open_] in (0.0, 1.0):
            open_ = None
    rows["copies"] = whole + part
    return rows


def copies_to_take(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                   seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    The mix holds ``share`` times the words of all documents, dealt to sources
    as ``source_targets`` says.  A document's expected copies are its source's
    target over its source's size; it is taken that often rounded down or up,
    and the words a source takes differ from its target by less than one
    document.  The same rows and seed give the same copies, however the
    rows are partitioned.

    Returns one row per input row: ``doc_id``, ``size`` (words; 0 for a null or
    blank text), ``source_size``, ``target``, ``taken`` (words, repeats
    counted), ``source``, ``copies`` and ``text_hash`` (Spark's xxhash64 of the
    text).  A null source is a source of its own.  An empty table gives no rows.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                               F.col("source").cast("string"), word_count("text").alias("size")), "mixing")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    targets = stored(source_targets(sizes, weights, share, most), "mixing")

    def draw(level: int) -> F.Column:
        """A number from 0 to 1 for each document, a new one on every level."""
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "doc_id", "text_hash"), F.lit(2**53)) / float(2**53)

    items = (sized.join(targets.withColumnRenamed("source", "its_source"), sized["source"].eqNullSafe(F.col("its_source")))
             .withColumn("draw", F.lit(0.0))
             .withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
             .select(*(c.split()[0] for c in ITEMS.split(", "))))
    largest = targets.agg(F.max("source_docs")).first()[0] or 0

    open_ = (F.col("copies") != F.floor("copies")) & (F.col("size") > 0)
    settled, group = [], GROUP_DOCUMENTS
    while True:
        groups = F.ceil(F.col("source_docs") / group)
        part = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text_hash"), groups).alias("part")
        items = stored(items.withColumn("draw", draw(group)).groupBy("source", part).applyInPandas(_settle, ITEMS), "mixing")
        if group >= largest:
            break
        settled.append(items.where(~open_))
        items, group = items.where(open_), group * GROUP_DOCUMENTS
    for level in settled:
        items = items.union(level)
    # One document per source is still open, and empty texts never met another.
    part = F.col("copies") - F.floor("copies")
    copies = (F.floor("copies") + F.when(draw(0) < part, 1).otherwise(0)).cast("long")
    return items.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies", "text_hash")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """``docs`` with each row repeated as often as ``copies_to_take`` says, or left out; all columns stay."""
    taken = copies_to_take(docs, weights, share, most, seed)
    taken = taken.groupBy(F.col("doc_id").alias("_taken_id"), F.col("text_hash").alias("_taken_hash")).agg(
        F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    # Equal rows count together, so that their copies are given out once.
    distinct = docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"), row).groupBy(
        "_id", "_hash").agg(F.first("_row").alias("_row"))
    same = distinct["_id"].eqNullSafe(taken["_taken_id"]) & (distinct["_hash"] == taken["_taken_hash"])
    repeated = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return distinct.join(taken, same).select("_row", repeated.alias("_copy")).select("_row.*")
