"""Joining per-group summaries back onto large tables.

Statistics often compute one row per group (a course, a course and item)
and join it back onto the values.  The summary is first written as Parquet, so
it is computed once and Spark knows its size in bytes: a small one is broadcast,
so that the values stay where they are, and a larger one is joined by a shuffle,
where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from scorewright.session import run_folder


def written(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared folder and read back: computed once, its size known."""
    path = run_folder(frame.sparkSession, "summaries")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def attach_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join a per-group summary onto a large table; its size in bytes decides how."""
    return big.join(written(small), on if isinstance(on, Column) else list(on), how)
