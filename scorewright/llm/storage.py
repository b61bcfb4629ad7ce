"""Intermediate tables in the shared folder, so that lost executors cost no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.session import run_folder


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written as Parquet below the checkpoint folder and read back: computed once, lineage cut."""
    spark = frame.sparkSession
    path = run_folder(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
