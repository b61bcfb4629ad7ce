"""Readers for the stored course tables (Parquet, one folder per table).

Each reader declares its schema, so Spark never runs an inference pass and the
Parquet scan only decodes the columns a query actually uses (column pruning and
filter pushdown happen in the scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorewright.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema."""
    if name not in schemas.TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(schemas.TABLES)}")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "roster")


def read_assignment_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "assignment_grades")


def read_quiz_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quiz_grades")


def read_grade_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grade_events")


def read_course_offerings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "course_offerings")


def read_grading_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grading_policies")
