"""Column operators and CSV helpers on small tables built in the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorewright.operators import columns


def test_apply_transforms_is_sequential(spark):
    df = spark.createDataFrame([("homework_1", 40.0, 4.0)], "item string, points double, bonus double")
    out = columns.apply_transforms(df, {"points": F.col("points") + F.col("bonus"), "share": F.col("points") / 80})
    assert [tuple(r) for r in out.collect()] == [("homework_1", 44.0, 4.0, 0.55)]


def test_headers_family_and_drop(spark):
    df = spark.createDataFrame([("abc", 1.0, 10, "t", 2.0, 10, 3.0, 10)],
                               ["SID", "Homework 1", "Homework 1 - Max Points", "Homework 1 - Submission Time",
                                "Homework 10", "Homework 10 - Max Points", "Homework 2", "Homework 2 - Max Points"])
    norm = columns.drop_columns_containing(columns.normalize_headers(df), "submission")
    assert "HOMEWORK_1_-_MAX_POINTS" in norm.columns and not any("SUBMISSION" in c for c in norm.columns)
    fam = columns.select_column_family(norm, r"HOMEWORK_\d+", key="SID")
    assert fam.columns == ["SID", "HOMEWORK_1", "HOMEWORK_10", "HOMEWORK_2"]
    lower = norm.toDF(*[c.lower().replace("_-_", "_") for c in norm.columns])
    assert columns.paired_items(lower) == [("homework_1", "homework_1_max_points"),
                                           ("homework_2", "homework_2_max_points"),
                                           ("homework_10", "homework_10_max_points")]


def test_paired_items_rejects_gaps(spark):
    df = spark.createDataFrame([(1.0, 1.0, 10)], ["homework_1", "homework_2", "homework_1_max_points"])
    with pytest.raises(ValueError):
        columns.paired_items(df)


def test_fills(spark):
    df = spark.createDataFrame([(None, None, "x", float("nan"))], "a int, b double, s string, c double")
    filled = columns.fill_numeric_nulls(df).first()
    assert (filled.a, filled.b, filled.s, filled.c) == (0, 0.0, "x", 0.0)
