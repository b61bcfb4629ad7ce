"""Column-level operators: ordered transforms, header normalization, column families, fills.

These shape any DataFrame by its column names, the way course exports are
organised: one column per assessed item, found by pattern.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_transforms(df: DataFrame, transforms: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in order, so later expressions see earlier results."""
    for name, expr in transforms.items():
        df = df.withColumn(name, expr)
    return df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Upper-case every column name and turn spaces into ``_`` (``Homework 1 - Max Points``
    becomes ``HOMEWORK_1_-_MAX_POINTS``)."""
    return df.toDF(*[c.upper().replace(" ", "_") for c in df.columns])


def drop_columns_containing(df: DataFrame, text: str) -> DataFrame:
    """Drop every column whose name contains ``text`` (case-insensitive)."""
    return df.drop(*[c for c in df.columns if text.lower() in c.lower()])


def select_column_family(df: DataFrame, regex: str, key: str | None = None) -> DataFrame:
    """The key column and every column whose whole name matches ``regex``, in table order."""
    pattern = re.compile(regex)
    cols = [c for c in df.columns if pattern.fullmatch(c)]
    return df.select(*([key] if key else []), *cols)


def paired_items(df: DataFrame, kind: str = "homework") -> list[tuple[str, str]]:
    """(points, maximum) column pairs of one item kind, ordered by item number.

    ``homework_10`` is paired with ``homework_10_max_points``, never with
    ``homework_1``'s; a points column without its maximum (or the reverse)
    is an error.
    """
    points, maxima = ({int(c.split("_")[1]): c for c in select_column_family(df, rf"{kind}_\d+{end}").columns}
                      for end in ("", "_max_points"))
    if set(points) != set(maxima):
        raise ValueError(f"{kind} points {sorted(points)} and maxima {sorted(maxima)} do not pair up")
    if not points:
        raise ValueError(f"no {kind} columns")
    return [(points[n], maxima[n]) for n in sorted(points)]


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Set null (and NaN) to ``value`` in every numeric column; strings are untouched."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.fillna(value, subset=numeric)
