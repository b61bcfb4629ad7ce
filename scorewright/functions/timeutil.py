"""Calendar arithmetic on UTC wall-clock time, whatever the session time zone.

Spark renders and shifts ``TIMESTAMP`` values in the session time zone.  Due
dates and submission days are defined in UTC, so these helpers move an
instant into "UTC wall clock as seen by the session" and back.  With a UTC
session they are the identity.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00", "ETC/GMT")


def to_utc_wall(spark: SparkSession, ts: Column) -> Column:
    """Shift ``ts`` so that the session renders its UTC wall-clock fields."""
    tz = _tz(spark)
    return ts if _is_utc(tz) else F.to_utc_timestamp(ts, tz)


def from_utc_wall(spark: SparkSession, ts: Column) -> Column:
    """Inverse of :func:`to_utc_wall`."""
    tz = _tz(spark)
    return ts if _is_utc(tz) else F.from_utc_timestamp(ts, tz)


def add_days_utc(spark: SparkSession, ts: Column, days: int | Column) -> Column:
    d = days if isinstance(days, Column) else F.lit(days)
    return from_utc_wall(spark, F.timestamp_add("DAY", d, to_utc_wall(spark, ts)))


def add_months_utc(spark: SparkSession, ts: Column, months: int | Column) -> Column:
    """Same day of month and time of day (UTC), ``months`` later; clipped to the month's end."""
    m = months if isinstance(months, Column) else F.lit(months)
    return from_utc_wall(spark, F.timestamp_add("MONTH", m, to_utc_wall(spark, ts)))


def utc_date(spark: SparkSession, ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(to_utc_wall(spark, ts))
