"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["course_offerings", "roster", "assignment_grades", "quiz_grades", "grade_events", "grading_policies"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_duck(con, sql: str, digits: int) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v, digits) for v in r) for r in cur.fetchall()]


def rows_of_spark(df, digits: int) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def compare(df, con, sql: str, digits: int = 9) -> list[str]:
    """Differences between the Spark and DuckDB results (empty when they agree)."""
    s_names, s_rows = rows_of_spark(df, digits)
    d_names, d_rows = rows_of_duck(con, sql, digits)
    problems = []
    if s_names != d_names:
        problems.append(f"columns differ: spark {s_names} vs sql {d_names}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if a != b:
            problems.append(f"first differing row:\n spark {a}\n sql   {b}")
            break
    return problems
