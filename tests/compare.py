"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("raw_repositories", "raw_commits", "raw_pull_requests", "raw_pull_request_events", "landed_files")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables of ``tables_dir``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalise(value):
    """A comparable form of one value: floats rounded, instants as naive UTC, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows, columns=None, all_columns=None) -> Counter:
    if columns is not None:
        idx = [all_columns.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def diff(spark_df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> str:
    """'' when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    cols = [c for c in s_cols if c not in ignore]
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return f"columns missing from reference: {missing}"
    left = as_multiset(s_rows, cols, s_cols)
    right = as_multiset(d_rows, cols, d_cols)
    if left == right:
        return ""
    only_s = list((left - right).elements())[:3]
    only_d = list((right - left).elements())[:3]
    return f"{sum((left - right).values())} rows only in Spark, e.g. {only_s}; {sum((right - left).values())} only in reference, e.g. {only_d}"
