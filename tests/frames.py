"""Comparing a Spark result with a DuckDB result as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["issues_raw", "roadmap_raw", "roadmap_weekly", "issue_changes", "roadmap_changes", "landed_docs",
          "watch_sources", "file_events", "alert_rules"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm_value(v.asDict())
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in rel.fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda r: tuple((x is None, repr(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
