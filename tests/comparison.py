"""Helpers that compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("usage_events", "subscribers_a", "subscribers_b", "subscribers_c",
              "city_lookup", "usage_event_types")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float, int)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e6 else float(f"{f:.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, root: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    cols, expected = duckdb_rows(root, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} duckdb {cols}")
        return problems
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    if got != want:
        missing, extra = want - got, got - want
        problems.append(f"{sum(missing.values())} rows only in DuckDB, e.g. {list(missing)[:3]}")
        problems.append(f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}")
    return problems
