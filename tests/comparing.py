"""Comparison of query results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["request_logs", "requests", "raw_requests", "provider_models", "log_lines", "saved_filters"]


def duck(data_dir: str, sql: str):
    """Run reference SQL in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def as_bag(rows) -> list[tuple]:
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=repr)


def assert_same_rows(df, data_dir: str, sql: str):
    got = as_bag(rows_of(df))
    want = as_bag(duck(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    assert got == want
