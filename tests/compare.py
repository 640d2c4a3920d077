"""Order-free comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("fx_payloads", "fx_requests", "fx_ndjson", "fx_staging", "fx_mart", "orders")


def norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} ({len(actual)} vs {len(expected)} rows)"
