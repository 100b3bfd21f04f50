"""Run a query's reference SQL in DuckDB and compare its rows with Spark's."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("trade_wire", "feed_frames", "trade_history", "listings", "watch_settings")


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rows]


def canon(x):
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, (list, tuple)):
        return tuple(canon(e) for e in x)
    if isinstance(x, float):
        return x
    return x


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(("f", "nan" if math.isnan(x) else f"{x:.6g}"))
        else:
            out.append(("v", repr(x)))
    return out


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9)
    return a == b


def compare(spark_rows: list[tuple], sql_rows: list[tuple]) -> list:
    """Differences between two row multisets (empty when they agree)."""
    left = sorted((tuple(canon(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(canon(x) for x in r) for r in sql_rows), key=_key)
    if len(left) != len(right):
        return [("row count", len(left), len(right))]
    return [(a, b) for a, b in zip(left, right) if not all(same(x, y) for x, y in zip(a, b))]
