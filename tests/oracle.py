"""Compares Spark results with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "usage_lines", "station_visits", "stations", "ip_ranges", "access_log", "camera_messages", "camera_records",
    "text_lines", "blocklist", "friend_lists", "command_log", "cell_puts", "train_samples",
    "customer", "part", "lineitem", "pages", "nation", "events", "documents", "labels",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and isinstance(v[0][0], str) and not hasattr(v[0], "asDict"):
            return tuple(sorted((k, _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    out = []
    for row in rows:
        vals = []
        for x, t in zip(row, types):
            if isinstance(x, dict) and t.upper().startswith("STRUCT"):
                x = tuple(x.values())
            elif isinstance(x, dict) and set(x) == {"key", "value"}:
                x = dict(zip(x["key"], x["value"]))
            vals.append(_norm(x, digits))
        out.append(tuple(vals))
    return cols, out


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(con, sql, digits)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df, digits)
    key = lambda r: repr(r)
    got_sorted, exp_sorted = sorted(got, key=key), sorted(expected, key=key)
    if got_sorted != exp_sorted:
        gset, eset = set(map(repr, got_sorted)), set(map(repr, exp_sorted))
        extra = [r for r in got_sorted if repr(r) not in eset][:5]
        missing = [r for r in exp_sorted if repr(r) not in gset][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"
        )
