"""Comparison helpers: rows as sorted tuples, doubles compared with a relative tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

INPUT_TABLES = ("raw_observations", "api_responses", "series_catalog")


def normalize(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None or isinstance(v, float) else str(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"{a} != {e}"


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(normalize(v) for v in r) for r in result.fetchall()]
