"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from swapgrid.sources.schemas import TABLE_NAMES


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Rows of ``sql`` over the raw tables of ``source_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return int(value)
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 4):+020.4f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    """Spark rows equal the SQL rows as a multiset (or in order), with a
    relative tolerance on floating values."""
    columns, expected = duck_rows(source_dir, sql)
    assert spark_df.columns == columns, f"columns {spark_df.columns} != {columns}"
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row {g} != expected {w}"
