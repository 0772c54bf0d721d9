"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0].lower() for d in cur.description]
    return names, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def rows_of_df(df, names=None) -> list[tuple]:
    if names is not None:
        df = df.select(*names)
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same(df, tables_dir: str, sql: str) -> None:
    names, expected = rows_of_sql(tables_dir, sql)
    actual = rows_of_df(df, names)
    if actual == expected:
        return
    have, want = set(actual), set(expected)
    missing = [r for r in expected if r not in have][:5]
    extra = [r for r in actual if r not in want][:5]
    raise AssertionError(f"{len(actual)} rows, expected {len(expected)}; missing {missing}, extra {extra}")
