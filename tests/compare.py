"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["landed_lines", "tenant_config", "phi_members", "mask_policies"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duckdb(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, ordered: bool = False):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    if ordered:
        expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
        actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    else:
        expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
        actual = rows_of_spark(df)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    diffs = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
