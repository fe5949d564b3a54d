"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ("patient_stays", "signals", "care_units", "code_texts", "registry_decisions", "decision_edits", "sync_cursors")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    got = rows_of(df.collect())
    assert df.columns == cols
    if got != expected:
        extra = [r for r in got if r not in set(expected)][:5]
        missing = [r for r in expected if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}")
