"""Runs a DataFrame and a DuckDB statement over the same table folder and compares rows."""

from __future__ import annotations

import collections
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
