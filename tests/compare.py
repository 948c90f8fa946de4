"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= float_tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
