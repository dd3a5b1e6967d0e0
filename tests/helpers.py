"""Comparison helpers: run SQL in DuckDB over a table folder and compare row sets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("card_txns", "txn_scores", "epoch_history", "model_importances", "metric_reports",
          "category_dictionary", "score_txns")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        v = round(v, 6)
        return int(v) if v.is_integer() else v  # a nullable integer column arrives as floats
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if hasattr(v, "__len__") and not isinstance(v, str)
                         else _norm(None if pd.isna(v) else v) for v in rec))
    # Order by the exact (non-float) fields first, then by the whole row.
    return sorted(out, key=lambda r: (tuple("" if isinstance(x, (float, tuple)) else repr(x) for x in r),
                                      repr(r)))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(b))
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, tol: float = 1e-6) -> None:
    cols = spark_df.columns
    got = rows(spark_df.toPandas(), cols)
    want = rows(duck_df, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert _close(a, b, tol), (g, w)
