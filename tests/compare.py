"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("order_feed", "sale_feed", "stock_feed", "cost_sheet", "staged_orders", "staged_sales",
          "staged_stocks")


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        if float(v).is_integer():
            return int(v)
        return float(f"{float(v):.9g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def compare(spark_df, sql: str, base_dir: str, ignore: tuple[str, ...] = ()) -> None:
    expected = duckdb_result(sql, base_dir)
    actual = spark_df.toPandas()
    cols = [c for c in expected.columns if c not in ignore]
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"columns missing from the query: {missing}"
    exp, act = rows_of(expected, cols), rows_of(actual, cols)
    if exp != act:
        exp_set, act_set = set(exp), set(act)
        only_exp = [r for r in exp if r not in act_set][:5]
        only_act = [r for r in act if r not in exp_set][:5]
        raise AssertionError(
            f"{len(act)} rows vs {len(exp)} expected; columns {cols}\n"
            f"expected only: {only_exp}\nquery only: {only_act}")
