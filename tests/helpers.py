"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["price_observations", "raw_pages", "crawl_targets", "dim_category", "run_log"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes, pd.Timestamp)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    return v


def _same(va, ve, rel, abs_tol):
    if va is None or ve is None:
        return va is None and ve is None
    if isinstance(va, float) or isinstance(ve, float):
        return math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(va, dt.date) and isinstance(ve, dt.date):
        if isinstance(va, dt.datetime) != isinstance(ve, dt.datetime):
            va = va.date() if isinstance(va, dt.datetime) else va
            ve = ve.date() if isinstance(ve, dt.datetime) else ve
    return va == ve


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9,
                     columns=None, ordered=False):
    columns = list(columns or expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = [tuple(_norm(v) for v in r) for r in actual[columns].itertuples(index=False)]
    e = [tuple(_norm(v) for v in r) for r in expected[columns].itertuples(index=False)]
    if not ordered:
        idx = [columns.index(k) for k in key]

        def sort_key(r):
            return tuple(str(r[i].date() if isinstance(r[i], dt.datetime) else r[i]) for i in idx)
        a.sort(key=sort_key)
        e.sort(key=sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for name, va, ve in zip(columns, ra, re_):
            assert _same(va, ve, rel, abs_tol), (name, ra, re_)
