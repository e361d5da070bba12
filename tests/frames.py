"""Order-insensitive comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("device_daily", "device_hourly", "app_events", "ad_revenue_daily", "design_scenarios")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v):
    """One comparable form: None for NULL/NaN/NA, datetime for dates, plain Python scalars."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def same_value(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and not isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return dt.datetime.combine(a, dt.time()) == b
    if isinstance(b, dt.date) and not isinstance(b, dt.datetime) and isinstance(a, dt.datetime):
        return dt.datetime.combine(b, dt.time()) == a
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9, label=""):
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        assert len(a) == len(e), f"{label}: width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert same_value(x, y, rel, abs_), f"{label}: row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
