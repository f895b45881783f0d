"""Helpers comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("weekly_subs", "monthly_subs", "region_priors", "payout_costs", "join_counts",
          "signups", "billings", "curve_loads", "version_leases")


def data_dir(scale: str) -> str:
    """Folder of one data scale (``sf0.001``, ``sf0.01``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v + 1e-12, digits)
        return int(r) if r.is_integer() and abs(r) < 2 ** 53 else r
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        return v.date() if v.time() == dt.time(0) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return out


def _sort_key(row: tuple):
    def one(x):
        if isinstance(x, tuple):
            return (False, "tuple", tuple(one(y) for y in x))
        if x is None:
            return (True, "", 0)
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (False, "num", x)
        return (False, str(type(x)), x)
    return tuple(one(x) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6, tol: float = 2e-6) -> None:
    """Same columns (by name) and the same multiset of rows, floats within ``tol``.

    Values are rounded to ``digits`` before sorting, so two values on either
    side of a rounding boundary may differ by one unit in the last digit;
    ``tol`` allows that.
    """
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert set(got.columns) == set(expected.columns), (sorted(got.columns), sorted(expected.columns))
    cols = list(got.columns)
    a = sorted(rows_of(got, cols, digits), key=_sort_key)
    b = sorted(rows_of(expected, cols, digits), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = 0
    first = None
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            bad += 1
            first = first or (x, y)
    assert bad == 0, f"{bad} rows differ; first: {first} (columns {cols})"


def _close(x, y, tol: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
    return x == y
