"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["firm_years", "panel_extract", "rating_requests"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, tol), f"row {i} differs:\n spark {x}\n duck  {y}"
