"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables (test helper)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["txn_landing", "landing_files", "txn_store", "txn_store_prior", "fraud_reports"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, base_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first difference."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return f"columns differ: {cols} vs {list(want.columns)}"
    g, w = rows(got, cols), rows(want, cols)
    if len(g) != len(w):
        return f"row count {len(g)} vs {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"first difference: {a} vs {b}"
    return None
