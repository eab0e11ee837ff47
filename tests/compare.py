"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["campaign_contacts", "listings", "passengers", "export_lines", "events", "orders", "customer"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x, digits) for x in list(v))
    if isinstance(v, (datetime.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9) -> None:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    g = normalise([tuple(None if _isnull(x) else x for x in r) for r in got.itertuples(index=False)], digits)
    w = normalise([tuple(None if _isnull(x) else x for x in r) for r in want.itertuples(index=False)], digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)


def _isnull(x) -> bool:
    """NULL, NA or NaN (Spark and DuckDB both hand NULL doubles to pandas as NaN)."""
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False
