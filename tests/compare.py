"""Comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "cards",
    "card_accidents",
    "card_criminals",
    "card_sufferers",
    "geocodes",
    "cells_region",
    "cells_city",
    "cells_fine",
]


def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(e) for e in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if v is not None and hasattr(v, "date") and hasattr(v, "hour") and not isinstance(v, pd.Timestamp):
                v = pd.Timestamp(v).to_pydatetime()
            if v is not None and type(v).__name__ == "date":
                v = pd.Timestamp(v).date()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close_any(a, b, rel):
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel) for x, y in zip(a, b)
        )
    return _close(a, b, rel)


def _close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same(spark_df: pd.DataFrame, sql_df: pd.DataFrame, ordered: bool = False, rel: float = 1e-6) -> None:
    """Assert the two results hold the same rows, floats within ``rel``."""
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(sql_df.columns), (cols, list(sql_df.columns))
    a, b = _rows(spark_df, cols), _rows(sql_df, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, va, vb in zip(cols, ra, rb):
            assert _close_any(va, vb, rel), f"row {i} column {c}: spark {va!r} vs sql {vb!r}\n{ra}\n{rb}"
