"""Compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("observations", "landed_payloads", "series_meta", "catalog_entries", "intraday_readings")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _plain(v):
    """Hashable, comparable form of a cell: arrays become tuples, missing becomes None."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(e) for e in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort(df: pd.DataFrame, keys) -> pd.DataFrame:
    return df.sort_values(list(keys), kind="mergesort", na_position="first").reset_index(drop=True)


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two frames as readable strings (empty when they match)."""
    problems = []
    a, e = _normalise(actual), _normalise(expected)
    if list(a.columns) != list(e.columns):
        return [f"columns differ: {list(a.columns)} vs {list(e.columns)}"]
    if len(a) != len(e):
        problems.append(f"row count {len(a)} vs {len(e)}")
        return problems
    keys = list(keys or [c for c in a.columns if not a[c].map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any()])
    a, e = _sort(a, keys), _sort(e, keys)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_) | both_nan
            if not close.all():
                i = int(np.argmin(close))
                problems.append(f"{c}: {int((~close).sum())} values differ, first at row {i}: {xv[i]} vs {yv[i]} ({a.iloc[i][keys].to_dict()})")
        else:
            xs = [_plain(v) for v in x.tolist()]
            ys = [_plain(v) for v in y.tolist()]
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None))]
            if diff:
                i = diff[0]
                problems.append(f"{c}: {len(diff)} values differ, first {xs[i]!r} vs {ys[i]!r} ({a.iloc[i][keys].to_dict()})")
    return problems
