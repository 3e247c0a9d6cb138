"""Helpers for comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("taxi_visits", "districts", "location_reports", "campaigns")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-12) -> str | None:
    """None when both frames hold the same multiset of rows (floats within tolerance), else a message."""
    if sorted(got.columns) != sorted(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    cols = list(expected.columns)
    a, b = _normal(got[cols]), _normal(expected[cols])
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    floats = [c for c in cols if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    exact = [c for c in cols if c not in floats]
    order = exact + floats
    key = lambda d: d.astype({c: str for c in exact}).fillna({c: "<null>" for c in exact})
    a = a.assign(**{c: a[c].astype(float) for c in floats})
    b = b.assign(**{c: b[c].astype(float) for c in floats})
    ka, kb = key(a), key(b)
    if floats:
        ka[floats] = ka[floats].round(6)
        kb[floats] = kb[floats].round(6)
    ia = ka.sort_values(order, na_position="first").index
    ib = kb.sort_values(order, na_position="first").index
    a, b = a.loc[ia].reset_index(drop=True), b.loc[ib].reset_index(drop=True)
    for c in exact:
        x = a[c].astype(str).where(a[c].notna(), "<null>")
        y = b[c].astype(str).where(b[c].notna(), "<null>")
        bad = x != y
        if bad.any():
            i = int(np.argmax(bad.values))
            return f"column {c} differs at row {i}: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    for c in floats:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        if not ok.all():
            i = int(np.argmin(ok))
            return f"column {c} differs at row {i}: {x[i]!r} vs {y[i]!r}"
    return None
