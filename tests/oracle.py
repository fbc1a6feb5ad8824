"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "request_counts", "submitted_forecasts", "retail_lines", "power_readings",
    "events", "lineitem", "part",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        s = df[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
            s = s.astype("datetime64[us]")
            out[c] = s.astype("int64").where(s.notna(), np.nan).astype(float)
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s.astype(object).where(s.notna(), np.nan), errors="coerce").astype(float)
        elif s.dtype == object and s.map(lambda v: isinstance(v, (bool, np.bool_))).any():
            out[c] = s.map(lambda v: np.nan if v is None or v is pd.NA else float(v))
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return pd.DataFrame(out)


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = []
    for c in df.columns:
        s = df[c]
        if s.dtype == float:
            keys.append(s.round(6).rename(c))
        else:
            keys.append(s.map(lambda v: "￿" if v is None else str(v)).rename(c))
    order = pd.concat(keys, axis=1).sort_values(list(df.columns), na_position="last").index
    return df.loc[order].reset_index(drop=True)


def assert_same(spark_df, duck_df: pd.DataFrame, tol: float = 1e-6) -> None:
    sp = spark_df.toPandas()
    assert list(sp.columns) == list(duck_df.columns), (list(sp.columns), list(duck_df.columns))
    assert len(sp) == len(duck_df), (len(sp), len(duck_df))
    a, b = _sorted(_normalize(sp)), _sorted(_normalize(duck_df))
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype == float and y.dtype == float:
            xv, yv = x.to_numpy(), y.to_numpy()
            same = (np.isnan(xv) & np.isnan(yv)) | np.isclose(xv, yv, rtol=tol, atol=tol)
        else:
            same = np.array([u == v for u, v in zip(x, y)])
        if not same.all():
            i = int(np.argmin(same))
            raise AssertionError(f"column {c} row {i}: {a.iloc[i].to_dict()} != {b.iloc[i].to_dict()}")
