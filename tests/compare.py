"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "sales_feed",
    "landing_log",
    "model_registry",
    "forecast_archive",
    "prediction_requests",
    "experiment_registry",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(frame)))
    for col in frame.columns:
        s = frame[col].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object and s.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype(float)
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            s = s.map(lambda v: tuple(np.round(np.asarray(v, dtype=float), 9)) if isinstance(v, (list, np.ndarray)) else None)
        out[col] = s
    # dates from DuckDB come as timestamps at midnight; compare on the day
    for col in out.columns:
        if out[col].dtype == object:
            out[col] = out[col].map(lambda v: v[:10] if isinstance(v, str) and len(v) == 19 and v.endswith("00:00:00") else v)
    return out


def assert_frames_match(spark_df, con, sql: str, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    left = _normalise(spark_df.toPandas())
    right = _normalise(con.execute(sql).df())
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    floats = [c for c in left.columns if left[c].dtype == float]
    exact = [c for c in left.columns if c not in floats]

    def key(frame):
        k = frame[exact].astype(str)
        for c in floats:
            k[c] = frame[c].round(3).astype(str)
        return frame.assign(_k=k.agg("|".join, axis=1)).sort_values("_k").drop(columns="_k").reset_index(drop=True)

    left, right = key(left), key(right)
    for c in exact:
        a, b = left[c].astype(str).tolist(), right[c].astype(str).tolist()
        bad = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        assert not bad, f"column {c} differs at {len(bad)} rows, e.g. {a[bad[0]]!r} vs {b[bad[0]]!r}"
    for c in floats:
        a, b = left[c].to_numpy(), right[c].to_numpy()
        ok = np.isclose(a, b, rtol=rel, atol=abs_tol, equal_nan=True)
        assert ok.all(), f"column {c} differs at {int((~ok).sum())} rows, e.g. {a[~ok][:3]} vs {b[~ok][:3]}"
