"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "activity_raw",
    "grid_features",
    "landing_files",
    "landing_lines",
    "ingestion_log",
    "risk_requests",
    "model_registry",
)


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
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
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{v:+025.9f}") for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, con, sql: str, key: list[str] | None = None, rel: float = 1e-9, abs_tol: float = 1e-9,
                   ignore: tuple[str, ...] = (), json_cols: tuple[str, ...] = ()) -> int:
    """Assert the Spark frame equals the SQL result as a multiset of rows.

    Rows are matched on ``key`` columns when given (else on all columns);
    floats compare with a tolerance.  Returns the row count.
    """
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    cols = [c for c in got.columns if c not in ignore]
    got, want = got[cols].copy(), want[cols].copy()
    for c in json_cols:
        if c in cols:
            got[c] = got[c].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
            want[c] = want[c].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"row count differs: spark {len(g)} vs sql {len(w)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    g.sort(key=lambda r: _key([r[i] for i in idx]))
    w.sort(key=lambda r: _key([r[i] for i in idx]))
    for a, b in zip(g, w):
        for name, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_tol), f"column {name}: spark {x!r} vs sql {y!r}\nrow spark={a}\nrow sql={b}"
    return len(g)
