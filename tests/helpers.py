"""Shared test helpers: DuckDB views over the landed tables and frame comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "tickline" / "plans" / "sql"
TABLES = ["listings", "manifest", "minute_bars", "dump_lines", "fetch_responses", "lookup_requests"]


def data_root(scale: str) -> str:
    """Folder of one scale of the landed tables, from TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _sort_key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6):+.6e}")
    return (1, str(v))


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; doubles compared with a tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got, want = _norm(got), _norm(want)
    order = keys or list(got.columns)
    g = sorted(got.itertuples(index=False, name=None), key=lambda r: [_sort_key(r[got.columns.get_loc(k)]) for k in order])
    w = sorted(want.itertuples(index=False, name=None), key=lambda r: [_sort_key(r[want.columns.get_loc(k)]) for k in order])
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(got.columns, a, b):
            xn = _is_null(x)
            yn = _is_null(y)
            if xn or yn:
                assert xn and yn, f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
            elif isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
            else:
                if hasattr(x, "item"):
                    x = x.item()
                if hasattr(y, "item"):
                    y = y.item()
                assert x == y, f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
