"""DuckDB side of the tests: run a query's SQL over the same Parquet tables and
compare its rows with the Spark result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _same(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, duck_df: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-6, abs_tol: float = 1e-9, columns: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets (sorted by ``key`` or all columns)."""
    got = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    cols = columns or list(got.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a = rows(got, cols)
    b = rows(duck_df, cols)
    assert len(a) == len(b), f"row count {len(a)} != oracle {len(b)}"
    order = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x)
                     if not isinstance(x, (int, float)) or isinstance(x, bool)
                     else (False, x) for x in (r[i] for i in order))

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        for name, x, y in zip(cols, ra, rb):
            assert _same(x, y, rel, abs_tol), f"column {name}: {x!r} != {y!r}\nrow {ra}\noracle {rb}"
