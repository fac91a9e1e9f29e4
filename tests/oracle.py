"""Compare a job's result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["impressions", "model_scores", "ffm_lines", "text_examples", "text_scores", "corpus_lines",
          "qa_articles", "qa_predictions", "tagged_tokens", "graph_edges", "vocab"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(base: str, sql: str) -> pd.DataFrame:
    return duck(base).execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-7, atol: float = 1e-9):
    """Same columns, same rows by key, values equal (floats within tolerance)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    w = want.sort_values(keys, kind="mergesort").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(g[col].tolist(), w[col].tolist())):
            if not _close(_norm(a), _norm(b), rtol, atol):
                bad.append((col, i, a, b, {k: g[k][i] for k in keys}))
                if len(bad) > 5:
                    break
    assert not bad, bad


def check_job(spark, base, job, sql, keys, **tol):
    got = job(spark, base).toPandas()
    want = run_sql(base, sql)
    assert_same(got, want, keys, **tol)
