"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("daily_revenue", "forecast_days", "promotions", "web_sessions", "stock_snapshots", "stores")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches_sql(df, sql: str, data_dir: str, keys: list[str], rel=1e-7, abs_=1e-6):
    """Rows of ``df`` equal the SQL's rows, matched on ``keys`` (column order of ``df``)."""
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    ref = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()
    assert len(got) == len(ref), f"row count {len(got)} != expected {len(ref)}"
    idx = [cols.index(k) for k in keys]

    def key(r):
        return tuple((x is None, x) for x in (r[i] for i in idx))

    got.sort(key=key)
    ref.sort(key=key)
    for g, r in zip(got, ref):
        for c, a, b in zip(cols, g, r):
            assert _close(a, b, rel, abs_), f"{c}: {a!r} != {b!r} in row {g}"
