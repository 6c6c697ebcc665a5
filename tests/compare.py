"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "product_dump", "dump_lines", "feature_rows", "run_events", "fitted_models", "predictions",
    "prediction_batches", "score_requests", "run_requests", "embeddings",
]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same(df, root: str, sql: str):
    got_cols = df.columns
    drows, dcols = duck(root, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in dcols], (got_cols, dcols)
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in drows), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"differs: missing {missing} extra {extra}")
