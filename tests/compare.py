"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("contact_history", "scoring_requests", "outcome_updates", "model_outputs",
          "raw_csv_lines", "feature_roles")


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str, tol: float = 1e-6):
    cols = spark_df.columns
    got = canon(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    exp_cols = rel.columns
    assert [c.lower() for c in exp_cols] == [c.lower() for c in cols], (exp_cols, cols)
    exp = canon(rel.fetchall())
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= tol, (g, e)
            else:
                assert a == b, (g, e)
