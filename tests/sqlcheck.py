"""Helpers shared by the tests: the test-data folder and DuckDB comparisons."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

TABLES = ["series_points", "series_nodes", "planned_inputs", "passengers", "members", "posts",
          "post_edits", "trial_log", "alert_feeds", "uploads", "shipments", "orders", "customer", "nation", "region"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_df, con, sql, rel=1e-9, abs_tol=1e-6):
    """Spark rows equal DuckDB rows as multisets, doubles within a tolerance."""
    got = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, e)
            else:
                if hasattr(b, "isoformat") and hasattr(a, "isoformat"):
                    assert a.isoformat() == b.isoformat(), (g, e)
                else:
                    assert a == b, (g, e)
