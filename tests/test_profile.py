"""Long-to-wide pivots: cell values against a dictionary build, duplicates rejected."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from kairos.operators.profile import strict_pivot


def _long_rows():
    # Two index columns, a missing cell, a null value in a present cell and an unlisted column value.
    return [("a", 1, "x", 1.0), ("a", 1, "y", 2.0), ("a", 2, "x", 3.0),
            ("b", 1, "y", None), ("b", 1, "z", 9.0), ("c", 3, "y", 5.5)]


def test_strict_pivot_matches_dictionary(spark):
    rows = _long_rows()
    df = spark.createDataFrame(rows, "k string, t int, col string, v double").repartition(3)
    out = {(r["k"], r["t"]): (r["x"], r["y"]) for r in strict_pivot(df, ["k", "t"], "col", "v", ["x", "y"]).collect()}
    expected = {}
    for k, t, c, v in rows:
        cell = expected.setdefault((k, t), {})
        if c in ("x", "y"):
            cell[c] = v
    assert out == {key: (cell.get("x"), cell.get("y")) for key, cell in expected.items()}


def test_strict_pivot_rejects_duplicate_cell(spark):
    rows = _long_rows() + [("a", 2, "x", 4.0)]
    df = spark.createDataFrame(rows, "k string, t int, col string, v double")
    with pytest.raises((PySparkException, Py4JJavaError), match="duplicate cell"):
        strict_pivot(df, ["k", "t"], "col", "v", ["x", "y"]).collect()


def test_strict_pivot_ignores_duplicates_outside_listed_columns(spark):
    rows = _long_rows() + [("b", 1, "z", 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, col string, v double")
    assert strict_pivot(df, ["k", "t"], "col", "v", ["x", "y"]).count() == 4
