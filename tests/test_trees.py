"""Hierarchies of any depth: roll-up, kept levels and least-squares reconciliation."""

import os

import numpy as np
import pytest

from kairos.operators.tree import keep_level, least_squares, roll_up, with_shares
from kairos.plans import hierarchy_queries as HQ
from kairos.plans import order_queries as OQ
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_hierarchy_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(OQ.order_hierarchy_forecast_job(spark, data_dir), duck(data_dir), OQ.ORDER_HIERARCHY_FORECAST_SQL)


ROWS = [("a", "x", 1, 4.0), ("a", "x", 2, 1.0), ("a", "y", 1, 3.0), ("b", "x", 1, 0.0), ("b", "x", 2, 0.0), ("b", None, 1, 5.0)]


def small_tree(spark):
    rows = spark.createDataFrame(ROWS, "top string, mid string, leaf int, v double")
    return roll_up(rows, ["top", "mid", "leaf"], {"base": F.col("v") * F.when(F.col("leaf") == 2, 3).otherwise(1)})


def test_roll_up_names_every_node(spark):
    nodes = {r.unique_id: (r.level, r.parent_id, r.base) for r in small_tree(spark).collect()}
    assert nodes["total"] == ("total", None, 15.0) and nodes["total/a"] == ("top", "total", 10.0)
    assert nodes["total/a/x/2"] == ("leaf", "total/a/x", 3.0) and nodes["total/b/"] == ("mid", "total/b", 5.0)
    assert len(nodes) == 1 + 2 + 4 + 6
    assert small_tree(spark).sparkSession.createDataFrame([], "a string, v double").transform(
        lambda d: roll_up(d, ["a"], {"base": F.col("v")})).count() == 0


@pytest.mark.parametrize("depth", [0, 1, 2, 3])
def test_parents_equal_their_children(spark, depth):
    # base forecasts that do not add up; the leaves under b/x sum to 0 and share equally
    nodes = small_tree(spark).withColumn("base", F.col("base") * (1 + F.col("depth")))
    shared = with_shares(nodes.withColumn("ds", F.lit(1)), ["ds"])
    yhat = {r.unique_id: r.yhat for r in keep_level(shared, depth, 3, ["ds"]).collect()}
    rows = {r.unique_id: r for r in nodes.collect()}
    assert yhat.keys() == rows.keys()
    for node, r in rows.items():
        if r.depth == depth:
            assert yhat[node] == pytest.approx(r.base)
        children = [yhat[c] for c, k in rows.items() if k.parent_id == node]
        assert not children or yhat[node] == pytest.approx(sum(children))


def matrix_solution(rows):
    """Weighted least squares with the dense summing matrix."""
    leaves = sorted(n for n, r in rows.items() if r.depth == max(k.depth for k in rows.values()))
    beneath = lambda n, leaf: leaf == n or leaf.startswith(n + "/")
    names = sorted(rows)
    s = np.array([[float(beneath(n, leaf)) for leaf in leaves] for n in names])
    w = np.diag(1 / s.sum(1))
    best = np.linalg.solve(s.T @ w @ s, s.T @ w @ np.array([rows[n].base for n in names]))
    return dict(zip(names, s @ best))


def test_least_squares_equals_the_matrix_solution(spark):
    nodes = small_tree(spark).withColumn("base", F.col("base") * (1 + F.col("depth")) - 2)
    expected = matrix_solution({r.unique_id: r for r in nodes.collect()})
    assert {r.unique_id: r.yhat for r in least_squares(nodes, 3, []).collect()} == pytest.approx(expected)
    coherent = small_tree(spark)
    assert {r.unique_id: r.yhat for r in least_squares(coherent, 3, []).collect()} == pytest.approx(
        {r.unique_id: r.base for r in coherent.collect()})


def test_least_squares_query(spark, sf_mid):
    rows = HQ.least_squares_reconcile(spark, sf_mid).collect()
    by_node = {r.unique_id: r for r in rows}
    assert len(rows) == 4 * len(by_node)
    branches = sum(r.reconciled for r in by_node.values() if r.level == "branch")
    regions = sum(r.reconciled for r in by_node.values() if r.level == "region")
    assert by_node["total"].reconciled == pytest.approx(branches) == pytest.approx(regions)
    # no coherent change of one branch lowers the weighted squares
    parents = {r.series_id: r.region for r in spark.read.parquet(f"{sf_mid}/series_nodes.parquet").collect()}
    beneath = {n: sum(1 for r in by_node.values() if r.level == "branch" and parents[r.unique_id] == n) for n in set(parents.values())}
    gap = lambda n, w: (by_node[n].reconciled - by_node[n].base) / w
    for r in by_node.values():
        if r.level == "branch":
            pull = gap(r.unique_id, 1) + gap(parents[r.unique_id], beneath[parents[r.unique_id]]) + gap("total", sum(beneath.values()))
            assert pull == pytest.approx(0, abs=1e-6 * max(1, by_node["total"].base))
