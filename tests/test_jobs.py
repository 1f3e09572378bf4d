"""End-to-end forecasting jobs: shapes and laws on the smallest tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from kairos.operators import hierarchy as H
from kairos.plans import forecast_queries as FQ
from kairos.plans import hierarchy_queries as HQ
from kairos.plans import panel_queries as PQ
from kairos.sources.tables import read_table


def test_bottom_up_by_quarter_is_coherent(spark, sf_small):
    nodes = read_table(spark, sf_small, "series_nodes")
    base = spark.createDataFrame(
        [("total", "total", "M", "q1", 100.0), ("region", "R1", "M", "q1", 30.0),
         ("branch", "b1", "M", "q1", 10.0), ("branch", "b2", "M", "q1", 30.0)],
        "level string, unique_id string, model string, ds string, base double")
    # Made-up two-branch tree, in the shape of series_nodes.
    tree = spark.createDataFrame([("b1", "R1"), ("b2", "R1")], "series_id string, region string")
    rec = {r["unique_id"]: r["reconciled"] for r in H.reconcile(base, tree, "bottom_up", ["model", "ds"]).collect()}
    assert rec == {"total": 40.0, "R1": 40.0, "b1": 10.0, "b2": 30.0}
    td = {r["unique_id"]: r["reconciled"] for r in H.reconcile(base, tree, "top_down", ["model", "ds"]).collect()}
    assert td == {"total": 100.0, "R1": 100.0, "b1": 25.0, "b2": 75.0}
    assert nodes.count() > 0


def _by_key(df):
    return {(r["series_id"], r["ds"]): r.asDict() for r in df.collect()}


def _assert_same_forecasts(got, expected):
    got, expected = _by_key(got), _by_key(expected.where("yhat is not null"))
    assert expected and got.keys() >= expected.keys()
    for key, row in expected.items():
        for column in row.keys() & {"yhat", "yhat_lower", "yhat_upper"}:
            assert abs(got[key][column] - row[column]) <= 1e-6 * max(1.0, abs(row[column]))


def test_own_objective_equals_a_plain_loop(spark, sf_small):
    got = {r["series_id"]: r for r in FQ.custom_objective_search(spark, sf_small).collect()}
    panel = PQ.load_values(spark, sf_small).toPandas().sort_values("ds")
    expected = {}
    for sid, rows in panel.groupby("series_id"):
        y = rows["y"].tolist()[:-12]
        if len(y) <= 60:
            continue
        scores = []
        for step in range(1, 21):
            alpha, errors = step / 20, []
            for fold in range(5):
                start = len(y) - (5 - fold) * 12
                level = y[0]
                for value in y[1:start]:
                    level = alpha * value + (1 - alpha) * level
                errors.append(sum((v - level) ** 2 for v in y[start:start + 12]) / 12)
            scores.append((sum(errors) / 5, alpha))
        expected[sid] = min(scores)
    assert got.keys() == expected.keys() and expected
    for sid, (score, alpha) in expected.items():
        assert got[sid]["best_alpha"] == alpha and got[sid]["trials"] == 20
        assert abs(got[sid]["best_score"] - score) <= 1e-9 * score


def test_route_components_add_up_and_weeks_repeat(spark, sf_small):
    rows = FQ.route_cost_components(spark, sf_small).toPandas().sort_values(["unique_id", "ds"])
    assert len(rows)
    assert (rows["yhat"] - rows["trend"] - rows["weekly"] - rows["yearly"]).abs().max() < 1e-6
    assert ((rows["yhat_lower"] <= rows["yhat"]) & (rows["yhat"] <= rows["yhat_upper"])).all()
    for _, route in rows.groupby("unique_id"):
        weekly = route["weekly"].to_numpy()
        size = max(1.0, abs(weekly).max())
        assert abs(weekly[7:] - weekly[:-7]).max() < 1e-6 * size and abs(weekly[:7].sum()) < 1e-6 * size


def test_forecast_columns_are_picked_by_name_or_place(spark, sf_small):
    keys = ["level", "unique_id", "ds", "y"]
    by_name = HQ.hierarchy_forecast_table(spark, sf_small, containing="top_down")
    assert by_name.columns == [*keys, "naive_top_down", "median_top_down"]
    assert HQ.hierarchy_forecast_table(spark, sf_small, positions=[0, -1]).columns == [*keys, "naive", "median_middle_out"]
