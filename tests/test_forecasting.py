"""Forecasting: SQL statements where results are exact, known answers and laws elsewhere."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, data_root, duck
from kairos.operators import forecasting as FC
from kairos.plans import forecast_queries as Q

CASES = [
    (Q.mean_model_forecast, Q.MEAN_MODEL_FORECAST_SQL),
    (Q.model_table_roundtrip, Q.MODEL_TABLE_ROUNDTRIP_SQL),
    (Q.ingest_series_points, Q.INGEST_SERIES_POINTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_ingest_is_idempotent(spark, sf_small, tmp_path):
    a = Q.ingest_points(spark, sf_small, str(tmp_path / "p"), str(tmp_path / "q")).collect()
    b = Q.ingest_points(spark, sf_small, str(tmp_path / "p"), str(tmp_path / "q")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    keys = [(r["series_id"], r["ds"]) for r in b]
    assert len(keys) == len(set(keys))
    reasons = {r[0] for r in spark.read.parquet(str(tmp_path / "q")).select("reason").distinct().collect()}
    assert reasons <= {"y_missing", "y_nan", "ds_not_month_start"}


def _panel(spark, series: dict[str, np.ndarray], start="2016-01-01"):
    rows = []
    for sid, ys in series.items():
        for d, y in zip(pd.date_range(start, periods=len(ys), freq="MS"), ys):
            rows.append((sid, d.to_pydatetime(), float(y)))
    return spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y double")


def test_series_do_not_affect_each_other(spark):
    rng = np.random.default_rng(5)
    a = 100 + np.cumsum(rng.normal(size=60))
    b = 20 + rng.normal(size=60)
    one = FC.additive_history_and_future(_panel(spark, {"a": a}), 12).collect()
    two = FC.additive_history_and_future(_panel(spark, {"a": a, "b": b}), 12).where(F.col("series_id") == "a").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))
    m1 = FC.run_forecaster(_panel(spark, {"a": a}), FC.MeanForecaster).collect()
    m2 = FC.run_forecaster(_panel(spark, {"a": a, "b": b}), FC.MeanForecaster).where(F.col("series_id") == "a").collect()
    assert sorted(map(tuple, m1)) == sorted(map(tuple, m2))


def test_stat_queries_run(spark, sf_small):
    assert Q.adf_test(spark, sf_small).count() > 0
    g = Q.granger_test(spark, sf_small).collect()
    assert g and all(1 <= r["lag"] <= 12 for r in g)
    ks = Q.ks_normality_test(spark, sf_small).collect()
    assert all(0.0 <= r["p_value"] <= 1.0 for r in ks)


def test_arima_log_summary_agrees_with_the_search(spark, sf_small):
    summary = {r["series_id"]: r for r in Q.arima_search_log_summary(spark, sf_small).collect()}
    best = {r["series_id"]: r for r in Q.arima_tuning_search(spark, sf_small).collect()}
    assert summary and set(summary) == set(best)
    for sid, r in summary.items():
        assert r["trials"] == best[sid]["trials"] == 50
        assert 0 <= r["unusable"] <= r["trials"]
        if r["unusable"] == r["trials"]:
            assert r["best_score"] is None and math.isinf(best[sid]["best_score"])
        else:
            assert r["best_score"] <= r["median_score"] <= r["worst_score"]
            assert math.isclose(r["best_score"], best[sid]["best_score"], rel_tol=1e-12)


def test_series_reach_a_side_by_side_fit_whole(spark):
    from kairos.operators import forecasting as FC
    days = spark.range(30_000).selectExpr("if(id % 7 = 0, null, concat('s', id % 7)) series_id",
                                          "timestamp_ntz '2020-01-01' + make_dt_interval(int(id)) ds")
    seen = FC.side_by_side(days, lambda series: pd.DataFrame(
        [(rows["series_id"].iloc[0], len(rows), rows["ds"].is_monotonic_increasing, len(series)) for rows in series]),
        "series_id string, n long, sorted boolean, many int", many=2).collect()
    assert sorted((r["series_id"] or "", r["n"]) for r in seen) == sorted(
        ("" if i == 0 else f"s{i}", len(range(i, 30_000, 7))) for i in range(7))
    assert all(r["sorted"] and r["many"] <= 2 for r in seen)


def test_a_side_by_side_fit_after_a_window_keeps_every_task(spark):
    from pyspark.sql import Window
    days = spark.range(400).selectExpr("cast(id % 50 as string) series_id", "timestamp_ntz '2020-01-01' ds")
    counted = days.withColumn("n", F.count("*").over(Window.partitionBy("series_id")))
    tasks = FC.side_by_side(counted, lambda series: pd.DataFrame({"n": [len(series)]}), "n int")
    parts = tasks.select(F.spark_partition_id().alias("task")).distinct().count()
    assert parts > 1
