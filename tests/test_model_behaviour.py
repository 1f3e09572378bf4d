"""Forecast kernels and the jobs built on them: planted breaks, drifts, short series, holdout scores."""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kairos.plans import forecast_queries as Q
from kairos.plans.panel_queries import load_panel

MONTHS = pd.date_range("2018-01-01", periods=84, freq="MS")


def test_unit_root_report(spark, sf_small):
    rows = Q.unit_root_report(spark, sf_small)
    constant = {r.series_id: r for r in rows.where("form = 'c'").drop("form").collect()}
    assert constant == {r.series_id: r for r in Q.adf_test(spark, sf_small).collect()}
    assert rows.count() == 4 * len(constant) > 0


def test_holdout_scores_equal_a_direct_computation(spark, sf_small):
    out = Q.panel_holdout_evaluation(spark, sf_small).toPandas().set_index(["series_id", "model"])
    panel = load_panel(spark, sf_small).select("series_id", "ds", "y").toPandas().sort_values("ds")
    seen = 0
    for series, rows in panel.groupby("series_id"):
        if len(rows) <= 12:
            continue
        train, test = rows[:-12], rows[-12:]
        test = test[test.ds <= train.ds.iloc[-1] + pd.DateOffset(months=12)]
        if not len(test):
            continue
        seen += 1
        for model, level in (("Naive", train.y.iloc[-1]), ("Mean", train.y.mean())):
            got = out.loc[(series, model)]
            assert got.n == len(test) and got.status == "ok"
            assert np.isclose(got.mse, ((test.y - level) ** 2).mean()) and np.isclose(got.mae, (test.y - level).abs().mean())
    assert seen and len(out) == 4 * seen
    assert (out.mse.isna() == (out.status == "failed")).all()


def test_planned_forecasts_cover_the_horizon(spark, sf_small):
    for query in (Q.additive_forecast_with_regressors, Q.arimax_forecast):
        rows = query(spark, sf_small)
        assert rows.where("status = 'ok' and (yhat is null or isnan(yhat))").count() == 0
        assert rows.groupBy("series_id").count().where("count != 12").count() == 0 and rows.where("status = 'ok'").count() > 0
    many = Q.multi_model_forecast(spark, sf_small)
    assert {r.model: r.n for r in many.groupBy("model").agg(F.countDistinct("series_id").alias("n")).collect()}.keys() == {
        "Naive", "AutoARIMA"}


def test_refit_covers_every_series(spark, sf_mid):
    rows = Q.refit_best_params(spark, sf_mid)
    assert rows.groupBy("series_id").count().where("count != 12").count() == 0
    long_enough = load_panel(spark, sf_mid).groupBy("series_id").count().where("count >= 2").count()
    assert rows.select("series_id").distinct().count() == long_enough
