"""Stored forecasts: only changed series are fitted again, and a repeated run doubles nothing."""

import datetime as dt
import math

from pyspark.sql import functions as F

from kairos.operators.refresh import refresh_forecasts
from kairos.plans import forecast_queries as FQ
from kairos.plans.shipment_queries import daily_route_panel, distinct_shipments
from kairos.sources.tables import read_table

# Made-up series; one has no name, one holds a value that is not a number.
SERIES = {"a": [1.0, 2.0, 3.0], "b": [4.0, 0.0], None: [7.0, 8.0], "nan": [1.0, math.nan], "short": [5.0]}


def _panel(spark, series):
    rows = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), v) for k, ys in series.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "k string, ds timestamp_ntz, y double")


def _last_value(rows):
    return rows.groupBy("k").agg(F.max("ds").alias("ds"), F.max_by("y", "ds").alias("yhat")).select(
        "k", F.expr("ds + interval 1 day").alias("ds"), "yhat")


def _refresh(spark, series, store):
    rows = refresh_forecasts(_panel(spark, series), store, _last_value, "k", min_rows=2).collect()
    assert len({(r.k, r.ds) for r in rows}) == len(rows)
    return {r.k: (str(r.yhat), r.refitted) for r in rows}


def test_only_changed_series_are_refitted(spark, tmp_path):
    store = str(tmp_path / "store")
    first = _refresh(spark, SERIES, store)
    assert first == {"a": ("3.0", True), "b": ("0.0", True), None: ("8.0", True), "nan": ("nan", True)}
    assert _refresh(spark, SERIES, store) == {k: (v, False) for k, (v, _) in first.items()}
    # b gains a day, a an earlier value within the tolerance, short becomes long enough; the others stay
    later = SERIES | {"a": [1.0 + 1e-12, 2.0, 3.0], "b": [4.0, 0.0, 0.0], "short": [5.0, 6.0], "nan": [1.0, 2.0]}
    assert _refresh(spark, later, store) == {"a": ("3.0", False), "b": ("0.0", True), None: ("8.0", False), "nan": ("2.0", True),
                                             "short": ("6.0", True)}


def test_empty_panel(spark, tmp_path):
    assert _refresh(spark, {}, str(tmp_path / "store")) == {}


def test_stopped_run_is_finished_by_the_next(spark, tmp_path):
    store = str(tmp_path / "store")
    _refresh(spark, {"a": SERIES["a"]}, store)  # what a run over all series had stored when it was stopped
    again = _refresh(spark, SERIES, store)
    assert again["a"] == ("3.0", False) and again["b"] == ("0.0", True) and len(again) == 4


def test_refreshed_routes_equal_a_full_run(spark, sf_small):
    got = {(r.unique_id, r.ds): r for r in FQ.route_forecast_refresh_job(spark, sf_small).collect()}
    full = {(r.unique_id, r.ds): r.yhat for r in FQ.route_cost_forecast(spark, sf_small).collect()}
    assert set(got) == set(full) and all(math.isclose(got[k].yhat, v, rel_tol=1e-6, abs_tol=1e-6) for k, v in full.items())
    shipments = read_table(spark, sf_small, "shipments")
    panels = []
    for rows in (shipments, shipments.where(F.col("loaded_at") < F.lit(FQ.LATE_DELIVERIES).cast("timestamp_ntz"))):
        panel = daily_route_panel(distinct_shipments(rows)).toPandas().sort_values(["unique_id", "ds"])
        panels.append({k: (list(g["ds"]), list(g["y"])) for k, g in panel.groupby("unique_id", dropna=False)})
    for (route, _), row in got.items():
        days, y = panels[0][route]
        old_days, old_y = panels[1].get(route, ([], []))
        same = len(old_days) >= 56 and days == old_days and all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(y, old_y))
        assert row.refitted != same
