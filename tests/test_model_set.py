"""A set of models from SQL, plans without dates, and word lists of any size."""

import datetime as dt
import os

import numpy as np
import pytest

from kairos.operators.membership import maybe_member, member_bits
from kairos.operators.model_set import naive, register_models
from kairos.operators.panel import complete_by_position
from kairos.plans.forecast_queries import FORECAST_MODEL_SET_SQL, forecast_model_set
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_set_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(forecast_model_set(spark, data_dir), duck(data_dir), FORECAST_MODEL_SET_SQL)


def test_a_broken_model_marks_only_its_own_rows(spark):
    months = [(s, dt.datetime(2024, m, 1), float(m)) for s in ("a", "b") for m in (2, 1, 3)]
    panel = spark.createDataFrame(months, "series_id string, ds timestamp_ntz, y double")
    results = {}
    for name, extra in (("alone", {}), ("with_broken", {"broken": lambda ds, y, h: y / None, "short": lambda ds, y, h: y[:1],
                                                        "infinite": lambda ds, y, h: np.full(h, np.inf)})):
        register_models(spark, name, {"naive": naive} | extra, h=2)
        results[name] = spark.sql(f"SELECT * FROM {name}(TABLE({{p}}) PARTITION BY series_id ORDER BY ds)", p=panel).collect()
    kept = lambda rows: sorted(tuple(r) for r in rows if r.model == "naive")
    assert kept(results["alone"]) == kept(results["with_broken"]) == [
        (s, "naive", dt.datetime(2024, m, 1), 3.0, "ok", None) for s in ("a", "b") for m in (4, 5)]
    failed = [r for r in results["with_broken"] if r.model != "naive"]
    assert len(failed) == 2 * 2 * 3 and all(r.status == "failed" and r.yhat is None and r.reason for r in failed)


def test_plans_without_dates(spark):
    panel = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), 1, 5.0), ("b", dt.datetime(2024, 2, 1), 2, None)],
                                  "series_id string, ds timestamp_ntz, flag_var int, spend double")
    plans = spark.createDataFrame([("a", 1, 7), ("a", 0, None), ("a", 9, 3), ("z", 0, 1)], "series_id string, position long, flag_var int")
    rows = complete_by_position(panel, plans, "position", 2, ["flag_var", "spend"]).orderBy("series_id", "ds").collect()
    assert [(r.series_id, r.ds.month, r.flag_var, r.spend, r.planned) for r in rows] == [
        ("a", 2, 1, 5.0, True), ("a", 3, 7, 5.0, True), ("b", 3, 2, None, False), ("b", 4, 2, None, False)]
    with pytest.raises(ValueError, match="spend"):
        complete_by_position(panel, plans, "position", 2, ["flag_var", "spend"], strict=True)


def test_filter_never_loses_a_member_and_drops_most_others(spark):
    values = spark.range(2000).select(F.col("id").cast("string").alias("v"))
    bits = member_bits(values.where("v % 2 = 0"), "v", 1 << 10)
    kept = {int(r.v) for r in values.where(maybe_member(F.col("v"), bits, 1 << 10)).collect()}
    assert kept >= set(range(0, 2000, 2)) and len(kept) < 1100
