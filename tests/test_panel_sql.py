"""Panel and hierarchy queries against their SQL statements, run in DuckDB."""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_same_rows, data_root, duck
from kairos.plans import hierarchy_queries as HQ
from kairos.plans import panel_queries as PQ

CASES = [
    (PQ.naive_forecast, PQ.NAIVE_FORECAST_SQL),
    (PQ.naive_holdout_evaluation, PQ.NAIVE_HOLDOUT_EVALUATION_SQL),
    (PQ.forecast_report, PQ.FORECAST_REPORT_SQL),
    (PQ.holdout_split, PQ.HOLDOUT_SPLIT_SQL),
    (PQ.expanding_folds, PQ.EXPANDING_FOLDS_SQL),
    (PQ.future_calendar, PQ.FUTURE_CALENDAR_SQL),
    (PQ.complete_future_regressors_query, PQ.COMPLETE_FUTURE_REGRESSORS_SQL),
    (PQ.last_observed_values, PQ.LAST_OBSERVED_VALUES_SQL),
    (PQ.series_tail, PQ.SERIES_TAIL_SQL),
    (PQ.series_time_index, PQ.SERIES_TIME_INDEX_SQL),
    (PQ.series_summary_stats, PQ.SERIES_SUMMARY_STATS_SQL),
    (PQ.series_count_per_level, PQ.SERIES_COUNT_PER_LEVEL_SQL),
    (PQ.stacked_offsets, PQ.STACKED_OFFSETS_SQL),
    (PQ.naive_fold_scores, PQ.NAIVE_FOLD_SCORES_SQL),
    (HQ.hierarchy_rollup, HQ.HIERARCHY_ROLLUP_SQL),
    (HQ.summing_matrix, HQ.SUMMING_MATRIX_SQL),
    (HQ.bottom_up_reconcile, HQ.BOTTOM_UP_RECONCILE_SQL),
    (HQ.top_down_reconcile, HQ.TOP_DOWN_RECONCILE_SQL),
    (HQ.middle_out_reconcile, HQ.MIDDLE_OUT_RECONCILE_SQL),
    (HQ.region_forecast_shares, HQ.REGION_FORECAST_SHARES_SQL),
    (HQ.hierarchy_evaluation, HQ.HIERARCHY_EVALUATION_SQL),
    (HQ.best_method_per_level, HQ.BEST_METHOD_PER_LEVEL_SQL),
    (HQ.hierarchy_forecast_table, HQ.HIERARCHY_FORECAST_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_stack_offsets_known_answer(spark):
    from kairos.operators.profile import stack_offsets
    rows = [("2024-01", "b", 150.0), ("2024-01", "a", 100.0), ("2024-02", "c", 7.0)]
    df = spark.createDataFrame(rows, "ds string, region string, y double")
    got = {(r["ds"], r["region"]): r["offset"] for r in stack_offsets(df, "ds", "region", "y").collect()}
    assert got == {("2024-01", "a"): 0.0, ("2024-01", "b"): 100.0, ("2024-02", "c"): 0.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_single_pass_reconciliation_matches_each_method(spark, folder):
    from pyspark.sql import functions as F
    from kairos.operators import hierarchy as H
    from kairos.sources.tables import read_table
    data_dir = os.path.join(data_root(), folder)
    nodes = read_table(spark, data_dir, "series_nodes")
    base = H.base_forecasts(HQ.load_rollup(spark, data_dir), HQ.TRAIN_END, ("Naive", "Median"))
    together = H.reconcile_all(base, nodes)
    cols = ["level", "unique_id", "model", "base", "reconciled"]
    for method in ("base", "bottom_up", "top_down", "middle_out"):
        one = [tuple(r) for r in H.reconcile(base, nodes, method).select(*cols).collect()]
        got = [tuple(r) for r in together.where(F.col("method") == method).select(*cols).collect()]
        key = lambda r: (r[0], r[1], r[2])
        one, got = sorted(one, key=key), sorted(got, key=key)
        assert [key(r) for r in one] == [key(r) for r in got], method
        for a, b in zip(one, got):
            for x, y in zip(a[3:], b[3:]):
                assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x)), (method, a, b)


def test_best_per_level_treats_float_noise_as_a_tie(spark):
    from kairos.operators import hierarchy as H
    rows = [("total", "Naive", "base", 1.0), ("total", "Naive", "bottom_up", 0.9999999999999968),
            ("total", "Median", "base", 0.5), ("region", "Naive", "top_down", 0.9999999999999968),
            ("region", "Naive", "base", 1.0), ("region", "Median", "middle_out", None),
            ("branch", "Median", "top_down", 2.0), ("branch", "Median", "bottom_up", 2.5)]
    df = spark.createDataFrame(rows, "level string, model string, method string, relative_mse double")
    got = {r["level"]: (r["model"], r["method"]) for r in H.best_per_level(df).collect()}
    assert got == {"total": ("Median", "base"), "region": ("Naive", "base"), "branch": ("Median", "top_down")}
