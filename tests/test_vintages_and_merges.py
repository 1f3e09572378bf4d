"""Replayed forecasts and merged accounts against their SQL statements and laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kairos.operators.vintages import panels_at, replay_forecasts
from kairos.plans import forecast_queries as FQ
from kairos.plans import post_queries as PO
from kairos.sources.tables import SCHEMAS, read_table
from sqlcheck import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(FQ.vintage_backtest_job, FQ.VINTAGE_BACKTEST_SQL), (PO.member_merge_job, PO.MEMBER_MERGE_SQL)],
                         ids=["vintages", "merge"])
def test_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_later_rows_never_change_a_known_forecast(spark, sf_small):
    points, origin = read_table(spark, sf_small, "series_points"), "2024-01-01"
    changed = points.withColumn("y", F.when(F.col("recorded_at") >= F.lit(origin).cast("timestamp_ntz"), F.col("y") + 1).otherwise(F.col("y")))
    known = lambda p: {(r.series_id, r.yhat_known, r.known_ds) for r in replay_forecasts(p, [origin]).select("series_id", "yhat_known", "known_ds").collect()}
    assert known(points) == known(changed) != set()


def test_panels_hold_the_latest_row_known_at_each_origin(spark):
    day, origins = dt.datetime, ["2023-01-01", "2021-01-01", "2022-01-01", "2022-01-01"]
    rows = [(i, *row) for i, row in enumerate([
        ("a", day(2020, 5, 1), 1.0, day(2020, 6, 1)), ("a", day(2020, 5, 1), 2.0, day(2020, 12, 31)), ("a", day(2020, 5, 1), 3.0, day(2022, 1, 1)),
        ("a", day(2020, 6, 1), 4.0, day(2020, 7, 1)), ("a", day(2020, 6, 1), 5.0, day(2020, 7, 1)), ("a", day(2020, 6, 1), 6.0, day(2024, 1, 1)),
        ("a", day(2021, 3, 1), 7.0, day(2020, 1, 1)), ("a", day(2021, 4, 1), None, day(2021, 5, 1)), ("a", day(2021, 4, 1), float("nan"), day(2021, 5, 1)),
        ("a", day(2021, 4, 2), 8.0, day(2021, 5, 1)), ("a", None, 9.0, day(2021, 5, 1)), ("a", day(2022, 5, 1), 10.0, None),
        (None, day(2021, 1, 1), 11.0, day(2021, 1, 1)), ("b", day(2023, 1, 1), 12.0, day(2022, 1, 1))])]
    points = spark.createDataFrame(rows + rows[:3], "point_id long, series_id string, ds timestamp_ntz, y double, recorded_at timestamp_ntz")
    for known_only in (True, False):
        expected = {}
        for origin in {day.fromisoformat(o) for o in origins}:
            for i, series, ds, y, recorded in sorted(rows, key=lambda r: (r[4] or day.min, r[0])):
                if y is not None and y == y and ds and ds.day == 1 and ds < origin and (not known_only or recorded and recorded < origin):
                    expected[series, origin, ds] = y
        panels = panels_at(points, origins, known_only)
        assert sorted(map(repr, map(tuple, panels.collect()))) == sorted(repr((*k, y)) for k, y in expected.items())
        plan = panels._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Generate") < plan.index("Aggregate"), "rows are repeated per origin before they are cleaned"


def test_merging_again_merges_nothing(spark, sf_small, tmp_path):
    merged = PO.member_merge_job(spark, sf_small)
    assert merged.agg(F.sum("accounts")).first()[0] == read_table(spark, sf_small, "members").count()
    merged.select(*SCHEMAS["members"].fieldNames()).write.parquet(f"{tmp_path}/members.parquet")
    read_table(spark, sf_small, "posts").write.parquet(f"{tmp_path}/posts.parquet")
    again = PO.member_merge_job(spark, str(tmp_path)).collect()
    assert all(r.accounts == 1 for r in again) and len(again) == merged.count()
