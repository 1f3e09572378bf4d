"""CSV files: nulls, empty texts and quoting survive, and types are found from all values."""

import datetime as dt
import glob
import os

import pytest

from kairos.plans.csv_queries import load_untyped_csv, untyped_csv_job
from kairos.sources.csv_files import FIRST_ROWS, column_types, read_csv, write_csv

NAMES = "id long, a string, b double, day date, at timestamp_ntz"
ROWS = [(1, "", 1.5, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 2, 3, 4, 567891)), (2, None, None, None, None),
        (-3, ' x,"y"\n z ', float("-inf"), dt.date(1999, 1, 1), dt.datetime(2024, 1, 1)), (4, "\\N", 1e300, None, None)]


def test_nulls_are_empty_fields(spark, tmp_path):
    write_csv(spark.createDataFrame(ROWS[:2], NAMES).coalesce(1), f"{tmp_path}/t")
    lines = open(glob.glob(f"{tmp_path}/t/*.csv")[0]).read().splitlines()
    assert lines[0] == "id,a,b,day,at" and lines[1].startswith('1,"",1.5,') and lines[2] == "2,,,,"


def test_values_come_back_with_and_without_a_schema(spark, tmp_path):
    table = spark.createDataFrame(ROWS, NAMES).repartition(3)
    write_csv(table, f"{tmp_path}/t")
    key = lambda rows: sorted(map(tuple, rows))
    assert key(read_csv(spark, f"{tmp_path}/t", table.schema).collect()) == key(ROWS)
    types = load_untyped_csv(spark, f"{tmp_path}/t", f"{tmp_path}/typed")
    assert types == [("id", "BIGINT", 4, 0), ("a", "STRING", 3, 1), ("b", "DOUBLE", 3, 1), ("day", "DATE", 2, 2), ("at", "TIMESTAMP", 2, 2)]
    assert key(spark.read.parquet(f"{tmp_path}/typed").collect()) == key(ROWS)


@pytest.mark.parametrize("values,kind", [
    (["1", "-20", "0"], "BIGINT"), (["1", "01"], "DOUBLE"), (["1", "99999999999999999999"], "DOUBLE"), (["1", "2.5e3", "NaN"], "DOUBLE"),
    (["1", "x"], "STRING"), (["2024-01-31"], "DATE"), (["2024-02-31"], "STRING"), (["2024-01-31", "2024-01-31 10:00:00"], "STRING"),
    (["2024-01-31T10:00:00"], "TIMESTAMP"), ([None], "STRING"), ([], "STRING"), ([" 1"], "STRING"), (["1", ""], "STRING")])
def test_first_type_that_fits_all_values(spark, values, kind):
    texts = spark.createDataFrame([(v,) for v in values], "`odd.name` string")
    assert column_types(texts)[0][1] == kind


@pytest.mark.parametrize("early,late,kind", [
    ("1", "x", "STRING"), ("1", "2.5", "DOUBLE"), ("2.5", "1", "DOUBLE"), ("x", "1", "STRING"), (None, "2024-01-31", "DATE"),
    ("2024-01-31", None, "DATE"), ("2024-01-31", "2024-01-31 10:00:00", "STRING"), (None, None, "STRING"), ("1", "", "STRING")])
def test_one_late_value_decides(spark, early, late, kind):
    texts = spark.createDataFrame([(early,)] * FIRST_ROWS + [(late,)], "a string")
    n = FIRST_ROWS * (early is not None) + (late is not None)
    assert column_types(texts) == [("a", kind, n, FIRST_ROWS + 1 - n)]


def test_types_ruled_out_early_are_not_tested_on_all_rows(spark, monkeypatch):
    texts, aggregates = spark.createDataFrame([("x", "2024-01-31", "1.5")] * 3, "a string, b string, c string"), []
    agg = type(texts).agg
    monkeypatch.setattr(type(texts), "agg", lambda self, *columns: aggregates.append(agg(self, *columns)) or aggregates[-1])
    assert [kind for _, kind, _, _ in column_types(texts)] == ["STRING", "DATE", "DOUBLE"]
    assert aggregates[-1]._jdf.queryExecution().analyzed().toString().count("RLIKE") == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_keeps_the_tables(spark, folder):
    from sqlcheck import data_root
    found = {(r.table_name, r.column_name): r for r in untyped_csv_job(spark, os.path.join(data_root(), folder)).collect()}
    assert len(found) == 8 + 12 and found["shipments", "ship_date"].type == "DATE" and found["shipments", "loaded_at"].type == "TIMESTAMP"
    assert found["passengers", "pclass"].type == "BIGINT" and found["passengers", "fare"].type == "DOUBLE"
    shipments = spark.read.parquet(os.path.join(data_root(), folder, "shipments.parquet"))
    assert found["shipments", "cost"].n_nulls == shipments.where("cost IS NULL").count()
