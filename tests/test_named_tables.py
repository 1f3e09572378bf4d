"""Named tables: loads, joins without an exchange, and the authors' report."""

import os

import pytest

from kairos.plans.post_queries import AUTHOR_TABLES_SQL, author_tables_job
from kairos.sources.named_tables import NamedTables
from sqlcheck import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_author_report_matches_sql_twice(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    for _ in range(2):
        assert_same_rows(author_tables_job(spark, data_dir), duck(data_dir), AUTHOR_TABLES_SQL)


def test_create_append_join_and_drop(spark):
    tables = NamedTables(spark, buckets=4)
    left = spark.range(100).selectExpr("id AS a", "id * 2 AS x")
    tables.create("lefts", left.where("a < 60"), "a")
    tables.append("lefts", left.where("a >= 60").select("x", "a"))
    tables.create("rights", spark.range(50).selectExpr("id AS b"), "b")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.sql(f"SELECT a, x, b FROM {tables['lefts']} JOIN {tables['rights']} ON a = b")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, joined.collect())) == [(i, 2 * i, i) for i in range(50)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    name = tables["rights"]
    tables.drop("rights")
    assert not spark.catalog.tableExists(name) and spark.catalog.tableExists(tables["lefts"])
    with pytest.raises(KeyError):
        tables.drop("rights")
    with pytest.raises(ValueError):
        tables.create("lefts", left, "a")
    tables.drop("lefts")
