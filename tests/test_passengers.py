"""Passenger queries: SQL statements, known answers and split laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, data_root, duck
from kairos.plans import passenger_queries as Q
from kairos.sources.csv_files import read_csv, write_csv

CASES = [
    (Q.passenger_titles, Q.PASSENGER_TITLES_SQL),
    (Q.impute_passengers, Q.IMPUTE_PASSENGERS_SQL),
    (Q.one_hot_encode, Q.ONE_HOT_ENCODE_SQL),
    (Q.standard_scale, Q.STANDARD_SCALE_SQL),
    (Q.passenger_feature_table, Q.PASSENGER_FEATURE_TABLE_SQL),
    (Q.stratified_folds, Q.STRATIFIED_FOLDS_SQL),
    (Q.age_impute_by_class, Q.AGE_IMPUTE_BY_CLASS_SQL),
    (Q.passenger_describe, Q.PASSENGER_DESCRIBE_SQL),
    (Q.category_value_counts, Q.CATEGORY_VALUE_COUNTS_SQL),
    (Q.embarked_modes, Q.EMBARKED_MODES_SQL),
    (Q.fare_median_by_class, Q.FARE_MEDIAN_BY_CLASS_SQL),
    (Q.measure_histograms, Q.MEASURE_HISTOGRAMS_SQL),
    (Q.measure_density_curves, Q.MEASURE_DENSITY_CURVES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_titles_known_answers(spark):
    # Names made up for the test, in the manifest's "Surname, Title. Given" shape.
    rows = [(1, "Braund, Mr. Owen"), (2, "Rothes, the Countess. of (Lucy)"), (3, "Nobody"),
            (4, "Smith, Countess. Ann"), (5, "Lee, Mrs. Ann (Maiden, Name. X)")]
    df = spark.createDataFrame(rows, "passenger_id long, name string")
    got = {r[0]: tuple(r[1:]) for r in Q.with_titles(df).select(
        "passenger_id", "title", "title_group", "title_code").collect()}
    assert got[1] == ("Mr", "Mr", 2)
    assert got[2] == ("the Countess", "Others", 4)
    assert got[3] == (None, None, None)
    assert got[4] == ("Countess", "Countess", None)
    assert got[5] == ("Mrs", "Mrs", 3)


def test_modes_known_answer(spark):
    from kairos.operators.profile import modes
    vals = ["S"] * 4 + ["C"] * 4 + ["Q"] * 2 + [None]
    df = spark.createDataFrame([(1, v) for v in vals] + [(2, None)], "pclass int, embarked string")
    got = {r["pclass"]: r for r in modes(df, "embarked", ["pclass"]).collect()}
    assert got[1]["modes"] == ["C", "S"] and got[1]["mode"] == "C" and got[1]["count"] == 4
    assert got[2]["modes"] == [] and got[2]["mode"] is None


def test_standard_scale_known_answer(spark):
    df = spark.createDataFrame([(1, 1.0, 1), (2, 3.0, 0), (3, 5.0, None)], "id long, x double, survived int")
    st = Q.scaling_stats(Q.labelled(df), ["x"])
    assert st["x"] == (2.0, 1.0)


def test_random_split_laws(spark, sf_mid):
    a = Q.random_split(spark, sf_mid)
    b = Q.random_split(spark, sf_mid).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    share = a.where(F.col("side") == "test").count() / n
    assert 0.15 < share < 0.25


def test_stratified_split_counts(spark, sf_mid):
    out = Q.stratified_split(spark, sf_mid)
    per = {(r[0], r[1]): r[2] for r in out.groupBy("survived", "side").count().collect()}
    for cls in (0, 1):
        m = per.get((cls, "test"), 0) + per.get((cls, "train"), 0)
        assert per.get((cls, "test"), 0) == round(0.25 * m)
    again = Q.stratified_split(spark, sf_mid)
    assert sorted(out.collect()) == sorted(again.collect())


def test_stratified_split_matches_window(spark, sf_small):
    from pyspark.sql import Window
    df = Q.labelled(Q.load_passengers(spark, sf_small)).select("passenger_id", "survived")
    got = {r["passenger_id"]: r["side"] for r in Q.stratified_sides(df, "survived", 0.25, 42).collect()}
    key = F.xxhash64(F.col("passenger_id"), F.lit(42))
    w = Window.partitionBy("survived").orderBy(key, "passenger_id")
    ref = (df.withColumn("r", F.row_number().over(w))
           .withColumn("m", F.count(F.lit(1)).over(Window.partitionBy("survived")))
           .withColumn("side", F.when(F.col("r") <= F.bround(F.col("m") * 0.25, 0), "test").otherwise("train")))
    assert got == {r["passenger_id"]: r["side"] for r in ref.collect()}


def test_csv_roundtrip_exact(spark, sf_small):
    back = Q.passenger_csv_roundtrip(spark, sf_small)
    orig = Q.load_passengers(spark, sf_small)
    assert back.schema == orig.schema
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_csv_roundtrip_odd_strings(spark, tmp_path):
    from kairos.sources.tables import SCHEMAS
    schema = SCHEMAS["passengers"]
    # Made-up rows with quotes, commas, line breaks and empty strings.
    rows = [(1, 1, 'A, "B"', "male", None, 0, 0, "X\nY", 7.25, "", None, None),
            (2, 1, "  lead and trail ", "male", None, 0, 0, " ", 7.25, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "p"))
    back = read_csv(spark, str(tmp_path / "p"), schema)
    assert sorted(back.collect(), key=lambda r: r.passenger_id) == df.collect()
