"""Shipment, upload and stream queries against SQL statements and brute-force checks."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, duck
from kairos.functions import text as TX
from kairos.plans import shipment_queries as SQ
from kairos.plans import stream_queries as ST


def test_routes_are_nfkc(spark, sf_small):
    raw = pq.read_table(os.path.join(sf_small, "shipments.parquet")).column("route").to_pylist()
    want = {unicodedata.normalize("NFKC", r).strip(" ") for r in raw}
    got = {r[0] for r in SQ.distinct_routes(spark, sf_small).select("route").collect()}
    assert got == want


def _python_pattern():
    to_char = lambda m: chr(int(m.group(1), 16))
    classes = [re.sub(r"\\x\{([0-9A-F]+)\}", to_char, c) for c in TX.SCRIPT_CLASSES.values()]
    return re.compile("|".join(f"[{c}]+" for c in classes))


def test_quantiles_within_rank_error(spark, sf_mid):
    got = {r["route"]: r for r in SQ.approx_route_cost_quantiles(spark, sf_mid).collect()}
    costs = {}
    for r in SQ.load_shipments(spark, sf_mid).where(F.col("cost").isNotNull()).select("route", "cost").collect():
        costs.setdefault(r[0], []).append(r[1])
    assert set(got) == set(costs)
    for route, vals in costs.items():
        n = len(vals)
        assert got[route]["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[route][name]
            assert v in vals
            below = sum(1 for x in vals if x <= v)
            assert (q - 0.01) * n <= below <= (q + 0.01) * n + 1


def test_stream_resumes_without_duplicates(spark, sf_small, tmp_path):
    from kairos.streaming.shipments import run_daily_totals
    src = tmp_path / "src"
    src.mkdir()
    table = pq.read_table(os.path.join(sf_small, "shipments.parquet"))
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, src / f"part-{i}.parquet")
    run_daily_totals(spark, str(src), str(tmp_path / "t"), str(tmp_path / "cp"), max_files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, src / f"part-{i}.parquet")
    # Parts re-delivered as extra files: every shipment is now seen twice.
    for i, part in enumerate(parts):
        pq.write_table(part, src / f"again-{i}.parquet")
    out = run_daily_totals(spark, str(src), str(tmp_path / "t"), str(tmp_path / "cp"), max_files_per_trigger=1)
    con = duck(sf_small)
    assert_same_rows(out.select("ship_date", "route", "shipments", "weight", "volume", "trucks", "cost"),
                     con, ST.INGEST_SHIPMENTS_STREAM_SQL)


def test_stream_reads_a_folder_of_part_files(spark, sf_small, tmp_path):
    folder = tmp_path / "shipments.parquet"
    folder.mkdir()
    table = pq.read_table(os.path.join(sf_small, "shipments.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "part-0.parquet")
    pq.write_table(table.slice(half), folder / "part-1.parquet")
    assert_same_rows(ST.ingest_shipments_stream(spark, str(tmp_path)), duck(sf_small), ST.INGEST_SHIPMENTS_STREAM_SQL)


def test_clusters_nearest_centroid(spark, sf_small):
    import numpy as np
    rows = SQ.cluster_shipments(spark.read.parquet(os.path.join(sf_small, "shipments.parquet"))
                                .dropDuplicates(["shipment_id"])).collect()
    pts = np.array([[r["WGT"], r["VOL"], r["Truck"], r["Cost"]] for r in rows], dtype=float)
    labels = np.array([int(r["cluster"].split("_")[1]) for r in rows])
    centers = np.array([pts[labels == k].mean(axis=0) for k in range(4)])
    assert list(np.argsort(centers[:, 3])) == [0, 1, 2, 3]
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    # Lloyd's algorithm has converged when every point sits with its nearest centroid.
    assert (d.argmin(axis=1) == labels).mean() > 0.99


def test_replayed_batch_rewrites_only_its_own_version(spark, tmp_path):
    from kairos.streaming.shipments import _upsert, read_totals
    table = str(tmp_path / "totals")
    batch = lambda *rows: spark.createDataFrame(rows, "ship_date date, route string, shipments long, weight double, "
                                                "volume double, trucks long, cost double")
    day = [dt.date(2024, 1, i) for i in (1, 2, 3)]
    write = _upsert(table)
    write(batch((day[0], "a", 1, 1.0, 1.0, 1, 1.0), (day[0], "b", 1, 1.0, 1.0, 1, 1.0), (day[1], "a", 5, 1.0, 1.0, 1, 1.0)), 0)
    second = batch((day[0], "a", 2, 2.0, 1.0, 1, 1.0), (day[2], "a", 7, 1.0, 1.0, 1, 1.0))
    for _ in range(2):
        write(second, 1)
        totals = {(r.ship_date, r.route): r.shipments for r in read_totals(spark, table).collect()}
        assert totals == {(day[0], "a"): 2, (day[0], "b"): 1, (day[1], "a"): 5, (day[2], "a"): 7}
    assert spark.read.parquet(f"{table}/v=000000000001").where(F.col("ship_date") == day[1]).count() == 0


def test_totals_stay_in_place_when_the_newest_are_picked(spark, tmp_path):
    from kairos.streaming.shipments import _upsert, read_totals
    table, threshold = str(tmp_path / "totals"), "spark.sql.autoBroadcastJoinThreshold"
    batch = lambda *rows: spark.createDataFrame([(*row, 1.0, 1.0, 1, 1.0) for row in rows], "ship_date date, route string, shipments long, "
                                                "weight double, volume double, trucks long, cost double")
    day, before = dt.date(2024, 1, 1), spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a table of any size
    try:
        _upsert(table)(batch((None, "a", 1), (None, None, 2), (day, None, 3), (day, "b", 4)), 0)
        _upsert(table)(batch((None, None, 5), (day, "c", 6)), 1)
        totals = read_totals(spark, table)
        assert "SortMergeJoin" not in totals._jdf.queryExecution().executedPlan().toString()
        assert {(r.ship_date, r.route, r.shipments) for r in totals.collect()} == {
            (None, "a", 1), (None, None, 5), (day, None, 3), (day, "b", 4), (day, "c", 6)}
    finally:
        spark.conf.set(threshold, before)


def test_storage_error_is_not_an_empty_table(spark):
    from kairos.streaming.shipments import read_totals
    with pytest.raises(Exception):
        read_totals(spark, "nosuchstore://host/totals")
