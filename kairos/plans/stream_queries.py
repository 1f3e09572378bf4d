"""Registered streaming job: shipment files in, upserted daily route totals out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.session import scratch_path
from kairos.streaming.shipments import run_daily_totals


def ingest_shipments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the shipments files of ``data_dir`` into daily route totals and returns the table.

    The pattern is part of the path, since a delivery is a single file or a folder of files with names of their own.
    """
    root = scratch_path(spark, "shipment-stream")
    return run_daily_totals(spark, f"{data_dir.rstrip('/')}/shipments*.parquet", f"{root}/totals", f"{root}/checkpoint")


INGEST_SHIPMENTS_STREAM_SQL = """
WITH s AS (SELECT * EXCLUDE (route), trim(replace(replace(route, '･', '・'), '　', ' ')) AS route
           FROM (SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id))
SELECT ship_date, route, count(*) AS shipments, sum(weight) AS weight, sum(volume) AS volume,
       sum(trucks)::BIGINT AS trucks, sum(cost) AS cost
FROM s GROUP BY ship_date, route
"""
