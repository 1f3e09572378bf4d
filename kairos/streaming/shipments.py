"""Streaming ingest of shipment files into daily route totals.

Files are read as a stream with the declared schema. A shipment counts
once however often and however late it arrives: ``dropDuplicates`` on
``shipment_id`` keeps the ids seen so far in the state store (RocksDB, so
state lives on local disk and in checkpoints rather than on the heap).
With no watermark nothing is evicted, which is exactly what "however late"
asks for. Daily totals are a streaming aggregate in update mode; each
micro-batch rewrites the totals of the dates it touches as a new version,
named by the batch id. The newest version of a date holds its totals. A
replayed batch starts from the versions before its own, so it writes the
same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.functions.text import normalise_route
from kairos.sources.tables import SCHEMAS

KEY = ["ship_date", "route"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_totals_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming daily totals per (ship_date, normalised route) over distinct shipments."""
    reader = spark.readStream.schema(SCHEMAS["shipments"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    firsts = rows.dropDuplicates(["shipment_id"]).withColumn("route", normalise_route(F.col("route")))
    return firsts.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("weight").alias("weight"),
        F.sum("volume").alias("volume"), F.sum("trucks").cast("long").alias("trucks"),
        F.sum("cost").alias("cost"))


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of the table; none when its folder does not exist yet.

    Any other storage error is raised: taking it for an empty table would lose all earlier totals.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{n}/_SUCCESS")))


def read_totals(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest totals of every date, or those known before version ``before``.

    The list of newest versions has one row per date, so it is sent to every task and the totals stay where they are.
    """
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    rows = spark.read.option("basePath", table).parquet(*[f"{table}/v={v:012d}" for v in versions])
    newest = rows.groupBy("ship_date").agg(F.max("v").alias("v"))
    same = F.col("r.ship_date").eqNullSafe(F.col("n.ship_date")) & (F.col("r.v") == F.col("n.v"))
    return rows.alias("r").join(F.broadcast(newest).alias("n"), same, "left_semi").drop("v")


def _upsert(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*KEY, "shipments", "weight", "volume", "trucks", "cost").persist()
        merged, current = changed, read_totals(batch.sparkSession, table, before=batch_id)
        if current is not None:
            dates = changed.select(F.col("ship_date").alias("_date")).distinct()
            touched = current.join(F.broadcast(dates), F.col("ship_date").eqNullSafe(F.col("_date")), "left_semi")
            routes = changed.select(F.col("ship_date").alias("_date"), F.col("route").alias("_route"))
            rest = touched.join(routes, F.col("ship_date").eqNullSafe(F.col("_date"))
                                & F.col("route").eqNullSafe(F.col("_route")), "left_anti")
            merged = rest.unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{table}/v={batch_id:012d}")
        changed.unpersist()
    return write


def run_daily_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes every file available now, upserting totals into ``table``; resumable from ``checkpoint``."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = daily_totals_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_upsert(table))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_totals(spark, table)
