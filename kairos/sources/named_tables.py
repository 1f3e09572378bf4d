"""Named tables that grow by appended loads, stored in buckets of a key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BUCKETS = 16


class NamedTables:
    """Tables of one run, found by name in the session's catalog and warehouse.

    Every run adds its own mark to the names it creates, so that repeating a run never appends to or replaces
    an earlier run's tables; ``tables["posts"]`` gives the full name for later SQL. Tables with equal bucket
    counts join on their keys without an exchange.
    """

    def __init__(self, spark: SparkSession, buckets: int = BUCKETS):
        self.spark, self.buckets, self.run, self.keys = spark, buckets, uuid.uuid4().hex[:12], {}

    def __getitem__(self, name: str) -> str:
        if name not in self.keys:
            raise KeyError(f"this run has no table {name!r}")
        return f"{name}_{self.run}"

    def _write(self, rows: DataFrame, name: str, mode: str) -> None:
        key = self.keys[name]
        # one file per bucket and load instead of one per task and bucket
        (rows.repartition(self.buckets, key).write.format("parquet").bucketBy(self.buckets, key).sortBy(key)
         .mode(mode).saveAsTable(self[name]))

    def create(self, name: str, rows: DataFrame, key: str) -> None:
        """Store ``rows`` as a new table bucketed by ``key``; a name can be created once."""
        if name in self.keys:
            raise ValueError(f"table {name!r} exists")
        self.keys[name] = key
        self._write(rows, name, "errorifexists")

    def append(self, name: str, rows: DataFrame) -> None:
        """Add a load to a table; its columns are matched by name."""
        self._write(rows.select(*self.read(name).columns), name, "append")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self[name])

    def drop(self, name: str) -> None:
        """Drop a table that this run created, with its data."""
        self.spark.sql(f"DROP TABLE {self[name]} PURGE")
        del self.keys[name]
