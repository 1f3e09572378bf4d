"""CSV exports read back without declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.session import scratch_path
from kairos.sources.csv_files import column_types, read_csv, typed, write_csv
from kairos.sources.tables import read_table


def load_untyped_csv(spark: SparkSession, path: str, target: str) -> list[tuple[str, str, int, int]]:
    """Read CSV files, find each column's type from all its values and write the typed table to ``target``."""
    texts = read_csv(spark, path)
    types = column_types(texts)
    typed(texts, types).write.parquet(target)
    return types


def untyped_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and passengers through CSV files: the type, values and nulls found for every column.

    The typed tables stay next to the files in the shared folder, under ``typed``.
    """
    root, rows = scratch_path(spark, "untyped-csv"), []
    for name in ("shipments", "passengers"):
        write_csv(read_table(spark, data_dir, name), f"{root}/csv/{name}")
        types = load_untyped_csv(spark, f"{root}/csv/{name}", f"{root}/typed/{name}")
        rows += [(name, column, i, kind, n, nulls) for i, (column, kind, n, nulls) in enumerate(types)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, type string, n_values long, n_nulls long")
