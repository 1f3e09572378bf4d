"""Stored forecasts that are refitted only for the series whose history changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.session import materialise

TOLERANCE = 1e-9


def same_values(a: Column, b: Column, tolerance: float = TOLERANCE) -> Column:
    """Whether two arrays of doubles are equally long and agree place by place, up to a relative ``tolerance``."""
    def close(x: Column, y: Column) -> Column:
        return x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= tolerance * F.least(F.abs(x), F.abs(y)), F.lit(False))
    return (F.size(a) == F.size(b)) & F.forall(F.zip_with(a, b, close), lambda same: same)


def stored_series(rows: DataFrame, key: str) -> DataFrame:
    """The last stored state of every series."""
    last = F.max_by(F.struct(*[c for c in rows.columns if c != key]), "run").alias("_last")
    return rows.groupBy(key).agg(last).select(key, "_last.*")


def refresh_forecasts(panel: DataFrame, store: str, forecast: Callable[[DataFrame], DataFrame], key: str,
                      min_rows: int = 1) -> DataFrame:
    """Bring the forecasts in the folder ``store`` up to date; ``key``, ``ds``, ``yhat`` and ``refitted`` of all of them.

    ``panel`` has ``key``, ``ds`` and ``y``. A series with ``min_rows`` rows or more is refitted if nothing is stored
    for it, or if its dates or values differ from those behind its stored forecasts. ``forecast`` gets the
    panel of these series only, and returns ``key``, ``ds`` and ``yhat``. A series that has left the panel keeps its rows.

    A series is stored as one row that holds its history and its forecasts, so a run that was stopped leaves
    each series either done or untouched: repeating it fits the rest and doubles nothing.
    """
    spark = panel.sparkSession
    schema = (f"`{key}` {dict(panel.dtypes)[key]}, dates array<timestamp_ntz>, y array<double>, "
              "forecasts array<struct<ds: timestamp_ntz, yhat: double>>, run long")
    spark.createDataFrame([], schema).write.mode("ignore").parquet(store)
    before = spark.read.schema(schema).parquet(store)
    run = (before.agg(F.max("run")).head()[0] or 0) + 1
    series = (panel.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("_h"))
              .where(F.size("_h") >= min_rows).select(key, F.col("_h.ds").alias("dates"), F.col("_h.y").alias("y")))
    known = stored_series(before, key).select(F.col(key).alias("_key"), F.col("dates").alias("_dates"), F.col("y").alias("_y"))
    unchanged = (F.col("dates") == F.col("_dates")) & same_values(F.col("y"), F.col("_y"))
    changed = materialise(series.join(known, F.col(key).eqNullSafe(F.col("_key")), "left")
                          .where(~F.coalesce(unchanged, F.lit(False))).select(key, "dates", "y"), "changed-series")
    rows = changed.select(key, F.explode(F.arrays_zip(F.col("dates").alias("ds"), "y")).alias("_r")).select(key, "_r.ds", "_r.y")
    fitted = forecast(rows).groupBy(F.col(key).alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct("ds", "yhat"))).alias("forecasts"))
    (changed.join(fitted, F.col(key).eqNullSafe(F.col("_key")), "left")
     .select(key, "dates", "y", "forecasts", F.lit(run).cast("long").alias("run")).write.mode("append").parquet(store))
    return (stored_series(spark.read.schema(schema).parquet(store).drop("dates", "y"), key)
            .select(key, F.explode("forecasts").alias("_f"), (F.col("run") == run).alias("refitted"))
            .select(key, "_f.ds", "_f.yhat", "refitted"))
