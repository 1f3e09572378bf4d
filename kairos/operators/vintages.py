"""Past forecasts replayed with the data that was known at the time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.operators.panel import clean_panel, future_months
from kairos.session import materialise

Forecaster = Callable[[DataFrame, int], DataFrame]


def panels_at(points: DataFrame, origins: list[str], known_only: bool) -> DataFrame:
    """``(series_id, origin, ds, y)``: the clean panel before each origin, from the rows recorded by then or from all.

    Rows are cleaned before they are repeated per origin. What is known of a month changes only where a new revision
    comes in, so the latest row of each stretch between two origins serves until a later stretch has one too.
    """
    dates = F.array_distinct(F.array(*[F.lit(o).cast("timestamp_ntz") for o in origins]))
    if known_only:
        first = F.array_min(F.filter(dates, lambda o: (F.col("ds") < o) & (F.col("recorded_at") < o)))
        rows = points.withColumn("since", first).where(F.col("since").isNotNull())
        revisions = clean_panel(rows.withColumn("series_id", F.struct("series_id", "since")), keep=["y"]).select("series_id.*", "ds", "y")
        panel = revisions.withColumn("until", F.lead("since").over(Window.partitionBy("series_id", "ds").orderBy("since")))
        valid = F.filter(dates, lambda o: (o >= F.col("since")) & (F.col("until").isNull() | (o < F.col("until"))))
    else:
        panel, valid = clean_panel(points, keep=["y"]), F.filter(dates, lambda o: F.col("ds") < o)
    return panel.select("series_id", F.explode(valid).alias("origin"), "ds", "y")


def repeat_last(panel: DataFrame, months: int) -> DataFrame:
    """``(series_id, origin, ds, yhat)``: each panel's last value for the months from its origin on."""
    last = panel.groupBy("series_id", "origin").agg(F.max_by("y", "ds").alias("yhat"))
    before = last.withColumn("last_ds", F.add_months("origin", -1).cast("timestamp_ntz"))
    return future_months(before, months).select("series_id", "origin", "ds", "yhat")


def replay_forecasts(points: DataFrame, origins: list[str], forecast: Forecaster = repeat_last, months: int = 12) -> DataFrame:
    """One row per series, origin and scored month: today's ``y`` beside ``yhat_known`` and ``yhat_final``.

    ``forecast`` gets the panels of all origins at once and returns ``(series_id, origin, ds, yhat)``. It runs on what
    was known at each origin and, for comparison, on today's values of the same months. ``known_ds`` is the
    last month known at the origin. Rows recorded at an origin or later never change its ``yhat_known``.
    """
    known = materialise(panels_at(points, origins, True), "known-panels")
    final = panels_at(points, origins, False)
    today = clean_panel(points, keep=["y"])
    return (forecast(known, months).withColumnRenamed("yhat", "yhat_known")
            .join(forecast(final, months).withColumnRenamed("yhat", "yhat_final"), ["series_id", "origin", "ds"])
            .join(today, ["series_id", "ds"])
            .join(known.groupBy("series_id", "origin").agg(F.max("ds").alias("known_ds")), ["series_id", "origin"]))
