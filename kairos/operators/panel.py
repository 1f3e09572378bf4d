"""Panel operators: a panel is long-form ``(series_id, ds, y, regressors...)``.

Every operator here is a native Spark plan. Per-series positions use
windows partitioned by the series key (a series is bounded by its
calendar, so no window ever holds more than one series), and per-series
summaries use aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGRESSORS = ["flag_var", "numeric_var", "category_var", "is_holiday", "advertisement_spend"]
MACHINE_EPS = 2.220446049250313e-16


def month_start(ts: Column) -> Column:
    """The first day of ``ts``'s month at 00:00, as TIMESTAMP_NTZ."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def add_months_ts(ts: Column, months: Column | int) -> Column:
    """``ts`` moved by whole months, stepping from the first of the month."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.add_months(F.trunc(ts.cast("date"), "month"), m).cast("timestamp_ntz")


def quarter_end(ts: Column) -> Column:
    """Last day of ``ts``'s calendar quarter at 00:00."""
    first = F.trunc(ts.cast("date"), "quarter")
    return F.last_day(F.add_months(first, 2)).cast("timestamp_ntz")


def clean_panel(points: DataFrame, key: str = "series_id", keep: list[str] | None = None) -> DataFrame:
    """Usable observations: y present and not NaN, ds a month start, latest revision.

    Per ``(series_id, ds)`` the row with the latest ``recorded_at`` wins, then
    the largest ``point_id``; exact repeats collapse. This is one aggregate
    with partial aggregation, so a hot key (many copies of one point) is
    combined map-side. ``keep`` names the columns carried besides the key
    and ``ds`` (default: all); the winning row is picked as a whole, so
    columns not kept are never read from the files.
    """
    good = points.where(
        F.col("y").isNotNull() & ~F.isnan("y") & (month_start(F.col("ds")) == F.col("ds")))
    rest = [c for c in good.columns if c not in (key, "ds")] if keep is None else list(keep)
    latest = good.groupBy(key, "ds").agg(
        F.max_by(F.struct(*rest), F.struct("recorded_at", "point_id")).alias("_r"))
    return latest.select(key, "ds", "_r.*")


def last_rows(panel: DataFrame, key: str = "series_id") -> DataFrame:
    """Per series: the largest ds, the y there and the number of rows."""
    return panel.groupBy(key).agg(
        F.max("ds").alias("last_ds"),
        F.max_by("y", "ds").alias("last_y"),
        F.count(F.lit(1)).alias("n"))


def future_months(last: DataFrame, horizon: int = 12, key: str = "series_id",
                  last_col: str = "last_ds") -> DataFrame:
    """Adds ``step`` 1..horizon and ``ds`` = the month start ``step`` months after the last ds."""
    return (last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .withColumn("ds", add_months_ts(F.col(last_col), F.col("step"))))


def with_positions(panel: DataFrame, key: str = "series_id") -> DataFrame:
    """Adds ``pos`` (0-based by ds), ``n`` (series length) and ``pos_from_end`` (1 = last row)."""
    w = Window.partitionBy(key).orderBy("ds")
    whole = Window.partitionBy(key)
    return (panel.withColumn("pos", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(whole))
            .withColumn("pos_from_end", F.col("n") - F.col("pos")))


def holdout_flags(panel: DataFrame, test_size: int = 12, key: str = "series_id") -> DataFrame:
    """Marks the last ``test_size`` rows of every series 'test' and the rest 'train'."""
    return (with_positions(panel, key)
            .withColumn("segment", F.when(F.col("pos_from_end") <= test_size, "test")
                        .otherwise("train")))


def drop_holdout(panel: DataFrame, test_size: int = 12, key: str = "series_id") -> DataFrame:
    """The panel without each series' last ``test_size`` rows."""
    flagged = holdout_flags(panel, test_size, key)
    return flagged.where(F.col("segment") == "train").drop("pos", "n", "pos_from_end", "segment")


def expanding_folds(panel: DataFrame, val_size: int = 12, n_splits: int = 5,
                    key: str = "series_id") -> DataFrame:
    """Expanding-window folds: fold k validates ``val_size`` rows starting at
    ``n - (n_splits - k) * val_size`` and trains on all earlier rows.

    Series with ``n <= n_splits * val_size`` rows get no folds. Output adds
    ``fold`` and ``role`` ('train' or 'validation'); a row appears once per
    fold that uses it.
    """
    pos = with_positions(panel, key).where(F.col("n") > n_splits * val_size)
    start = F.col("n") - (F.lit(n_splits) - F.col("fold")) * val_size
    return (pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
            .withColumn("role", F.when(F.col("pos") < start, "train")
                        .when(F.col("pos") < start + val_size, "validation"))
            .where(F.col("role").isNotNull())
            .drop("n", "pos_from_end"))


def latest_plans(plans: DataFrame, key: str = "series_id") -> DataFrame:
    """Per ``(series_id, ds)`` the plan with the latest ``planned_at``, then largest ``plan_id``."""
    rest = [c for c in plans.columns if c not in (key, "ds")]
    return (plans.groupBy(key, "ds")
            .agg(F.max_by(F.struct(*rest), F.struct("planned_at", "plan_id")).alias("_p"))
            .select(key, "ds", "_p.*"))


def normalise_category(c: Column) -> Column:
    return F.upper(F.trim(c))


def last_observed(panel: DataFrame, cols: list[str], key: str = "series_id") -> DataFrame:
    """Per series, the values on the row with the largest ds, nulls included."""
    return (panel.groupBy(key)
            .agg(F.max("ds").alias("last_ds"),
                 F.max_by(F.struct(*cols), "ds").alias("_l"))
            .select(key, "last_ds", *[F.col(f"_l.{c}").alias(c) for c in cols]))


def complete_future_regressors(panel: DataFrame, plans: DataFrame, horizon: int = 12,
                               cols: list[str] | None = None, key: str = "series_id",
                               months: list[str] | None = None) -> DataFrame:
    """Regressors over each series' horizon: the plan's value, else the last panel value.

    The horizon is the ``horizon`` months after the series' last row, or the given ``months`` for all series.
    Both sides are keyed by series, so the horizon, the plans and the last
    panel row meet in joins on the series key; no table is collected.
    """
    cols = cols or REGRESSORS
    last = last_observed(panel, cols, key)
    last = last.select(key, "last_ds", *[F.col(c).alias(f"_last_{c}") for c in cols])
    horizon_rows = future_months(last, horizon, key) if months is None else last.withColumn(
        "ds", F.explode(F.array(*[F.lit(month).cast("timestamp_ntz") for month in months])))
    plan = latest_plans(plans, key).select(key, "ds", *[F.col(c).alias(f"_plan_{c}") for c in cols])
    joined = horizon_rows.join(plan, [key, "ds"], "left")
    out = []
    for c in cols:
        v = F.coalesce(F.col(f"_plan_{c}"), F.col(f"_last_{c}"))
        if c == "category_var":
            v = normalise_category(v)
        out.append(v.alias(c))
    return joined.select(key, "ds", *out)


def complete_by_position(panel: DataFrame, plans: DataFrame, position: str, horizon: int = 12,
                         cols: list[str] | None = None, key: str = "series_id", strict: bool = False) -> DataFrame:
    """Regressors over each series' horizon from plans without dates: row i belongs to horizon month i.

    ``position`` numbers a series' plan rows from 0 and must not repeat. Rows beyond the horizon and plans of
    unknown series are ignored; months without a row, and null values, take the series' last panel value.
    ``planned`` tells whether the month got a row. A regressor column that the plans lack counts as null, or
    is an error if ``strict``.
    """
    cols = cols or REGRESSORS
    absent = [c for c in cols if c not in plans.columns]
    if absent and strict:
        raise ValueError(f"the plans lack the regressor columns {absent}")
    last = last_observed(panel, cols, key).select(key, "last_ds", *[F.col(c).alias(f"_last_{c}") for c in cols])
    rows = plans.select(F.col(key), (F.col(position) + 1).cast("int").alias("step"), F.lit(True).alias("_planned"),
                        *[(F.lit(None) if c in absent else F.col(c)).alias(f"_plan_{c}") for c in cols])
    joined = future_months(last, horizon, key).join(rows, [key, "step"], "left")
    values = {c: F.coalesce(F.col(f"_plan_{c}"), F.col(f"_last_{c}")) for c in cols}
    return joined.select(key, "ds", *[(normalise_category(v) if c == "category_var" else v).alias(c) for c, v in values.items()],
                         F.col("_planned").isNotNull().alias("planned"))


def time_index(panel: DataFrame, horizon: int = 12, key: str = "series_id") -> DataFrame:
    """``t`` = 0-based position of each row, continued over ``horizon`` future months."""
    hist = (panel.withColumn("t", (F.row_number().over(Window.partitionBy(key).orderBy("ds")) - 1)
                             .cast("int"))
            .select(key, "ds", "t", F.lit(False).alias("is_future")))
    fut = (future_months(last_rows(panel, key), horizon, key)
           .select(key, "ds", (F.col("n") + F.col("step") - 1).cast("int").alias("t"),
                   F.lit(True).alias("is_future")))
    return hist.unionByName(fut)


def forecast_metrics(aligned: DataFrame, keys: list[str], y: str = "y", yhat: str = "yhat") -> DataFrame:
    """Rows scored, MSE, MAE and MAPE per key from forecasts aligned with actuals.

    MAPE is a fraction whose denominator is at least machine epsilon, so a
    zero actual gives a large but finite error instead of a division by zero.
    """
    err = F.col(y) - F.col(yhat)
    return aligned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(MACHINE_EPS))).alias("mape"))
