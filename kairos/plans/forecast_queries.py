"""Forecasting queries over the monthly panel and the daily route panel.

Each model runs once per series inside a grouped pandas function; the
panel is cleaned and projected to the needed columns on the JVM first.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.models import additive as AD
from kairos.models import stattests as ST
from kairos.operators import forecasting as FC
from kairos.operators import panel as P
from kairos.operators import tuning as TU
from kairos.operators.model_set import geometric_mean, naive, register_models, seasonal_naive
from kairos.operators.refresh import refresh_forecasts
from kairos.operators.vintages import replay_forecasts
from kairos.plans.panel_queries import CLEAN_PANEL_CTE, HORIZON, load_panel, load_values
from kairos.plans.shipment_queries import daily_route_panel, distinct_shipments, load_shipments
from kairos.plans.trial_queries import load_trials
from kairos.session import materialise, scratch_path
from kairos.sources.models import load_models, save_models
from kairos.sources.tables import check_columns, read_table

REGRESSORS = ["flag_var", "numeric_var", "is_holiday", "advertisement_spend", "category_B", "category_C"]
ARIMAX_REGRESSORS = ["advertisement_spend", "is_holiday", "t"]
SEASON = 12


def with_category_dummies(df: DataFrame) -> DataFrame:
    """0/1 columns for categories B and C after trimming and upper-casing (A is the base)."""
    cat = P.normalise_category(F.col("category_var"))
    return (df.withColumn("category_B", (cat == "B").cast("double"))
            .withColumn("category_C", (cat == "C").cast("double")))


def regressor_frames(spark: SparkSession, data_dir: str):
    """History with regressors and the 12-month horizon with planned (or last) values.

    Both frames branch off the clean panel, so it is written once instead of
    being deduplicated again for each branch.
    """
    panel = materialise(load_panel(spark, data_dir), "clean-panel")
    plans = read_table(spark, data_dir, "planned_inputs")
    history = with_category_dummies(panel)
    future = with_category_dummies(P.complete_future_regressors(panel, plans, HORIZON))
    cast = lambda d: d.select("series_id", "ds", *[F.col(c).cast("double").alias(c) for c in REGRESSORS],
                              *(["y"] if "y" in d.columns else []))
    return panel, cast(history), cast(future)


def mean_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-supplied forecaster run per series; here one that predicts the series mean."""
    return FC.run_forecaster(load_values(spark, data_dir), FC.MeanForecaster, HORIZON)


MEAN_MODEL_FORECAST_SQL = f"""
WITH {CLEAN_PANEL_CTE},
s AS (SELECT series_id, max(ds) AS last_ds, avg(y) AS m FROM clean GROUP BY series_id)
SELECT series_id, last_ds + to_months(h) AS ds, 'Mean' AS model, m AS yhat FROM s, range(1, 13) t(h)
"""


def model_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive models saved as versions v1 and v2 (doubled), v1 reloaded and used to forecast."""
    last = P.last_rows(load_values(spark, data_dir)).select("series_id", "last_ds", "last_y")
    path = scratch_path(spark, "models")
    save_models(last, path, "v1", {"model": "Naive"})
    save_models(last.withColumn("last_y", F.col("last_y") * 2), path, "v2", {"model": "Naive"})
    loaded = load_models(spark, path, "v1")
    return (P.future_months(loaded, HORIZON)
            .select("series_id", "version", "ds", F.col("last_y").alias("yhat")))


MODEL_TABLE_ROUNDTRIP_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, 'v1' AS version, ds + to_months(h) AS ds, y AS yhat FROM pos, range(1, 13) t(h) WHERE p = n - 1
"""


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend plus yearly season per series: fitted history and 12 months ahead with 80% intervals."""
    return FC.additive_history_and_future(load_values(spark, data_dir), HORIZON)


def additive_forecast_with_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive model with linear regressors, forecast from planned regressor values."""
    _, history, future = regressor_frames(spark, data_dir)
    return FC.additive_with_regressors(history, future, REGRESSORS, HORIZON)


def auto_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically chosen seasonal ARIMA per series, 12 months ahead."""
    return FC.auto_arima_forecasts(load_values(spark, data_dir), SEASON, HORIZON)


def arimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression on advertising, holidays and a time index with ARIMA errors, 12 months ahead."""
    panel = materialise(load_panel(spark, data_dir), "clean-panel")
    plans = read_table(spark, data_dir, "planned_inputs")
    index = P.time_index(panel, HORIZON)
    history = (panel.join(index.where(~F.col("is_future")), ["series_id", "ds"])
               .select("series_id", "ds", "y", F.col("advertisement_spend").cast("double"),
                       F.col("is_holiday").cast("double"), F.col("t").cast("double")))
    future = (P.complete_future_regressors(panel, plans, HORIZON)
              .join(index.where(F.col("is_future")), ["series_id", "ds"])
              .select("series_id", "ds", F.col("advertisement_spend").cast("double"),
                      F.col("is_holiday").cast("double"), F.col("t").cast("double")))
    return FC.arimax_forecasts(history, future, ARIMAX_REGRESSORS, SEASON, HORIZON)


def multi_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive and AutoARIMA forecasts for every series in one long table."""
    panel = load_values(spark, data_dir)
    naive = (P.future_months(P.last_rows(panel), HORIZON)
             .select("series_id", F.lit("Naive").alias("model"), "ds", F.col("last_y").alias("yhat")))
    arima = FC.auto_arima_forecasts(panel, SEASON, HORIZON).select("series_id", "model", "ds", "yhat")
    return naive.unionByName(arima)


ORIGINS = [f"{year}-01-01" for year in range(2021, 2026)]


def vintage_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive forecasts of five past years from the data known at the time and from today's: what late data costs."""
    months = replay_forecasts(read_table(spark, data_dir, "series_points"), ORIGINS)
    squared = lambda yhat: F.avg((F.col("y") - F.col(yhat)) ** 2)
    return months.groupBy("series_id", "origin").agg(
        F.max("known_ds").alias("known_ds"), F.max("yhat_known").alias("yhat_known"), F.max("yhat_final").alias("yhat_final"),
        F.count(F.lit(1)).alias("n"), squared("yhat_known").alias("mse_known"), squared("yhat_final").alias("mse_final"))


VINTAGE_BACKTEST_SQL = f"""
WITH {CLEAN_PANEL_CTE},
o AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS origin FROM range(2021, 2026) t(y)),
known AS (
  SELECT series_id, origin, max_by({{'ds': ds, 'y': y}}, {{'ds': ds, 'r': recorded_at, 'p': point_id}}) AS k
  FROM series_points JOIN o ON ds < origin AND recorded_at < origin
  WHERE y IS NOT NULL AND NOT isnan(y) AND ds = date_trunc('month', ds)::TIMESTAMP GROUP BY ALL
),
final AS (SELECT series_id, origin, max_by(y, ds) AS yhat FROM clean JOIN o ON ds < origin GROUP BY ALL)
SELECT series_id, origin, k.ds AS known_ds, k.y AS yhat_known, f.yhat AS yhat_final, count(*) AS n,
       avg((c.y - k.y) ** 2) AS mse_known, avg((c.y - f.yhat) ** 2) AS mse_final
FROM known JOIN final f USING (series_id, origin) JOIN clean c USING (series_id)
WHERE c.ds >= origin AND c.ds < origin + INTERVAL 12 MONTH GROUP BY ALL
"""


def forecast_model_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three named models on every series from one SQL query; why a model failed is written as a table."""
    register_models(spark, "forecast_models", {"naive": naive, "seasonal_naive": seasonal_naive, "geometric_mean": geometric_mean}, HORIZON)
    rows = materialise(spark.sql("SELECT * FROM forecast_models(TABLE({panel}) PARTITION BY series_id ORDER BY ds)",
                                 panel=load_values(spark, data_dir).select("series_id", "ds", "y")), "model-set")
    rows.where("status = 'failed'").select("series_id", "model", "reason").distinct().write.parquet(scratch_path(spark, "failed-models"))
    return rows.drop("reason")


FORECAST_MODEL_SET_SQL = f"""
WITH {CLEAN_PANEL_CTE},
last AS (SELECT series_id, max(ds) AS last_ds, max_by(y, ds) AS last_y, min(y) AS low,
                exp(avg(ln(greatest(y, 1e-300)))) AS mean FROM clean GROUP BY series_id),
h AS (SELECT *, last_ds + to_months(k) AS fds FROM last, range(1, 13) t(k)),
s AS (SELECT h.series_id, h.fds, c.y, count(c.y) OVER (PARTITION BY h.series_id) AS n
      FROM h LEFT JOIN clean c ON c.series_id = h.series_id AND c.ds = h.fds - to_months(12))
SELECT series_id, 'naive' AS model, fds AS ds, last_y AS yhat, 'ok' AS status FROM h
UNION ALL SELECT series_id, 'seasonal_naive', fds, CASE WHEN n = 12 THEN y END, CASE WHEN n = 12 THEN 'ok' ELSE 'failed' END FROM s
UNION ALL SELECT series_id, 'geometric_mean', fds, CASE WHEN low > 0 THEN mean END, CASE WHEN low > 0 THEN 'ok' ELSE 'failed' END FROM h
"""


def _search_log(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Runs the per-series search and returns its trial log, appended under the shared root."""
    if kind == "additive":
        _, history, _ = regressor_frames(spark, data_dir)
        train = P.drop_holdout(history, HORIZON)
        trials = TU.run_search(train, "additive", TU.additive_trials(), REGRESSORS)
    else:
        train = P.drop_holdout(load_values(spark, data_dir), HORIZON)
        trials = TU.run_search(train, "arima", TU.arima_trials())
    log = scratch_path(spark, f"{kind}-trial-log")
    trials.write.mode("append").parquet(log)
    return spark.read.parquet(log)


def _search(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return TU.best_per_series(_search_log(spark, data_dir, kind))


def append_trials(trials: DataFrame, log: str) -> DataFrame:
    """Appends a search's trials to the table ``log`` and returns the best of them per series."""
    trials = materialise(trials, "trials")
    trials.write.mode("append").parquet(log)
    return TU.best_per_series(trials)


SMOOTHING_TRIALS = [{"alpha": i / 20} for i in range(1, 21)]


def search_own_objective(panel: DataFrame, objective, trials: list[dict], log: str) -> DataFrame:
    """Best setting per series under a caller's objective; every trial is appended to the table ``log``."""
    return append_trials(TU.run_custom_search(panel, objective, trials), log)


def custom_objective_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """A search with a caller's own objective: the smoothing weight with the least error on five folds."""
    rows = P.with_positions(load_values(spark, data_dir)).where(
        (F.col("pos_from_end") > HORIZON) & (F.col("n") - HORIZON > 5 * HORIZON))
    best = search_own_objective(rows, TU.smoothing_score, SMOOTHING_TRIALS, scratch_path(spark, "smoothing-trial-log"))
    return best.select("series_id", F.get_json_object("best_params", "$.alpha").cast("double").alias("best_alpha"),
                       "best_score", "trials")


def additive_tuning_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, 100 seeded trials of additive settings scored on five expanding folds."""
    return _search(spark, data_dir, "additive")


def arima_tuning_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, 50 seeded trials of ARIMA settings scored on the last 12 training months."""
    return _search(spark, data_dir, "arima")


def arima_search_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how the ARIMA search went: trials, unusable trials and the spread of finite scores.

    A trial is unusable when it failed or scored infinity (no forecast for
    some validation month). A series whose trials are all unusable is one
    the search cannot fit; its best score is then null here and infinite in
    the search result. Reads the same trial log the search writes.
    """
    log = _search_log(spark, data_dir, "arima")
    usable = (F.col("state") == "COMPLETE") & ~F.isnan("score") & (F.abs("score") != float("inf"))
    finite = F.when(usable, F.col("score"))
    return log.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("trials"),
        F.sum((~usable).cast("int")).cast("int").alias("unusable"),
        F.min(finite).alias("best_score"), F.median(finite).alias("median_score"),
        F.max(finite).alias("worst_score"))


def winning_additive_params(trials: DataFrame) -> dict:
    """Parameters of the best finite COMPLETE additive trial of the whole log (one row)."""
    ok = ((F.col("model") == "additive") & (F.col("state") == "COMPLETE") & F.col("value").isNotNull()
          & ~F.isnan("value") & (F.abs("value") != float("inf")))
    row = (trials.where(ok).agg(F.min_by("params", F.struct("value", "trial_uid")).alias("p")).first())
    import json
    return json.loads(row["p"]) if row and row["p"] else {}


def refit_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series refit with the log's winning additive setting; 12 months ahead."""
    settings = AD.AdditiveSettings().with_params(winning_additive_params(load_trials(spark, data_dir)))
    both = FC.additive_history_and_future(load_values(spark, data_dir), HORIZON, min_rows=2, settings=settings)
    last = load_values(spark, data_dir).groupBy("series_id").agg(F.max("ds").alias("_last"))
    return both.join(last, "series_id").where(F.col("ds") > F.col("_last")).drop("_last")


HOLDOUT_REGRESSORS = ["advertisement_spend", "is_holiday"]


def evaluate_models(panel: DataFrame, models: dict, regressors: list[str], h: int = HORIZON) -> DataFrame:
    """Scores of any forecasters on the last ``h`` rows of every series; the forecasts are written first."""
    written = materialise(FC.holdout_forecasts(P.holdout_flags(panel, h), models, regressors, h), "holdout-forecasts")
    status = written.groupBy("series_id", "model").agg(F.min("status").alias("status"))
    scored = written.withColumn("yhat", F.when(F.col("status") == "ok", F.col("yhat")))
    return (P.forecast_metrics(scored, ["series_id", "model"]).join(status, ["series_id", "model"])
            .select("series_id", "model", "n", "mse", "mae", "mape", "status"))


def panel_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, mean, ARIMA and additive forecasts of each series' last 12 months, scored side by side."""
    models = {
        "Naive": lambda hist, future, _: np.full(len(future), hist["y"].iloc[-1]),
        "Mean": FC.plain(FC.MeanForecaster),
        "AutoARIMA": FC.arima_model(SEASON),
        "Additive": FC.additive_model(),
    }
    return evaluate_models(load_panel(spark, data_dir), models, HOLDOUT_REGRESSORS)


def route_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """28 days of cost per route from an AutoARIMA with weekly season, for routes with 56+ days."""
    panel = daily_route_panel(load_shipments(spark, data_dir))
    fc = FC.auto_arima_forecasts(panel, 7, 28, FC.DAILY, min_rows=56, key="unique_id")
    return fc.select("unique_id", "ds", "yhat")


LATE_DELIVERIES = "2026-01-15"


def route_forecast_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route cost forecasts stored before the late deliveries came in, then refitted where these changed a route's days."""
    shipments = read_table(spark, data_dir, "shipments")
    store = scratch_path(spark, "route-forecasts")

    def refresh(rows: DataFrame) -> DataFrame:
        return refresh_forecasts(
            daily_route_panel(distinct_shipments(rows)), store,
            lambda panel: FC.auto_arima_forecasts(panel, 7, 28, FC.DAILY, key="unique_id"), "unique_id", ROUTE_MIN_DAYS)

    refresh(shipments.where(F.col("loaded_at") < F.lit(LATE_DELIVERIES).cast("timestamp_ntz")))
    return refresh(shipments)


def route_cost_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly and yearly season of every route's daily cost, and 28 days ahead with 80% intervals."""
    panel = daily_route_panel(load_shipments(spark, data_dir))
    return FC.additive_components(panel, 28, FC.DAILY, ROUTE_MIN_DAYS, AD.AdditiveSettings(weekly_order=3),
                                  key="unique_id")


ROUTE_HOLDOUT_DAYS = 28
ROUTE_MIN_DAYS = 56


def route_cost_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the weekly-season ARIMA forecasts each route's last 28 days of cost.

    Each route's daily cost series loses its last 28 days, which are held
    out; routes with at least 56 remaining days are fitted on those days,
    forecast 28 days ahead and scored against the held-out days (MSE, MAE,
    MAPE as a fraction, days scored), with the fit's status. The split panel
    feeds both the fit and the scoring, so it is written once.
    """
    panel = daily_route_panel(load_shipments(spark, data_dir)).select("unique_id", "ds", "y")
    split = materialise(P.holdout_flags(panel, ROUTE_HOLDOUT_DAYS, key="unique_id")
                        .select("unique_id", "ds", "y", "segment"), "route-holdout")
    train = split.where(F.col("segment") == "train").drop("segment")
    test = split.where(F.col("segment") == "test").drop("segment")
    fc = FC.auto_arima_forecasts(train, 7, ROUTE_HOLDOUT_DAYS, FC.DAILY, min_rows=ROUTE_MIN_DAYS, key="unique_id")
    aligned = fc.join(test, ["unique_id", "ds"])
    status = fc.groupBy("unique_id").agg(F.max("status").alias("status"))
    return P.forecast_metrics(aligned, ["unique_id"]).join(status, "unique_id")


# ---------------------------------------------------------------- tests per series

def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per series with at least 20 rows."""
    schema = ("series_id string, statistic double, p_value double, used_lag int, nobs int, crit_1 double, "
              "crit_5 double, crit_10 double, stationary boolean")

    def one(pdf):
        if len(pdf) < 20:
            return []
        return [{"series_id": pdf["series_id"].iloc[0], **ST.adf(pdf["y"].to_numpy(dtype=float))}]

    return FC.stat_per_series(load_values(spark, data_dir), one, schema, ["y"])


ADF_FORMS = ("n", "c", "ct", "ctt")


def unit_root_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Dickey-Fuller test per series with and without constant and trends, for 20 rows or more."""
    schema = ("series_id string, form string, statistic double, p_value double, used_lag int, nobs int, "
              "crit_1 double, crit_5 double, crit_10 double, stationary boolean")

    def one(pdf):
        y = pdf["y"].to_numpy(dtype=float)
        return [{"series_id": pdf["series_id"].iloc[0], "form": form, **ST.adf(y, form)}
                for form in ADF_FORMS] if len(y) >= 20 else []

    return FC.stat_per_series(load_values(spark, data_dir), one, schema, ["y"])


def granger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-tests per series and lag 1-12 that advertising spend helps predict the target."""
    schema = "series_id string, lag int, f_stat double, p_value double, df_denom int, reject_null boolean"

    def one(pdf):
        pdf = pdf.dropna(subset=["advertisement_spend"])
        if len(pdf) <= 37:
            return []
        y = pdf["y"].to_numpy(dtype=float)
        x = pdf["advertisement_spend"].to_numpy(dtype=float)
        rows = []
        for lag in range(1, 13):
            r = ST.granger(y, x, lag)
            p = r["p_value"]
            rows.append({"series_id": pdf["series_id"].iloc[0], "lag": lag, **r,
                         "reject_null": bool(p < 0.05) if not math.isnan(p) else None})
        return rows

    return FC.stat_per_series(load_panel(spark, data_dir, keep=["y", "advertisement_spend"]), one, schema,
                              ["y", "advertisement_spend"])


def ks_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test of each series' standardised values against the standard normal."""
    schema = "series_id string, n long, d_stat double, p_value double, normal boolean"

    def one(pdf):
        r = ST.ks_normal(pdf["y"].to_numpy(dtype=float))
        return [] if r is None else [{"series_id": pdf["series_id"].iloc[0], **r}]

    return FC.stat_per_series(load_values(spark, data_dir), one, schema, ["y"])


# ---------------------------------------------------------------- ingest

PANEL_COLUMNS = ["series_id", "ds", "y", "flag_var", "numeric_var", "category_var", "is_holiday",
                 "advertisement_spend", "point_id"]


def quarantine_reason():
    return (F.when(F.col("y").isNull(), "y_missing").when(F.isnan("y"), "y_nan")
            .when(F.col("ds").isNull() | (P.month_start(F.col("ds")) != F.col("ds")), "ds_not_month_start"))


def ingest_points(spark: SparkSession, source_dir: str, table: str, quarantine: str) -> DataFrame:
    """Delivered observations into a clean panel table keyed by (series_id, ds).

    Bad rows go to ``quarantine`` with a reason. Both outputs are written
    with ``overwrite``: a rerun after a stop, or on the same input, leaves
    the same tables and never duplicates a key.
    """
    raw = check_columns(read_table(spark, source_dir, "series_points"), "series_points")
    raw = raw.withColumn("advertisement_spend", F.nanvl("advertisement_spend", F.lit(None).cast("double")))
    tagged = raw.withColumn("reason", quarantine_reason())
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    good = P.clean_panel(tagged.where(F.col("reason").isNull()).drop("reason"))
    clean = good.withColumn("category_var", P.normalise_category(F.col("category_var"))).select(*PANEL_COLUMNS)
    clean.repartition("series_id").sortWithinPartitions("series_id", "ds").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def ingest_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel table, written under the shared scratch root and read back."""
    root = scratch_path(spark, "panel-ingest")
    return ingest_points(spark, data_dir, f"{root}/panel", f"{root}/quarantine")


INGEST_SERIES_POINTS_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, ds, y, flag_var, numeric_var, upper(trim(category_var)) AS category_var, is_holiday,
       CASE WHEN isnan(advertisement_spend) THEN NULL ELSE advertisement_spend END AS advertisement_spend,
       point_id
FROM clean
"""
