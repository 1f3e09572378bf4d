"""Per-series model jobs: one pandas group per series, fitted with numpy kernels.

``groupBy(key).applyInPandas`` shuffles the panel once by series and hands
each task whole series; a series is bounded by its calendar, so no task
ever holds more than one series at a time. Only the columns a model needs
are selected before the shuffle, and the shuffle has an explicit partition
count (see ``by_series``) so that fitting, which is CPU-bound on few bytes,
is spread over every core instead of being merged into a few tasks. Every kernel failure is caught per
series and reported in a ``status`` column instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.models import additive as AD
from kairos.models import arima as AR

MONTHLY = "MS"
DAILY = "D"


def by_series(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by series key into a fixed number of partitions.

    A series is a few hundred bytes but a fit costs milliseconds to seconds,
    so adaptive execution would coalesce the small shuffle blocks into a
    handful of tasks and fit most series serially. A repartition with an
    explicit count is left as it is, and the ``groupBy`` or ``cogroup`` on
    the same key that follows reuses it without a second shuffle.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def side_by_side(df: DataFrame, fit: Callable[[list[pd.DataFrame]], pd.DataFrame], schema: str,
                 key: str | list[str] = "series_id", many: int = 64) -> DataFrame:
    """Calls ``fit`` with up to ``many`` whole series at a time, each with its rows in ``ds`` order.

    For models whose small linear systems are solved together. A task holds no more series than that, and
    one batch of rows. The rows are dealt by a hash of the key: after a window or join on the key itself Spark
    would leave out a repartition by it, and fit all series in the few tasks that the small rows were merged into.
    """
    keys = [key] if isinstance(key, str) else key

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, begun = [], None
        for pdf in batches:
            pdf = pdf if begun is None else pd.concat([begun, pdf])
            parts = [part.reset_index(drop=True) for _, part in pdf.groupby(keys, sort=False, dropna=False)]
            if parts:
                begun = parts.pop()  # the next batch may go on with this series
            ready += parts
            while len(ready) >= many:
                yield fit(ready[:many])
                ready = ready[many:]
        if begun is not None:
            yield fit([*ready, begun])

    return (by_series(df.withColumn("_dealt", F.xxhash64(*keys)), "_dealt").drop("_dealt")
            .sortWithinPartitions(*keys, "ds").mapInPandas(run, schema))


def future_dates(last, h: int, freq: str) -> pd.DatetimeIndex:
    """The ``h`` calendar points strictly after ``last``."""
    last = pd.Timestamp(last)
    if freq == MONTHLY:
        return pd.date_range(last + pd.offsets.MonthBegin(1), periods=h, freq="MS")
    if freq == DAILY:
        return pd.date_range(last + pd.Timedelta(days=1), periods=h, freq="D")
    raise ValueError(f"unknown frequency {freq!r}")


class MeanForecaster:
    """Test forecaster: predicts the mean of the series for every requested date."""

    name = "Mean"

    def fit(self, ds, y):
        self.level = float(np.mean(y))
        return self

    def predict(self, ds):
        return np.full(len(ds), self.level)


def run_forecaster(panel: DataFrame, make: Callable[[], object], h: int = 12, freq: str = MONTHLY,
                   key: str = "series_id") -> DataFrame:
    """Fits a fresh forecaster (an object with ``fit(ds, y)`` and ``predict(ds)``) per series."""
    name = make().name

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        model = make().fit(pdf["ds"].to_numpy(), pdf["y"].to_numpy(dtype=float))
        dates = future_dates(pdf["ds"].iloc[-1], h, freq)
        return pd.DataFrame({key: pdf[key].iloc[0], "ds": dates, "model": name,
                             "yhat": model.predict(dates)})

    schema = f"{key} string, ds timestamp_ntz, model string, yhat double"
    return by_series(panel.select(key, "ds", "y"), key).groupBy(key).applyInPandas(one, schema)


# ---------------------------------------------------------------- additive model

ADDITIVE_SCHEMA = "series_id string, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double"


def fill_history(values: np.ndarray) -> np.ndarray:
    """Regressor gaps in history: last known value, then the next known one, then 0."""
    s = pd.DataFrame(values).ffill().bfill().fillna(0.0)
    return s.to_numpy(dtype=float)


def additive_history_and_future(panel: DataFrame, h: int = 12, min_rows: int = 3,
                                settings: AD.AdditiveSettings = AD.AdditiveSettings(),
                                key: str = "series_id") -> DataFrame:
    """Fitted history and an ``h``-month forecast with intervals for every series of ``min_rows`` or more."""
    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=["series_id", "ds", "yhat", "yhat_lower", "yhat_upper"])
        sid = pdf[key].iloc[0]
        fit = AD.fit_additive(pdf["ds"], pdf["y"].to_numpy(dtype=float), None, settings)
        dates = pd.DatetimeIndex(pdf["ds"]).append(future_dates(pdf["ds"].iloc[-1], h, MONTHLY))
        yhat, lo, hi = AD.predict_additive(fit, dates, None, AD.series_seed(sid))
        return pd.DataFrame({"series_id": sid, "ds": dates, "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi})

    return by_series(panel.select(key, "ds", "y"), key).groupBy(key).applyInPandas(one, ADDITIVE_SCHEMA)


def additive_components(panel: DataFrame, h: int, freq: str, min_rows: int, settings: AD.AdditiveSettings,
                        key: str = "series_id") -> DataFrame:
    """Trend, weekly and yearly part of every series over history and ``h`` periods ahead, with intervals.

    Series with fewer than ``min_rows`` rows give none. The season is additive, so the parts add up to ``yhat``.
    """
    schema = (f"{key} string, ds timestamp_ntz, trend double, weekly double, yearly double, yhat double, "
              "yhat_lower double, yhat_upper double")

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=schema_cols(schema))
        pdf = pdf.sort_values("ds")
        name = pdf[key].iloc[0]
        fit = AD.fit_additive(pdf["ds"], pdf["y"].to_numpy(dtype=float), None, settings)
        dates = pd.DatetimeIndex(pdf["ds"]).append(future_dates(pdf["ds"].iloc[-1], h, freq))
        yhat, low, high = AD.predict_additive(fit, dates, None, AD.series_seed(name))
        weekly, yearly = AD.season_parts(fit, dates)
        return pd.DataFrame({key: name, "ds": dates, "trend": yhat - weekly - yearly, "weekly": weekly,
                             "yearly": yearly, "yhat": yhat, "yhat_lower": low, "yhat_upper": high})

    return by_series(panel.select(key, "ds", "y"), key).groupBy(key).applyInPandas(one, schema)


def regressor_matrix(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return pdf[cols].to_numpy(dtype=float) if cols else np.zeros((len(pdf), 0))


def additive_with_regressors(history: DataFrame, future: DataFrame, regressors: list[str], h: int = 12,
                             settings: AD.AdditiveSettings = AD.AdditiveSettings(),
                             key: str = "series_id") -> DataFrame:
    """Future-only additive forecasts with regressors; ``future`` carries the horizon's values.

    History and horizon rows are cogrouped by series, so each task sees one
    series' past and its plan together.
    """
    schema = ADDITIVE_SCHEMA + ", status string"

    def one(hist: pd.DataFrame, fut: pd.DataFrame) -> pd.DataFrame:
        if fut.empty:
            return pd.DataFrame(columns=schema_cols(schema))
        sid = fut[key].iloc[0]
        fut = fut.sort_values("ds")
        out = pd.DataFrame({"series_id": sid, "ds": fut["ds"].to_numpy()})
        if fut[regressors].isna().any().any():
            return out.assign(yhat=np.nan, yhat_lower=np.nan, yhat_upper=np.nan, status="missing_regressor")
        hist = hist.sort_values("ds")
        if len(hist) < 3:
            return out.assign(yhat=np.nan, yhat_lower=np.nan, yhat_upper=np.nan, status="failed")
        try:
            X = fill_history(regressor_matrix(hist, regressors))
            fit = AD.fit_additive(hist["ds"], hist["y"].to_numpy(dtype=float), X, settings)
            yhat, lo, hi = AD.predict_additive(fit, fut["ds"], regressor_matrix(fut, regressors), AD.series_seed(sid))
            return out.assign(yhat=yhat, yhat_lower=lo, yhat_upper=hi, status="ok")
        except Exception:
            return out.assign(yhat=np.nan, yhat_lower=np.nan, yhat_upper=np.nan, status="failed")

    return (by_series(_fresh(history.select(key, "ds", "y", *regressors)), key).groupBy(key)
            .cogroup(by_series(_fresh(future.select(key, "ds", *regressors)), key).groupBy(key))
            .applyInPandas(one, schema))


def _fresh(df: DataFrame) -> DataFrame:
    """The same rows under new column identities, so two frames derived from one
    panel can be cogrouped without Spark mistaking it for a self-join."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def schema_cols(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


# ---------------------------------------------------------------- ARIMA

ARIMA_SCHEMA = "series_id string, ds timestamp_ntz, model string, yhat double, status string"


def auto_arima_forecasts(panel: DataFrame, m: int, h: int, freq: str = MONTHLY, min_rows: int = 1,
                         key: str = "series_id", model: str = "AutoARIMA") -> DataFrame:
    """Future-only AutoARIMA forecasts per series; rows are used in ds order, gaps closed up."""
    schema = ARIMA_SCHEMA.replace("series_id", key)

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=schema_cols(schema))
        dates = future_dates(pdf["ds"].iloc[-1], h, freq)
        out = pd.DataFrame({key: pdf[key].iloc[0], "ds": dates, "model": model})
        try:
            fit = AR.auto_arima(pdf["y"].to_numpy(dtype=float), m=m)
            yhat = AR.forecast(fit, h)
            if not np.all(np.isfinite(yhat)):
                raise ValueError("non-finite forecast")
            return out.assign(yhat=yhat, status="ok")
        except Exception:
            return out.assign(yhat=np.nan, status="failed")

    return by_series(panel.select(key, "ds", "y"), key).groupBy(key).applyInPandas(one, schema)


def arimax_forecasts(history: DataFrame, future: DataFrame, regressors: list[str], m: int, h: int,
                     key: str = "series_id") -> DataFrame:
    """Regression with automatically chosen ARIMA errors, forecast over the planned horizon."""
    schema = "series_id string, ds timestamp_ntz, yhat double, status string"

    def one(hist: pd.DataFrame, fut: pd.DataFrame) -> pd.DataFrame:
        if fut.empty:
            return pd.DataFrame(columns=schema_cols(schema))
        sid = fut[key].iloc[0]
        fut = fut.sort_values("ds")
        out = pd.DataFrame({"series_id": sid, "ds": fut["ds"].to_numpy()})
        hist = hist.dropna(subset=regressors).sort_values("ds")
        if fut[regressors].isna().any().any():
            return out.assign(yhat=np.nan, status="missing_regressor")
        try:
            X = regressor_matrix(hist, regressors)
            fit, beta = AR.fit_with_regressors(hist["y"].to_numpy(dtype=float), X, m)
            yhat = regressor_matrix(fut, regressors) @ beta + AR.forecast(fit, len(fut))
            if not np.all(np.isfinite(yhat)):
                raise ValueError("non-finite forecast")
            return out.assign(yhat=yhat, status="ok")
        except Exception:
            return out.assign(yhat=np.nan, status="failed")

    return (by_series(_fresh(history.select(key, "ds", "y", *regressors)), key).groupBy(key)
            .cogroup(by_series(_fresh(future.select(key, "ds", *regressors)), key).groupBy(key))
            .applyInPandas(one, schema))


def stat_per_series(panel: DataFrame, fn: Callable[[pd.DataFrame], list[dict]], schema: str,
                    cols: list[str], key: str = "series_id") -> DataFrame:
    """Runs a per-series statistic that returns a list of output rows (dicts)."""
    names = schema_cols(schema)

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = fn(pdf.sort_values("ds"))
        return pd.DataFrame(rows, columns=names)

    return by_series(panel.select(key, "ds", *cols), key).groupBy(key).applyInPandas(one, schema)


# ---------------------------------------------------------------- holdout forecasts of any model

def plain(make: Callable[[], object]) -> Callable:
    """A forecaster with ``fit(ds, y)`` and ``predict(ds)`` as a model for ``holdout_forecasts``."""
    def model(hist: pd.DataFrame, future: pd.DataFrame, regressors: list[str]) -> np.ndarray:
        return make().fit(hist["ds"].to_numpy(), hist["y"].to_numpy(dtype=float)).predict(future["ds"].to_numpy())
    return model


def _known(hist: pd.DataFrame, future: pd.DataFrame, regressors: list[str]):
    """Complete training rows, and the future regressors with gaps filled by the last training value."""
    hist = hist.dropna(subset=regressors)
    return hist, future[regressors].fillna(hist[regressors].iloc[-1]).to_numpy(dtype=float)


def arima_model(season: int) -> Callable:
    """Regression with automatically chosen ARIMA errors."""
    def model(hist: pd.DataFrame, future: pd.DataFrame, regressors: list[str]) -> np.ndarray:
        hist, X = _known(hist, future, regressors)
        fit, beta = AR.fit_with_regressors(hist["y"].to_numpy(dtype=float), regressor_matrix(hist, regressors), season)
        steps = future["step"].to_numpy()
        return X @ beta + AR.forecast(fit, int(steps.max()))[steps - 1]
    return model


def additive_model(settings: AD.AdditiveSettings = AD.AdditiveSettings()) -> Callable:
    """The trend-and-season model with regressors."""
    def model(hist: pd.DataFrame, future: pd.DataFrame, regressors: list[str]) -> np.ndarray:
        hist, X = _known(hist, future, regressors)
        fit = AD.fit_additive(hist["ds"], hist["y"].to_numpy(dtype=float), regressor_matrix(hist, regressors), settings)
        return AD.point_forecast(fit, future["ds"], X)
    return model


def holdout_forecasts(split: DataFrame, models: dict[str, Callable], regressors: list[str], h: int = 12,
                      freq: str = MONTHLY, key: str = "series_id") -> DataFrame:
    """Every model's forecast of the test rows of every series, beside the actual value.

    ``split`` holds ``ds``, ``y``, the regressors and ``segment`` ('train' or 'test'). A model is called as
    ``model(training rows, test rows, regressors)``; the test rows lie within ``h`` periods after the last
    training date and carry their distance as ``step``. A model that raises or returns something that is
    not finite gets null forecasts and status 'failed'.
    """
    schema = f"{key} string, model string, ds timestamp_ntz, y double, yhat double, status string"

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        hist, held = pdf[pdf["segment"] == "train"], pdf[pdf["segment"] == "test"]
        out = []
        if len(hist) and len(held):
            dates = future_dates(hist["ds"].iloc[-1], h, freq)
            held = held.assign(step=dates.get_indexer(held["ds"]) + 1)
            held = held[held["step"] > 0]
        for name, model in models.items() if len(hist) and len(held) else ():
            rows = pd.DataFrame({key: pdf[key].iloc[0], "model": name, "ds": held["ds"], "y": held["y"]})
            try:
                yhat = np.asarray(model(hist, held.drop(columns="y"), regressors), dtype=float)
                good = bool(np.all(np.isfinite(yhat)))
            except Exception:
                good = False
            out.append(rows.assign(yhat=yhat if good else np.nan, status="ok" if good else "failed"))
        return pd.concat(out) if out else pd.DataFrame(columns=schema_cols(schema))

    columns = split.select(key, "ds", "y", "segment", *[F.col(c).cast("double").alias(c) for c in regressors])
    return by_series(columns, key).groupBy(key).applyInPandas(one, schema)
