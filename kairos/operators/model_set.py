"""Any set of forecasting functions run on every series by one SQL table function."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from kairos.operators.forecasting import MONTHLY, future_dates

Model = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
RESULT = "series_id string, model string, ds timestamp_ntz, yhat double, status string, reason string"


def naive(ds: np.ndarray, y: np.ndarray, h: int) -> np.ndarray:
    """The last value."""
    return np.full(h, y[-1])


def seasonal_naive(ds: np.ndarray, y: np.ndarray, h: int) -> np.ndarray:
    """The value of the same month in the last twelve; fails if one of these has no row."""
    months = np.asarray(ds, "datetime64[M]").astype(int)
    recent = dict(zip(months.tolist(), y.tolist()))
    wanted = [int(months[-1]) - 11 + i % 12 for i in range(h)]
    missing = sorted({str(np.datetime64(m, "M")) for m in wanted if m not in recent})
    if missing:
        raise ValueError(f"no value in {', '.join(missing)}")
    return np.array([recent[m] for m in wanted])


def geometric_mean(ds: np.ndarray, y: np.ndarray, h: int) -> np.ndarray:
    """The geometric mean of all values; fails if one is not positive."""
    if (y <= 0).any():
        raise ValueError("a value is 0 or less")
    return np.full(h, np.exp(np.log(y).mean()))


def register_models(spark: SparkSession, name: str, models: dict[str, Model], h: int = 12) -> None:
    """Make ``name`` callable from SQL: ``SELECT * FROM name(TABLE(panel) PARTITION BY series_id ORDER BY ds)``.

    The table has the columns ``series_id``, ``ds`` and ``y``. Each series is shuffled once for all models. A
    model is any function of dates, values and horizon that returns the forecasts; if it raises, or returns
    something else than ``h`` finite numbers, its rows say ``failed`` and why, and no other model is touched.
    """
    class ForecastModels:
        def __init__(self):
            self.series, self.ds, self.y = None, [], []

        def eval(self, row):
            self.series = row["series_id"]
            self.ds.append(row["ds"])
            self.y.append(row["y"])

        def terminate(self):
            if not self.ds:
                return
            ds, y = np.array(self.ds, "datetime64[us]"), np.array(self.y, float)
            dates = future_dates(ds[-1], h, MONTHLY).to_pydatetime()
            for model, forecast in models.items():
                try:
                    yhat = np.asarray(forecast(ds, y, h), float)
                    if yhat.shape != (h,) or not np.isfinite(yhat).all():
                        raise ValueError(f"not {h} finite numbers")
                    rows = [(float(v), "ok", None) for v in yhat]
                except Exception as error:
                    rows = [(None, "failed", f"{type(error).__name__}: {error}")] * h
                for at, result in zip(dates, rows):
                    yield self.series, model, at, *result

    spark.udtf.register(name, udtf(ForecastModels, returnType=RESULT))
