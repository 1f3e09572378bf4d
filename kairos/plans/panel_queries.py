"""Panel queries: splits, calendars, summaries and the naive baseline.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL over the raw tables (registered as views under
their table names); the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kairos.operators import panel as P
from kairos.operators.profile import stack_offsets
from kairos.sources.tables import read_table

HORIZON = 12


def load_panel(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The clean panel with the ``keep`` columns (default: values and every regressor)."""
    return P.clean_panel(read_table(spark, data_dir, "series_points"), keep=keep)


def load_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel as ``(series_id, ds, y)``: reads only the columns the values need."""
    return load_panel(spark, data_dir, keep=["y"])


# Clean panel as a SQL common table expression, shared by the SQL below.
CLEAN_PANEL_CTE = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ds
                                 ORDER BY recorded_at DESC, point_id DESC) AS rn
    FROM series_points
    WHERE y IS NOT NULL AND NOT isnan(y) AND ds = date_trunc('month', ds)::TIMESTAMP
  ) WHERE rn = 1
),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS p,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM clean
)"""


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each series' last observed value over the next 12 months."""
    last = P.last_rows(load_values(spark, data_dir))
    return (P.future_months(last, HORIZON)
            .select("series_id", "ds", F.lit("Naive").alias("model"), F.col("last_y").alias("yhat")))


NAIVE_FORECAST_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, ds + to_months(h) AS ds, 'Naive' AS model, y AS yhat
FROM pos, range(1, 13) t(h) WHERE p = n - 1
"""


def naive_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE and MAPE of the naive model on each series' last 12 rows."""
    pos = P.with_positions(load_values(spark, data_dir)).where(F.col("n") > HORIZON)
    test = pos.where(F.col("pos_from_end") <= HORIZON).select("series_id", "ds", "y")
    anchor = pos.where(F.col("pos_from_end") == HORIZON + 1).select(
        "series_id", F.col("ds").alias("last_ds"), F.col("y").alias("yhat"))
    fc = P.future_months(anchor, HORIZON).select("series_id", "ds", "yhat")
    return P.forecast_metrics(test.join(fc, ["series_id", "ds"]), ["series_id"])


NAIVE_HOLDOUT_EVALUATION_SQL = f"""
WITH {CLEAN_PANEL_CTE},
anchor AS (SELECT series_id, ds, y FROM pos WHERE n > 12 AND p = n - 13),
fc AS (SELECT series_id, ds + to_months(h) AS ds, y AS yhat FROM anchor, range(1, 13) t(h)),
test AS (SELECT series_id, ds, y FROM pos WHERE n > 12 AND p >= n - 12)
SELECT series_id, count(*) AS n, avg((y - yhat) * (y - yhat)) AS mse, avg(abs(y - yhat)) AS mae,
       avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape
FROM test JOIN fc USING (series_id, ds) GROUP BY series_id
"""


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals and naive predictions per series, labelled train, test or future.

    The naive anchor (last training value) is a window aggregate over the
    same series partitioning as the row positions, and the future rows grow
    from each series' last row, so the panel is shuffled once.
    """
    pos = P.with_positions(load_values(spark, data_dir)).where(F.col("n") > HORIZON)
    train_last = F.max(F.when(F.col("pos_from_end") == HORIZON + 1, F.col("y"))).over(Window.partitionBy("series_id"))
    is_test = F.col("pos_from_end") <= HORIZON
    hist = pos.select("series_id", "ds", F.when(is_test, "test").otherwise("train").alias("segment"), "y",
                      F.when(is_test, train_last).alias("yhat"))
    last = pos.where(F.col("pos_from_end") == 1).select(
        "series_id", F.col("ds").alias("last_ds"), F.col("y").alias("last_y"))
    fut = (P.future_months(last, HORIZON)
           .select("series_id", "ds", F.lit("future").alias("segment"),
                   F.lit(None).cast("double").alias("y"), F.col("last_y").alias("yhat")))
    return hist.unionByName(fut)


FORECAST_REPORT_SQL = f"""
WITH {CLEAN_PANEL_CTE},
a AS (SELECT series_id, max(CASE WHEN p = n - 13 THEN y END) AS train_last,
             arg_max(y, ds) AS last_y, max(ds) AS last_ds
      FROM pos WHERE n > 12 GROUP BY series_id)
SELECT series_id, ds, CASE WHEN p >= n - 12 THEN 'test' ELSE 'train' END AS segment, y,
       CASE WHEN p >= n - 12 THEN train_last END AS yhat
FROM pos JOIN a USING (series_id) WHERE n > 12
UNION ALL
SELECT series_id, last_ds + to_months(h), 'future', NULL::DOUBLE, last_y FROM a, range(1, 13) t(h)
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 12 rows of each series are 'test', earlier rows 'train'."""
    return P.holdout_flags(load_values(spark, data_dir), HORIZON).select("series_id", "ds", "y", "segment")


HOLDOUT_SPLIT_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, ds, y, CASE WHEN p >= n - 12 THEN 'test' ELSE 'train' END AS segment FROM pos
"""


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding 12-month validation folds over each series' training part."""
    train = P.drop_holdout(load_values(spark, data_dir), HORIZON)
    return (P.expanding_folds(train, 12, 5)
            .select("series_id", F.col("fold").cast("int").alias("fold"), "ds", "y", "role"))


EXPANDING_FOLDS_SQL = f"""
WITH {CLEAN_PANEL_CTE},
tr AS (SELECT series_id, ds, y FROM pos WHERE p < n - 12),
tp AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS q,
              count(*) OVER (PARTITION BY series_id) AS m FROM tr)
SELECT series_id, k::INTEGER AS fold, ds, y,
       CASE WHEN q < m - (5 - k) * 12 THEN 'train' ELSE 'validation' END AS role
FROM tp, range(0, 5) f(k)
WHERE m > 60 AND q < m - (5 - k) * 12 + 12
"""


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 month starts after each series' last month."""
    last = P.last_rows(load_values(spark, data_dir))
    return P.future_months(last, HORIZON).select("series_id", F.col("step").cast("int").alias("step"), "ds")


FUTURE_CALENDAR_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, h::INTEGER AS step, ds + to_months(h) AS ds FROM pos, range(1, 13) t(h) WHERE p = n - 1
"""


def complete_future_regressors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regressors over each series' horizon from plans, gaps filled with the last panel value."""
    panel = load_panel(spark, data_dir)
    plans = read_table(spark, data_dir, "planned_inputs")
    return P.complete_future_regressors(panel, plans, HORIZON)


COMPLETE_FUTURE_REGRESSORS_SQL = f"""
WITH {CLEAN_PANEL_CTE},
last AS (SELECT * FROM pos WHERE p = n - 1),
plan AS (SELECT * EXCLUDE (rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY series_id, ds ORDER BY planned_at DESC, plan_id DESC) rn
   FROM planned_inputs) WHERE rn = 1),
h AS (SELECT l.*, l.ds + to_months(k) AS fds FROM last l, range(1, 13) t(k))
SELECT h.series_id, h.fds AS ds,
       coalesce(p.flag_var, h.flag_var) AS flag_var,
       coalesce(p.numeric_var, h.numeric_var) AS numeric_var,
       upper(trim(coalesce(p.category_var, h.category_var))) AS category_var,
       coalesce(p.is_holiday, h.is_holiday) AS is_holiday,
       coalesce(p.advertisement_spend, h.advertisement_spend) AS advertisement_spend
FROM h LEFT JOIN plan p ON p.series_id = h.series_id AND p.ds = h.fds
"""


def last_observed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last target and regressor values, missing ones included."""
    return P.last_observed(load_panel(spark, data_dir), ["y"] + P.REGRESSORS)


LAST_OBSERVED_VALUES_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, ds AS last_ds, y, flag_var, numeric_var, category_var, is_holiday, advertisement_spend
FROM pos WHERE p = n - 1
"""


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 12 observations of each series, pos 1 for the latest."""
    pos = P.with_positions(load_values(spark, data_dir))
    return (pos.where(F.col("pos_from_end") <= HORIZON)
            .select("series_id", "ds", "y", F.col("pos_from_end").cast("int").alias("pos")))


SERIES_TAIL_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, ds, y, (n - p)::INTEGER AS pos FROM pos WHERE n - p <= 12
"""


def series_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trend regressor: position in the series, continued over the horizon."""
    return P.time_index(load_values(spark, data_dir), HORIZON)


SERIES_TIME_INDEX_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, ds, p::INTEGER AS t, false AS is_future FROM pos
UNION ALL
SELECT series_id, ds + to_months(h), (n + h - 1)::INTEGER, true FROM pos, range(1, 13) t(h) WHERE p = n - 1
"""


def series_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample std, min and max of y per series, rounded half to even."""
    return (load_values(spark, data_dir).groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.bround(F.avg("y"), 2).alias("mean"),
                 F.bround(F.stddev_samp("y"), 2).alias("std"),
                 F.bround(F.min("y"), 2).alias("min"),
                 F.bround(F.max("y"), 2).alias("max")))


SERIES_SUMMARY_STATS_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT series_id, count(*) AS n, round_even(avg(y), 2) AS mean, round_even(stddev_samp(y), 2) AS std,
       round_even(min(y), 2) AS min, round_even(max(y), 2) AS max
FROM clean GROUP BY series_id
"""


def series_count_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes per hierarchy level and the panel rows that feed the hierarchy."""
    nodes = read_table(spark, data_dir, "series_nodes")
    fed = (load_values(spark, data_dir).join(nodes.select("series_id"), "series_id", "left_semi")
           .select(F.lit(1).alias("_row"), F.lit(None).cast("string").alias("region"),
                   F.lit(None).cast("string").alias("series_id")))
    both = fed.unionByName(nodes.select(F.lit(0).alias("_row"), "region", "series_id"))
    counts = both.agg(F.sum("_row").cast("long").alias("rows"),
                      F.count_distinct("region").alias("region"),
                      F.count_distinct("series_id").alias("branch"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("total").alias("level"), F.lit(1).cast("long").alias("nodes"), "rows"),
        F.struct(F.lit("region").alias("level"), F.col("region").alias("nodes"), "rows"),
        F.struct(F.lit("branch").alias("level"), F.col("branch").alias("nodes"), "rows"))).alias("_l")
    ).select("_l.*")


SERIES_COUNT_PER_LEVEL_SQL = f"""
WITH {CLEAN_PANEL_CTE},
r AS (SELECT count(*) AS rows FROM clean WHERE series_id IN (SELECT series_id FROM series_nodes))
SELECT 'total' AS level, 1::BIGINT AS nodes, rows FROM r
UNION ALL SELECT 'region', (SELECT count(DISTINCT region) FROM series_nodes), rows FROM r
UNION ALL SELECT 'branch', (SELECT count(DISTINCT series_id) FROM series_nodes), rows FROM r
"""


def stacked_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly region totals and the base each region's bar starts at in a stacked chart.

    Regions stack in name order within a month; a region's offset is the
    total of the regions before it. The sum runs per month over at most a
    handful of pre-aggregated rows, so the window never sees raw points.
    """
    nodes = read_table(spark, data_dir, "series_nodes").select("series_id", "region")
    totals = (load_values(spark, data_dir).join(nodes, "series_id")
              .groupBy("ds", "region").agg(F.sum("y").alias("y")))
    return stack_offsets(totals, "ds", "region", "y")


STACKED_OFFSETS_SQL = f"""
WITH {CLEAN_PANEL_CTE},
t AS (SELECT c.ds, n.region, sum(c.y) AS y
      FROM clean c JOIN series_nodes n USING (series_id) GROUP BY c.ds, n.region)
SELECT ds, region, y,
       coalesce(sum(y) OVER (PARTITION BY ds ORDER BY region
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS "offset"
FROM t
"""


FOLDS = 5


def naive_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive model's error on each expanding validation fold of the training part.

    The training part is each series without its last 12 rows; fold k
    validates 12 rows from position ``m - (5 - k) * 12`` (``m`` training
    rows) and its naive forecast is the value of the row just before. This
    is the score every tuning trial has to beat on the same folds. The
    forecast of a validation row is the nearest earlier fold anchor, a
    running window over the series, so the panel is shuffled once and no
    fold copies of the training rows are made.
    """
    train = P.with_positions(P.drop_holdout(load_values(spark, data_dir), HORIZON))
    m, pos = F.col("n"), F.col("pos")
    first_val = m - FOLDS * HORIZON
    is_anchor = ((pos >= first_val - 1) & (pos <= m - HORIZON - 1)
                 & (((pos - first_val + 1) % HORIZON) == 0))
    before = Window.partitionBy("series_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, -1)
    scored = (train.where(m > FOLDS * HORIZON)
              .withColumn("_anchor_y", F.last(F.when(is_anchor, F.col("y")), ignorenulls=True).over(before))
              .withColumn("_anchor_ds", F.last(F.when(is_anchor, F.col("ds")), ignorenulls=True).over(before))
              .where(pos >= first_val)
              .withColumn("fold", F.floor((pos - first_val) / HORIZON).cast("int")))
    err = F.col("y") - F.col("_anchor_y")
    return (scored.groupBy("series_id", "fold")
            .agg(F.max("_anchor_ds").alias("last_train_ds"), F.avg(err * err).alias("mse"),
                 F.avg(F.abs(err)).alias("mae")))


NAIVE_FOLD_SCORES_SQL = f"""
WITH {CLEAN_PANEL_CTE},
tr AS (SELECT series_id, ds, y, p, n - 12 AS m FROM pos WHERE p < n - 12),
v AS (SELECT series_id, y, (p - (m - 60)) // 12 AS fold FROM tr WHERE m > 60 AND p >= m - 60),
a AS (SELECT series_id, (p - (m - 61)) // 12 AS fold, ds AS last_train_ds, y AS anchor FROM tr
      WHERE m > 60 AND p BETWEEN m - 61 AND m - 13 AND (p - (m - 61)) % 12 = 0)
SELECT series_id, fold::INTEGER AS fold, last_train_ds,
       avg((v.y - a.anchor) * (v.y - a.anchor)) AS mse, avg(abs(v.y - a.anchor)) AS mae
FROM v JOIN a USING (series_id, fold)
GROUP BY series_id, fold, last_train_ds
"""
