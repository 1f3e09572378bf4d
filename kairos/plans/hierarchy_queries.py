"""Hierarchy queries: quarterly roll-up, summing matrix, reconciliation and scoring.

Branch series come from the clean panel restricted to branches listed in
``series_nodes``. Quarters before 2025 train; the four 2025 quarter ends
are the horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kairos.operators import hierarchy as H
from kairos.operators.profile import pick_columns, strict_pivot
from kairos.operators.tree import least_squares
from kairos.plans.panel_queries import CLEAN_PANEL_CTE, load_values
from kairos.session import materialise
from kairos.sources.tables import read_table

TRAIN_END = "2025-01-01"
HORIZON_YEAR = 2025


def load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = read_table(spark, data_dir, "series_nodes")
    return H.quarterly_rollup(load_values(spark, data_dir), nodes)


def load_trained_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up of the branches that have a training quarter; branches opened later are left out."""
    nodes = read_table(spark, data_dir, "series_nodes")
    return H.quarterly_rollup(H.with_history(load_values(spark, data_dir), TRAIN_END), nodes)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch series summed into quarters, regions and a grand total."""
    return load_rollup(spark, data_dir)


# Quarterly roll-up as SQL, shared by the hierarchy statements below.
ROLLUP_CTE = f"""{CLEAN_PANEL_CTE},
leaf AS (
  SELECT n.region, c.series_id,
         last_day(date_trunc('quarter', c.ds) + INTERVAL 2 MONTH)::TIMESTAMP AS ds,
         greatest(c.y, 0.0) AS y
  FROM clean c JOIN series_nodes n USING (series_id)
),
roll AS (
  SELECT 'branch' AS level, series_id AS unique_id, ds, sum(y) AS y FROM leaf GROUP BY series_id, ds
  UNION ALL SELECT 'region', region, ds, sum(y) FROM leaf GROUP BY region, ds
  UNION ALL SELECT 'total', 'total', ds, sum(y) FROM leaf GROUP BY ds
)"""

# The same for the branches that have a training quarter.
TRAINED_ROLLUP_CTE = ROLLUP_CTE.replace("FROM clean c", """FROM (
    SELECT * FROM clean QUALIFY min(ds) OVER (PARTITION BY series_id) < TIMESTAMP '2025-01-01') c""")

HIERARCHY_ROLLUP_SQL = f"WITH {ROLLUP_CTE} SELECT level, unique_id, ds, y FROM roll"


def summing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse summing matrix: each node with every branch beneath it."""
    return H.summing_bridge(read_table(spark, data_dir, "series_nodes"))


SUMMING_MATRIX_SQL = """
SELECT 'branch' AS level, series_id AS unique_id, series_id AS bottom_id FROM series_nodes
UNION ALL SELECT 'region', region, series_id FROM series_nodes
UNION ALL SELECT 'total', 'total', series_id FROM series_nodes
"""


def _reconciled(spark: SparkSession, data_dir: str, method: str,
                models: tuple[str, ...] = ("Median",)) -> DataFrame:
    nodes = read_table(spark, data_dir, "series_nodes")
    # One row per node and model, used by every step of the reconciliation:
    # written once so the panel is scanned once.
    base = materialise(H.base_forecasts(load_rollup(spark, data_dir), TRAIN_END, models), "base-forecasts")
    return H.over_horizon(H.reconcile(base, nodes, method), H.horizon_quarters(HORIZON_YEAR))


def _reconcile_query(spark, data_dir, method):
    return _reconciled(spark, data_dir, method).select("level", "unique_id", "ds", "base", "reconciled")


def bottom_up_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median base forecasts made coherent by summing branch forecasts upwards."""
    return _reconcile_query(spark, data_dir, "bottom_up")


def top_down_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total's median forecast split down in proportion to the children's base forecasts."""
    return _reconcile_query(spark, data_dir, "top_down")


def middle_out_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region forecasts kept, summed to the total and split down to branches."""
    return _reconcile_query(spark, data_dir, "middle_out")


def least_squares_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median base forecasts made coherent by changing all nodes' forecasts as little as possible.

    A node's change counts less the more branches lie beneath it. Results may be negative.
    """
    base = materialise(H.base_forecasts(load_trained_rollup(spark, data_dir), TRAIN_END), "base-forecasts")
    parents = H.node_parents(read_table(spark, data_dir, "series_nodes")).select("level", "unique_id", "parent_id")
    depth = F.array_position(F.array(*[F.lit(level) for level in H.LEVELS]), F.col("level")).cast("int") - 1
    nodes = base.join(parents, ["level", "unique_id"]).withColumn("depth", depth)
    found = least_squares(nodes, len(H.LEVELS) - 1, []).withColumnRenamed("yhat", "reconciled")
    return H.over_horizon(base.join(found, "unique_id"), H.horizon_quarters(HORIZON_YEAR)).select(
        "level", "unique_id", "ds", "base", "reconciled")


# Median base forecasts per node with parent links, shared by the reconciliation SQL.
BASE_CTE = f"""{ROLLUP_CTE},
base AS (
  SELECT level, unique_id, median(y) AS base FROM roll WHERE ds < TIMESTAMP '2025-01-01'
  GROUP BY level, unique_id
),
par AS (
  SELECT series_id AS unique_id, region AS parent_id FROM series_nodes
  UNION ALL SELECT DISTINCT region, 'total' FROM series_nodes
),
bp AS (SELECT b.*, p.parent_id FROM base b LEFT JOIN par p USING (unique_id)),
sib AS (SELECT parent_id, sum(base) AS s, count(*) AS k FROM bp WHERE parent_id IS NOT NULL GROUP BY parent_id),
share AS (
  SELECT bp.*, CASE WHEN s = 0 THEN 1.0 / k ELSE base / s END AS share
  FROM bp JOIN sib USING (parent_id)
),
qs AS (SELECT unnest([TIMESTAMP '2025-03-31', TIMESTAMP '2025-06-30',
                      TIMESTAMP '2025-09-30', TIMESTAMP '2025-12-31']) AS ds)"""

BOTTOM_UP_RECONCILE_SQL = f"""
WITH {BASE_CTE},
bridge AS (
  SELECT series_id AS unique_id, series_id AS bottom_id FROM series_nodes
  UNION ALL SELECT region, series_id FROM series_nodes
  UNION ALL SELECT 'total', series_id FROM series_nodes
),
rec AS (
  SELECT br.unique_id, sum(b.base) AS reconciled
  FROM bridge br JOIN base b ON b.unique_id = br.bottom_id AND b.level = 'branch'
  GROUP BY br.unique_id
)
SELECT b.level, b.unique_id, qs.ds, b.base, r.reconciled
FROM base b LEFT JOIN rec r USING (unique_id), qs
"""

TOP_DOWN_RECONCILE_SQL = f"""
WITH {BASE_CTE},
top AS (SELECT base AS t FROM base WHERE level = 'total'),
reg AS (SELECT unique_id, t * share AS reconciled FROM share, top WHERE level = 'region'),
br AS (SELECT s.unique_id, r.reconciled * s.share AS reconciled
       FROM share s JOIN reg r ON r.unique_id = s.parent_id WHERE s.level = 'branch'),
rec AS (SELECT unique_id, base AS reconciled FROM base WHERE level = 'total'
        UNION ALL SELECT * FROM reg UNION ALL SELECT * FROM br)
SELECT b.level, b.unique_id, qs.ds, b.base, r.reconciled
FROM base b LEFT JOIN rec r USING (unique_id), qs
"""

MIDDLE_OUT_RECONCILE_SQL = f"""
WITH {BASE_CTE},
reg AS (SELECT unique_id, base AS reconciled FROM base WHERE level = 'region'),
tot AS (SELECT 'total' AS unique_id, sum(reconciled) AS reconciled FROM reg),
br AS (SELECT s.unique_id, r.reconciled * s.share AS reconciled
       FROM share s JOIN reg r ON r.unique_id = s.parent_id WHERE s.level = 'branch'),
rec AS (SELECT * FROM tot UNION ALL SELECT * FROM reg UNION ALL SELECT * FROM br)
SELECT b.level, b.unique_id, qs.ds, b.base, r.reconciled
FROM base b LEFT JOIN rec r USING (unique_id), qs
"""


def evaluation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative MSE per level, base model and reconciliation method."""
    nodes = read_table(spark, data_dir, "series_nodes")
    # The roll-up and the base forecasts feed every method and the actuals;
    # writing them once keeps the panel to a single scan.
    rollup = materialise(load_trained_rollup(spark, data_dir), "quarterly-rollup")
    base = materialise(H.base_forecasts(rollup, TRAIN_END, ("Naive", "Median")), "base-forecasts")
    quarters = H.horizon_quarters(HORIZON_YEAR)
    forecasts = (H.over_horizon(H.reconcile_all(base, nodes), quarters)
                 .select("level", "unique_id", "model", "method", "ds", F.col("reconciled").alias("yhat")))
    actuals = rollup.where(F.col("ds") >= F.lit(TRAIN_END).cast("timestamp_ntz"))
    return H.level_scores(forecasts, actuals)


def hierarchy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and reconciled forecasts scored per level relative to the naive base."""
    return evaluation_scores(spark, data_dir)


def best_method_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level, the base model and method with the lowest relative MSE."""
    return H.best_per_level(evaluation_scores(spark, data_dir))


def region_forecast_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of the total in the base forecasts and in the held-out actuals.

    Top-down reconciliation splits the total by these forecast proportions;
    set beside each region's realised share of the horizon quarters they
    show how far the split itself is off, per base model. Shares are
    computed over the few region rows, so the windows below are tiny.
    """
    rollup = materialise(load_rollup(spark, data_dir), "quarterly-rollup")
    region = F.col("level") == "region"
    base = H.base_forecasts(rollup.where(region), TRAIN_END, ("Naive", "Median"))
    forecast = base.select("model", F.col("unique_id").alias("region"), F.col("base").alias("_b"))
    horizon = [F.lit(q).cast("timestamp_ntz") for q in H.horizon_quarters(HORIZON_YEAR)]
    actual = (rollup.where(region & F.col("ds").isin(*horizon))
              .groupBy(F.col("unique_id").alias("region")).agg(F.sum("y").alias("_a")))

    def share(col: str, window: Window) -> F.Column:
        total = F.sum(col).over(window)
        return F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col(col) / total)

    fs = forecast.select("model", "region", share("_b", Window.partitionBy("model")).alias("forecast_share"))
    acts = actual.select("region", share("_a", Window.partitionBy()).alias("actual_share"))
    return (fs.join(acts, "region", "left")
            .select("model", "region", "forecast_share", "actual_share",
                    F.abs(F.col("forecast_share") - F.col("actual_share")).alias("share_error")))


REGION_FORECAST_SHARES_SQL = f"""
WITH {ROLLUP_CTE},
tr AS (SELECT unique_id AS region, ds, y FROM roll WHERE level = 'region' AND ds < TIMESTAMP '2025-01-01'),
base AS (SELECT 'Median' AS model, region, median(y) AS b FROM tr GROUP BY region
         UNION ALL SELECT 'Naive', region, arg_max(y, ds) FROM tr GROUP BY region),
fs AS (SELECT model, region,
              CASE WHEN sum(b) OVER (PARTITION BY model) = 0 THEN NULL
                   ELSE b / sum(b) OVER (PARTITION BY model) END AS forecast_share FROM base),
act AS (SELECT unique_id AS region, sum(y) AS a FROM roll
        WHERE level = 'region' AND ds IN (TIMESTAMP '2025-03-31', TIMESTAMP '2025-06-30',
                                          TIMESTAMP '2025-09-30', TIMESTAMP '2025-12-31')
        GROUP BY unique_id),
acs AS (SELECT region, CASE WHEN sum(a) OVER () = 0 THEN NULL ELSE a / sum(a) OVER () END AS actual_share
        FROM act)
SELECT model, region, forecast_share, actual_share, abs(forecast_share - actual_share) AS share_error
FROM fs LEFT JOIN acs USING (region)
"""


# Scores per level, base model and method, shared by the two statements below.
EVALUATION_CTE = f"""{TRAINED_ROLLUP_CTE},
tr AS (SELECT level, unique_id, ds, y FROM roll WHERE ds < TIMESTAMP '2025-01-01'),
base AS (SELECT level, unique_id, 'Median' AS model, median(y) AS b FROM tr GROUP BY level, unique_id
         UNION ALL SELECT level, unique_id, 'Naive', arg_max(y, ds) FROM tr GROUP BY level, unique_id),
par AS (SELECT series_id AS unique_id, region AS parent_id FROM series_nodes
        UNION ALL SELECT DISTINCT region, 'total' FROM series_nodes),
bp AS (SELECT b.*, p.parent_id FROM base b LEFT JOIN par p USING (unique_id)),
sib AS (SELECT model, parent_id, sum(b) AS s, count(*) AS k FROM bp WHERE parent_id IS NOT NULL
        GROUP BY model, parent_id),
share AS (SELECT bp.*, CASE WHEN s = 0 THEN 1.0 / k ELSE b / s END AS share
          FROM bp JOIN sib USING (model, parent_id)),
bridge AS (SELECT series_id AS unique_id, series_id AS bottom_id FROM series_nodes
           UNION ALL SELECT region, series_id FROM series_nodes
           UNION ALL SELECT 'total', series_id FROM series_nodes),
bu AS (SELECT b.model, br.unique_id, sum(b.b) AS r
       FROM bridge br JOIN base b ON b.unique_id = br.bottom_id AND b.level = 'branch'
       GROUP BY b.model, br.unique_id),
top AS (SELECT model, b AS t FROM base WHERE level = 'total'),
td_reg AS (SELECT s.model, s.unique_id, t.t * s.share AS r FROM share s JOIN top t USING (model)
           WHERE s.level = 'region'),
td_br AS (SELECT s.model, s.unique_id, g.r * s.share AS r
          FROM share s JOIN td_reg g ON g.model = s.model AND g.unique_id = s.parent_id
          WHERE s.level = 'branch'),
td AS (SELECT model, 'total' AS unique_id, t AS r FROM top
       UNION ALL SELECT * FROM td_reg UNION ALL SELECT * FROM td_br),
mo_reg AS (SELECT model, unique_id, b AS r FROM base WHERE level = 'region'),
mo_br AS (SELECT s.model, s.unique_id, g.r * s.share AS r
          FROM share s JOIN mo_reg g ON g.model = s.model AND g.unique_id = s.parent_id
          WHERE s.level = 'branch'),
mo AS (SELECT model, 'total' AS unique_id, sum(r) AS r FROM mo_reg GROUP BY model
       UNION ALL SELECT * FROM mo_reg UNION ALL SELECT * FROM mo_br),
fc AS (SELECT level, unique_id, model, 'base' AS method, b AS yhat FROM base
       UNION ALL SELECT b.level, b.unique_id, b.model, 'bottom_up', x.r FROM base b LEFT JOIN bu x USING (model, unique_id)
       UNION ALL SELECT b.level, b.unique_id, b.model, 'top_down', x.r FROM base b LEFT JOIN td x USING (model, unique_id)
       UNION ALL SELECT b.level, b.unique_id, b.model, 'middle_out', x.r FROM base b LEFT JOIN mo x USING (model, unique_id)),
qs AS (SELECT unnest([TIMESTAMP '2025-03-31', TIMESTAMP '2025-06-30',
                      TIMESTAMP '2025-09-30', TIMESTAMP '2025-12-31']) AS ds),
node AS (SELECT f.level, f.unique_id, f.model, f.method, avg((a.y - f.yhat) * (a.y - f.yhat)) AS mse
         FROM fc f CROSS JOIN qs JOIN roll a ON a.unique_id = f.unique_id AND a.ds = qs.ds
         GROUP BY f.level, f.unique_id, f.model, f.method),
lvl AS (SELECT level, model, method, avg(mse) AS score FROM node GROUP BY level, model, method
        UNION ALL SELECT 'overall', model, method, avg(mse) FROM node GROUP BY model, method),
ref AS (SELECT level, score AS r FROM lvl WHERE model = 'Naive' AND method = 'base'),
scores AS (SELECT l.level, l.model, l.method, CASE WHEN f.r = 0 THEN NULL ELSE l.score / f.r END AS relative_mse
           FROM lvl l LEFT JOIN ref f USING (level))"""

HIERARCHY_EVALUATION_SQL = f"WITH {EVALUATION_CTE} SELECT level, model, method, relative_mse FROM scores"

BEST_METHOD_PER_LEVEL_SQL = f"""
WITH {EVALUATION_CTE},
low AS (SELECT level, min(relative_mse) AS m FROM scores WHERE relative_mse IS NOT NULL GROUP BY level),
close AS (SELECT s.*, row_number() OVER (
            PARTITION BY s.level
            ORDER BY CASE s.model WHEN 'Naive' THEN 0 WHEN 'Median' THEN 1 ELSE 2 END,
                     CASE s.method WHEN 'base' THEN 0 WHEN 'bottom_up' THEN 1 WHEN 'top_down' THEN 2
                                   WHEN 'middle_out' THEN 3 ELSE 4 END,
                     s.relative_mse) AS k
          FROM scores s JOIN low USING (level)
          WHERE s.relative_mse <= low.m + 1e-9 * abs(low.m))
SELECT level, model, method, relative_mse FROM close WHERE k = 1
"""


FORECAST_MODELS = ("Naive", "Median")
FORECAST_COLUMNS = [f"{model.lower()}{suffix}" for model in FORECAST_MODELS
                    for suffix in ("", "_bottom_up", "_top_down", "_middle_out")]


def hierarchy_forecast_table(spark: SparkSession, data_dir: str, containing: str | None = None,
                             positions: list[int] | None = None) -> DataFrame:
    """Actual quarters of every node beside each base model and its reconciled forms, one column each.

    ``containing`` and ``positions`` pick forecast columns by a part of their name or by their place.
    """
    nodes = read_table(spark, data_dir, "series_nodes")
    rollup = materialise(load_trained_rollup(spark, data_dir), "quarterly-rollup")
    base = materialise(H.base_forecasts(rollup, TRAIN_END, FORECAST_MODELS), "base-forecasts")
    form = F.when(F.col("method") == "base", "").otherwise(F.concat(F.lit("_"), F.col("method")))
    named = H.reconcile_all(base, nodes).withColumn("form", F.concat(F.lower("model"), form))
    wide = strict_pivot(named, ["level", "unique_id"], "form", "reconciled", FORECAST_COLUMNS)
    actual = rollup.select("unique_id", "level", "ds", "y")
    table = H.over_horizon(wide, H.horizon_quarters(HORIZON_YEAR)).join(actual, ["level", "unique_id", "ds"], "left")
    return pick_columns(table.select("level", "unique_id", "ds", "y", *FORECAST_COLUMNS),
                        ["level", "unique_id", "ds", "y"], containing, positions)


HIERARCHY_FORECAST_TABLE_SQL = f"""
WITH {EVALUATION_CTE}
SELECT f.level, f.unique_id, qs.ds, any_value(a.y) AS y,
       max(yhat) FILTER (WHERE model = 'Naive' AND method = 'base') AS naive,
       max(yhat) FILTER (WHERE model = 'Naive' AND method = 'bottom_up') AS naive_bottom_up,
       max(yhat) FILTER (WHERE model = 'Naive' AND method = 'top_down') AS naive_top_down,
       max(yhat) FILTER (WHERE model = 'Naive' AND method = 'middle_out') AS naive_middle_out,
       max(yhat) FILTER (WHERE model = 'Median' AND method = 'base') AS median,
       max(yhat) FILTER (WHERE model = 'Median' AND method = 'bottom_up') AS median_bottom_up,
       max(yhat) FILTER (WHERE model = 'Median' AND method = 'top_down') AS median_top_down,
       max(yhat) FILTER (WHERE model = 'Median' AND method = 'middle_out') AS median_middle_out
FROM fc f CROSS JOIN qs LEFT JOIN roll a ON a.level = f.level AND a.unique_id = f.unique_id AND a.ds = qs.ds
GROUP BY f.level, f.unique_id, qs.ds
"""
