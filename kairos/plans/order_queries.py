"""Order value forecasts that add up from customers over nations and regions to the total."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.operators.panel import quarter_end
from kairos.operators.tree import keep_level, roll_up, with_shares
from kairos.session import materialise
from kairos.sources.tables import read_table

LEVELS = ["region", "nation", "customer"]
ORDERS_END = "2001-07-01"
HORIZON = ["2000-09-30", "2000-12-31", "2001-03-31", "2001-06-30"]


def customer_quarters(spark: SparkSession, data_dir: str, before: str = ORDERS_END) -> DataFrame:
    """Order value per customer and quarter, with the names of the levels above; a negative quarter counts as 0."""
    orders = read_table(spark, data_dir, "orders").where(
        (F.col("o_orderdate") < F.lit(before).cast("timestamp_ntz")) & (F.abs("o_totalprice") < float("inf")) & ~F.isnan("o_totalprice"))
    sums = orders.groupBy(F.col("o_custkey").alias("c_custkey"), quarter_end(F.col("o_orderdate")).alias("ds")).agg(
        F.greatest(F.sum("o_totalprice"), F.lit(0.0)).alias("y"))
    nations = read_table(spark, data_dir, "nation").dropDuplicates(["n_nationkey"]).withColumnsRenamed(
        {"n_regionkey": "r_regionkey", "n_name": "nation"})
    regions = read_table(spark, data_dir, "region").dropDuplicates(["r_regionkey"]).withColumnRenamed("r_name", "region")
    names = read_table(spark, data_dir, "customer").select("c_custkey", F.col("c_nationkey").alias("n_nationkey")).join(
        nations, "n_nationkey").join(regions, "r_regionkey")
    return sums.join(names, "c_custkey").select("region", "nation", F.col("c_custkey").alias("customer"), "ds", "y")


def quarterly_bases(quarters: DataFrame, levels: list[str], horizon: list[str]) -> DataFrame:
    """Every node and horizon quarter with its actual ``y`` and its ``base`` forecast.

    The deepest level repeats its mean over all training quarters since the first order anywhere, empty ones
    included; every other node repeats the same quarter of the year before. The sums behind both are taken in
    one roll-up, so that empty quarters need no rows.
    """
    ends = [F.lit(q).cast("timestamp_ntz") for q in horizon]
    first = quarters.agg(F.min("ds").alias("first")).where(F.col("first").isNotNull())
    in_quarter = lambda end: F.when(F.col("ds") == end, F.col("y")).otherwise(0.0)
    year_before = lambda end: F.last_day(F.add_months(end, -12)).cast("timestamp_ntz")
    sums = {f"y{i}": in_quarter(end) for i, end in enumerate(ends)} | {
        f"before{i}": in_quarter(year_before(end)) for i, end in enumerate(ends)} | {
        "trained": F.when(F.col("ds") < ends[0], F.col("y")).otherwise(0.0)}
    nodes = roll_up(quarters, levels, sums).crossJoin(F.broadcast(first))  # one row on the right
    count = F.greatest(F.months_between(ends[0], F.col("first")) / 3, F.lit(0)).cast("double")
    mean = F.when(count >= 0.5, F.col("trained") / F.round(count)).otherwise(0.0)
    rows = F.explode(F.array(*[F.struct(
        end.alias("ds"), F.col(f"y{i}").alias("y"),
        F.when(F.col("depth") == len(levels), mean).otherwise(F.col(f"before{i}")).alias("base")) for i, end in enumerate(ends)]))
    return nodes.select("depth", "level", "unique_id", "parent_id", rows.alias("_q")).select(
        "depth", "level", "unique_id", "parent_id", "_q.*")


def reconcile_levels(nodes: DataFrame, kept: dict[str, int], deepest: int) -> DataFrame:
    """``nodes`` once per method with ``yhat``; ``kept`` gives the depth whose base forecasts each method keeps."""
    shared = materialise(with_shares(nodes, ["ds"]), "node-shares")
    forecasts = reduce(DataFrame.unionByName, [keep_level(shared, depth, deepest, ["ds"]).withColumn("method", F.lit(method))
                                               for method, depth in kept.items()])
    return shared.select("level", "unique_id", "ds", "y", "base").join(forecasts, ["unique_id", "ds"]).select(
        "level", "unique_id", "ds", "method", "y", "base", "yhat")


def order_hierarchy_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly order value of every customer, nation, region and the total by three ways of making levels agree.

    The forecasts are written as a table in the shared folder and read back.
    """
    nodes = quarterly_bases(materialise(customer_quarters(spark, data_dir), "customer-quarters"), LEVELS, HORIZON)
    return materialise(reconcile_levels(nodes, {"bottom_up": 3, "middle_out": 2, "top_down": 0}, len(LEVELS)), "order-forecasts")


ORDER_HIERARCHY_FORECAST_SQL = """
WITH cq AS (
  SELECT r_name AS region, n_name AS nation, c_custkey::VARCHAR AS customer,
         last_day(date_trunc('quarter', o_orderdate) + INTERVAL 2 MONTH)::TIMESTAMP AS ds, greatest(sum(o_totalprice), 0) AS y
  FROM orders JOIN customer ON o_custkey = c_custkey JOIN (SELECT DISTINCT * FROM nation) ON c_nationkey = n_nationkey
  JOIN (SELECT DISTINCT * FROM region) ON n_regionkey = r_regionkey
  WHERE o_orderdate < TIMESTAMP '2001-07-01' AND isfinite(o_totalprice) GROUP BY ALL
),
cal AS (SELECT last_day(d + INTERVAL 2 MONTH)::TIMESTAMP AS ds FROM (
  SELECT unnest(generate_series((SELECT date_trunc('quarter', min(ds)) FROM cq)::TIMESTAMP, TIMESTAMP '2001-04-01', INTERVAL 3 MONTH)) AS d)),
cust AS (SELECT DISTINCT region, nation, customer FROM cq),
leaf AS (SELECT cust.*, cal.ds, coalesce(y, 0) AS y FROM cust CROSS JOIN cal LEFT JOIN cq USING (region, nation, customer, ds)),
h AS (SELECT ds FROM cal WHERE ds >= TIMESTAMP '2000-09-30'),
c AS (SELECT *, avg(y) FILTER (ds < TIMESTAMP '2000-09-30') OVER (PARTITION BY customer) AS base FROM leaf),
n AS (SELECT region, nation, ds, sum(y) AS y FROM leaf GROUP BY ALL),
r AS (SELECT region, ds, sum(y) AS y FROM leaf GROUP BY ALL),
t AS (SELECT ds, sum(y) AS y FROM leaf GROUP BY ALL),
nb AS (SELECT *, lag(y, 4) OVER (PARTITION BY region, nation ORDER BY ds) AS base FROM n),
rb AS (SELECT *, lag(y, 4) OVER (PARTITION BY region ORDER BY ds) AS base FROM r),
tb AS (SELECT *, lag(y, 4) OVER (ORDER BY ds) AS base FROM t),
wide AS (
  SELECT c.*, nb.y AS ny, nb.base AS nbase, rb.y AS ry, rb.base AS rbase, tb.y AS ty, tb.base AS tbase,
         sum(c.base) OVER (PARTITION BY c.region, c.nation, c.ds) AS sc, count(*) OVER (PARTITION BY c.region, c.nation, c.ds) AS kc
  FROM c JOIN h USING (ds) JOIN nb USING (region, nation, ds) JOIN rb USING (region, ds) JOIN tb USING (ds)
),
sn AS (SELECT region, ds, sum(base) AS sn, count(*) AS kn FROM nb GROUP BY ALL),
sr AS (SELECT ds, sum(base) AS sr, count(*) AS kr FROM rb GROUP BY ALL),
f AS (
  SELECT w.*, CASE WHEN sc = 0 THEN 1.0 / kc ELSE w.base / sc END AS pc, CASE WHEN sn = 0 THEN 1.0 / kn ELSE nbase / sn END AS pn,
         CASE WHEN sr = 0 THEN 1.0 / kr ELSE rbase / sr END AS pr
  FROM wide w JOIN sn USING (region, ds) JOIN sr USING (ds)
),
m AS (
  SELECT *, 'bottom_up' AS method, base AS yhat FROM f
  UNION ALL SELECT *, 'middle_out', nbase * pc FROM f
  UNION ALL SELECT *, 'top_down', tbase * pr * pn * pc FROM f
)
SELECT 'customer' AS level, 'total/' || region || '/' || nation || '/' || customer AS unique_id, ds, method, y, base, yhat FROM m
UNION ALL SELECT 'nation', 'total/' || region || '/' || nation, ds, method, any_value(ny), any_value(nbase), sum(yhat) FROM m GROUP BY region, nation, ds, method
UNION ALL SELECT 'region', 'total/' || region, ds, method, any_value(ry), any_value(rbase), sum(yhat) FROM m GROUP BY region, ds, method
UNION ALL SELECT 'total', 'total', ds, method, any_value(ty), any_value(tbase), sum(yhat) FROM m GROUP BY ds, method
"""
