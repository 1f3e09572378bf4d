"""Freight shipments: normalised routes, daily cost panels, yearly pivots, quantiles, clusters.

Repeated deliveries of a shipment are dropped first (one aggregate on
``shipment_id`` with partial aggregation, so copies are combined before
they are shuffled). Route strings are NFKC-normalised and trimmed once,
right after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.functions import text as TX
from kairos.session import scratch_path
from kairos.sources.tables import read_table

YEARS = [2023, 2024, 2025]
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000  # relative rank error 1/10000, well inside 0.01
CLUSTERS = 4
CLUSTER_SEED = 7


def distinct_shipments(shipments: DataFrame) -> DataFrame:
    """One row per shipment_id (rows sharing it are copies) with the route normalised.

    Only the distinct spellings pass through Python; the rows get theirs by a join.
    """
    spellings = shipments.select(F.col("route").alias("_raw")).where(F.col("route").isNotNull()).distinct()
    clean = spellings.withColumn("_clean", TX.normalise_route(F.col("_raw")))
    rows = shipments.dropDuplicates(["shipment_id"])
    return (rows.join(clean, F.col("route") == F.col("_raw"), "left")
            .select(*[F.col("_clean").alias(c) if c == "route" else F.col(c) for c in shipments.columns]))


def load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_shipments(read_table(spark, data_dir, "shipments"))


# Normalised route in SQL for the dirt the tables carry: half-width dot and full-width blank.
_ROUTE_SQL = "trim(replace(replace(route, '･', '・'), '　', ' '))"
_DEDUP_SQL = f"""s AS (SELECT * EXCLUDE (route), {_ROUTE_SQL} AS route
       FROM (SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id))"""


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised routes with origin, destination and shipment count."""
    return (load_shipments(spark, data_dir).groupBy("route")
            .agg(F.count(F.lit(1)).alias("shipments"))
            .select("route", TX.route_origin(F.col("route")).alias("origin"),
                    TX.route_destination(F.col("route")).alias("destination"), "shipments"))


DISTINCT_ROUTES_SQL = f"""
WITH {_DEDUP_SQL}
SELECT route, split_part(route, '・', 1) AS origin,
       CASE WHEN strpos(route, '・') > 0 THEN substr(route, strpos(route, '・') + 1) END AS destination,
       count(*) AS shipments
FROM s GROUP BY route
"""


def route_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per route with one column per year."""
    df = load_shipments(spark, data_dir).withColumn("year", F.year("ship_date"))
    wide = df.groupBy("route").pivot("year", YEARS).agg(F.sum("cost"))
    return wide.select("route", *[F.col(str(y)).alias(f"cost_{y}") for y in YEARS])


ROUTE_YEAR_PIVOT_SQL = f"""
WITH {_DEDUP_SQL}
SELECT route, sum(cost) FILTER (WHERE year(ship_date) = 2023) AS cost_2023,
       sum(cost) FILTER (WHERE year(ship_date) = 2024) AS cost_2024,
       sum(cost) FILTER (WHERE year(ship_date) = 2025) AS cost_2025
FROM s GROUP BY route
"""


def daily_route_panel(shipments: DataFrame) -> DataFrame:
    """Complete daily series per route: y = cost (0 on empty days), shipments per day.

    Each route's calendar runs from its first to its last ship date; days
    are generated per route and left-joined to the daily totals, so a
    route's series is bounded by its date span, whatever its volume.
    """
    daily = shipments.groupBy("route", "ship_date").agg(
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("y"), F.count(F.lit(1)).alias("shipments"))
    span = shipments.groupBy("route").agg(F.min("ship_date").alias("_a"), F.max("ship_date").alias("_b"))
    days = span.select("route", F.explode(F.sequence("_a", "_b")).alias("ship_date"))
    # shipments without a route are a series of their own
    totals = daily.withColumnsRenamed({"route": "_route", "ship_date": "_day"})
    return (days.join(totals, F.col("route").eqNullSafe(F.col("_route")) & (F.col("ship_date") == F.col("_day")), "left")
            .select(F.col("route").alias("unique_id"), F.col("ship_date").cast("timestamp_ntz").alias("ds"),
                    F.coalesce("y", F.lit(0.0)).alias("y"),
                    F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments")))


def route_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shipments turned into one complete daily cost series per route."""
    return daily_route_panel(load_shipments(spark, data_dir))


ROUTE_DAILY_PANEL_SQL = f"""
WITH {_DEDUP_SQL},
d AS (SELECT route, ship_date, coalesce(sum(cost), 0.0) AS y, count(*) AS n FROM s GROUP BY ALL),
sp AS (SELECT route, min(ship_date) AS a, max(ship_date) AS b FROM s GROUP BY route),
cal AS (SELECT route, unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 DAY)) AS ds FROM sp)
SELECT cal.route AS unique_id, cal.ds, coalesce(d.y, 0.0) AS y, coalesce(d.n, 0)::BIGINT AS shipments
FROM cal LEFT JOIN d ON d.route IS NOT DISTINCT FROM cal.route AND d.ship_date = cal.ds::DATE
"""


def approx_route_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of shipment cost per route (rank error 1/10000).

    ``percentile_approx`` keeps a bounded sketch per route and merges
    sketches map-side, so a route with a third of all rows costs no more
    memory than any other.
    """
    df = load_shipments(spark, data_dir).where(F.col("cost").isNotNull())
    q = F.percentile_approx("cost", QUANTILES, QUANTILE_ACCURACY)
    return (df.groupBy("route").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("route", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                    for i, p in enumerate(QUANTILES)]))


def cluster_shipments(shipments: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """k-means on unscaled (weight, volume, trucks, cost); clusters numbered by centroid cost.

    Only the k centroids reach the driver (to renumber them); assignment
    is MLlib's distributed nearest-centroid transform.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    measures = ["weight", "volume", "trucks", "cost"]
    rows = shipments.dropna(subset=measures)
    vec = VectorAssembler(inputCols=measures, outputCol="_x").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="_c", maxIter=50).fit(vec)
    centers = model.clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: (centers[i][3], i))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return (model.transform(vec)
            .select("shipment_id", "ship_date", "route",
                    F.concat(F.lit("cluster_"), F.element_at(relabel, F.col("_c")).cast("string")).alias("cluster"),
                    F.col("weight").alias("WGT"), F.col("volume").alias("VOL"),
                    F.col("trucks").alias("Truck"), F.col("cost").alias("Cost")))


def shipment_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four shipment clusters, labelled, exported as CSV sorted by cluster."""
    raw = read_table(spark, data_dir, "shipments").dropDuplicates(["shipment_id"])
    labelled = cluster_shipments(raw)
    path = scratch_path(spark, "shipment-clusters")
    (labelled.orderBy("cluster", "shipment_id").write.mode("errorifexists")
     .option("header", "true").option("escape", '"').csv(path))
    return labelled
