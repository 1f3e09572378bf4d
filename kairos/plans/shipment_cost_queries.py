"""What drives shipment costs, and whether they still follow their earlier distribution."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.ml.explain import explain_predictions, forest_arrays
from kairos.operators.distribution import ks_against_normal
from kairos.operators.profile import exact_quantiles
from kairos.plans.shipment_queries import load_shipments
from kairos.session import materialise, scratch_path
from kairos.sources.tables import read_table

SHIFT_DATE = "2025-01-01"
DRIVERS = ["weight", "volume", "trucks", "month", "weekday"]
FOREST = {"numTrees": 20, "maxDepth": 5, "seed": 7}


def route_cost_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, whether the log costs from 2025 on still follow the normal distribution of the earlier ones."""
    costs = materialise(load_shipments(spark, data_dir).where(
        (F.col("cost") > 0) & (F.col("cost") < float("inf"))).select(
        F.col("route").alias("unique_id"), F.log("cost").alias("x"), (F.col("ship_date") < F.lit(SHIFT_DATE).cast("date")).alias("early")),
        "log-costs")
    earlier = costs.where("early").groupBy("unique_id").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    return ks_against_normal(costs.where("not early"), earlier, "unique_id", "x").withColumn("same", F.col("p_value") > 0.05)


def cost_drivers(shipments: DataFrame) -> DataFrame:
    """Inputs of the cost model per shipment; a missing measure takes its column's exact median."""
    measures = DRIVERS[:3]
    known = shipments.select("shipment_id", "ship_date", "cost", *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in measures])
    long = known.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("v")) for c in measures])).alias("_m")).select("_m.*")
    medians = {r["name"]: r["median"] for r in exact_quantiles(long, "v", ["name"], [0.5], ["median"]).collect()}
    return known.select("shipment_id", "cost", *[F.coalesce(F.col(c), F.lit(medians.get(c, 0.0))).alias(c) for c in measures],
                        F.month("ship_date").cast("double").alias("month"), (F.weekday("ship_date") + 1).cast("double").alias("weekday"))


def shipment_cost_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment's predicted cost, split into what each input adds to the average.

    The fitted forest is saved in the shared folder, and beside it the inputs ranked by their mean absolute share.
    """
    rows = materialise(cost_drivers(read_table(spark, data_dir, "shipments").dropDuplicates(["shipment_id"])), "cost-drivers")
    finite = F.col("cost").isNotNull() & (F.abs("cost") < float("inf")) & ~F.isnan("cost")
    model = RandomForestRegressor(featuresCol="x", labelCol="cost", **FOREST).fit(
        VectorAssembler(inputCols=DRIVERS, outputCol="x").transform(rows.where(finite)))
    root = scratch_path(spark, "cost-forest")
    model.save(f"{root}/model")
    result = materialise(explain_predictions(rows, forest_arrays(model, regression=True), DRIVERS, "shipment_id"), "cost-shares")
    means = result.agg(*[F.avg(F.abs(f"by_{d}")).alias(d) for d in DRIVERS]).head().asDict()
    ranked = sorted(means.items(), key=lambda m: (-(m[1] or 0.0), m[0]))
    spark.createDataFrame([(name, share, i + 1) for i, (name, share) in enumerate(ranked)],
                          "feature string, mean_abs double, rank int").write.parquet(f"{root}/ranking")
    return result
