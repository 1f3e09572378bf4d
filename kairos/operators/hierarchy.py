"""Hierarchy of series: total > region > branch, rolled up and reconciled.

The hierarchy is kept sparse: a bridge ``(level, unique_id, bottom_id)``
lists the branches under each node. Roll-ups are one grouping-sets
aggregate; reconciliation is joins and aggregates over the node tables,
so nothing is ever materialised as a dense summing matrix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.operators.panel import quarter_end

LEVELS = ["total", "region", "branch"]
TOTAL_ID = "total"


def summing_bridge(nodes: DataFrame) -> DataFrame:
    """Sparse summing matrix: one row per node and each branch beneath it."""
    leaves = nodes.select("series_id", "region")
    return (leaves.select(F.lit("branch").alias("level"), F.col("series_id").alias("unique_id"),
                          F.col("series_id").alias("bottom_id"))
            .unionByName(leaves.select(F.lit("region").alias("level"),
                                       F.col("region").alias("unique_id"),
                                       F.col("series_id").alias("bottom_id")))
            .unionByName(leaves.select(F.lit("total").alias("level"),
                                       F.lit(TOTAL_ID).alias("unique_id"),
                                       F.col("series_id").alias("bottom_id"))))


def node_parents(nodes: DataFrame) -> DataFrame:
    """``(level, unique_id, parent_id)`` for every node; the total has a null parent."""
    leaves = nodes.select("series_id", "region")
    regions = leaves.select("region").distinct()
    return (leaves.select(F.lit("branch").alias("level"), F.col("series_id").alias("unique_id"),
                          F.col("region").alias("parent_id"))
            .unionByName(regions.select(F.lit("region").alias("level"),
                                        F.col("region").alias("unique_id"),
                                        F.lit(TOTAL_ID).alias("parent_id")))
            # One total node whenever the tree has any region.
            .unionByName(regions.agg(F.count(F.lit(1)).alias("_regions")).where(F.col("_regions") > 0)
                         .select(F.lit("total").alias("level"), F.lit(TOTAL_ID).alias("unique_id"),
                                 F.lit(None).cast("string").alias("parent_id"))))


def with_history(panel: DataFrame, before: str) -> DataFrame:
    """Rows of the series that start before the date; the others cannot be forecast from it."""
    start = F.min("ds").over(Window.partitionBy("series_id"))
    return (panel.withColumn("_start", start).where(F.col("_start") < F.lit(before).cast("timestamp_ntz"))
            .drop("_start"))


def quarterly_rollup(panel: DataFrame, nodes: DataFrame,
                     regressors: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Sums branch months into quarters, then into regions and the total.

    Negative observations count as zero before summing. ``regressors`` names further columns with the
    aggregate that rolls each up; their nulls count as zero too. One grouping-sets
    aggregate over ``(region, series_id)`` yields all three levels from a single shuffle;
    partial aggregation keeps a dominant region from landing in one task
    unreduced.
    """
    leaves = (panel.join(nodes.select("series_id", "region"), "series_id")
              .select("region", "series_id", quarter_end(F.col("ds")).alias("ds"),
                      F.greatest(F.col("y"), F.lit(0.0)).alias("y"),
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in regressors or ()]))
    rolled = (leaves.groupingSets([["region", "series_id", "ds"], ["region", "ds"], ["ds"]],
                                  "region", "series_id", "ds")
              .agg(F.sum("y").alias("y"), F.grouping_id().alias("_g"),
                   *[combine(c).alias(c) for c, combine in (regressors or {}).items()]))
    # grouping_id bits: region=4, series_id=2, ds=1.
    return (rolled.where(F.col("_g").isin(0, 2, 6))
            .select(F.when(F.col("_g") == 0, "branch").when(F.col("_g") == 2, "region")
                    .otherwise("total").alias("level"),
                    F.when(F.col("_g") == 0, F.col("series_id"))
                    .when(F.col("_g") == 2, F.col("region"))
                    .otherwise(F.lit(TOTAL_ID)).alias("unique_id"),
                    "ds", "y", *(regressors or ())))


def base_forecasts(rollup: DataFrame, train_end: str, models: tuple[str, ...] = ("Median",)) -> DataFrame:
    """Per node and model, one constant forecast from the training quarters.

    'Median' is the exact median of the node's training quarters, 'Naive'
    the value of its last training quarter. Nodes without a training
    quarter get no forecast.
    """
    train = rollup.where(F.col("ds") < F.lit(train_end).cast("timestamp_ntz"))
    stats = train.groupBy("level", "unique_id").agg(
        F.median("y").alias("Median"), F.max_by("y", "ds").alias("Naive"))
    parts = [stats.select("level", "unique_id", F.lit(m).alias("model"), F.col(m).alias("base"))
             for m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def horizon_quarters(year: int) -> list[str]:
    return [f"{year}-03-31", f"{year}-06-30", f"{year}-09-30", f"{year}-12-31"]


def _with_parent(base: DataFrame, parents: DataFrame) -> DataFrame:
    return base.join(parents.select("unique_id", "parent_id"), "unique_id", "left")


def bottom_up(base: DataFrame, bridge: DataFrame, keys: list[str] = ["model"]) -> DataFrame:
    """reconciled(node) = sum of the base forecasts of the branches beneath it."""
    leaves = base.where(F.col("level") == "branch").select(
        *keys, F.col("unique_id").alias("bottom_id"), F.col("base").alias("_leaf"))
    sums = (bridge.join(leaves, "bottom_id")
            .groupBy(*keys, "unique_id").agg(F.sum("_leaf").alias("reconciled")))
    return base.join(sums, [*keys, "unique_id"], "left")


def _shares(base: DataFrame, parents: DataFrame, keys: list[str]) -> DataFrame:
    """Each node's share of its parent: base over the siblings' base sum, equal split at 0."""
    with_p = _with_parent(base, parents).where(F.col("parent_id").isNotNull())
    sib = with_p.groupBy(*keys, "parent_id").agg(
        F.sum("base").alias("_sum"), F.count(F.lit(1)).alias("_k"))
    return (with_p.join(sib, [*keys, "parent_id"])
            .select(*keys, "unique_id", "parent_id", "level",
                    F.when(F.col("_sum") == 0, 1.0 / F.col("_k"))
                    .otherwise(F.col("base") / F.col("_sum")).alias("share")))


def _split_down(shares: DataFrame, parent_rec: DataFrame, level: str, keys: list[str]) -> DataFrame:
    parents = parent_rec.select(*keys, F.col("unique_id").alias("parent_id"), F.col("reconciled").alias("_parent"))
    return (shares.where(F.col("level") == level).join(parents, [*keys, "parent_id"])
            .select(*keys, "unique_id", (F.col("_parent") * F.col("share")).alias("reconciled")))


def top_down(base: DataFrame, parents: DataFrame, keys: list[str] = ["model"]) -> DataFrame:
    """Split the total's base down the tree in proportion to the children's base forecasts."""
    shares = _shares(base, parents, keys)
    top = base.where(F.col("level") == "total").select(*keys, "unique_id", F.col("base").alias("reconciled"))
    region = _split_down(shares, top, "region", keys)
    branch = _split_down(shares, region, "branch", keys)
    rec = top.unionByName(region).unionByName(branch)
    return base.join(rec, [*keys, "unique_id"], "left")


def middle_out(base: DataFrame, parents: DataFrame, keys: list[str] = ["model"]) -> DataFrame:
    """Keep region forecasts, sum them to the total and split them down to branches."""
    shares = _shares(base, parents, keys)
    region = base.where(F.col("level") == "region").select(*keys, "unique_id", F.col("base").alias("reconciled"))
    total = (region.groupBy(*keys).agg(F.sum("reconciled").alias("reconciled"))
             .join(base.where(F.col("level") == "total").select(*keys, "unique_id"), keys))
    branch = _split_down(shares, region, "branch", keys)
    rec = total.select(*keys, "unique_id", "reconciled").unionByName(region).unionByName(branch)
    return base.join(rec, [*keys, "unique_id"], "left")


def reconcile(base: DataFrame, nodes: DataFrame, method: str, keys: list[str] = ["model"]) -> DataFrame:
    """Reconciled forecasts ``(level, unique_id, keys..., base, reconciled)`` for one method.

    ``keys`` are the columns a forecast is identified by besides the node,
    such as the base model and, for forecasts that vary over the horizon,
    the date.
    """
    if method == "base":
        return base.withColumn("reconciled", F.col("base"))
    if method == "bottom_up":
        return bottom_up(base, summing_bridge(nodes), keys)
    if method == "top_down":
        return top_down(base, node_parents(nodes), keys)
    if method == "middle_out":
        return middle_out(base, node_parents(nodes), keys)
    raise ValueError(f"unknown reconciliation method {method!r}")


def reconcile_all(base: DataFrame, nodes: DataFrame, keys: list[str] = ["model"]) -> DataFrame:
    """All four methods at once for the total > region > branch tree.

    Returns ``(level, unique_id, keys..., base, method, reconciled)`` with
    the same values as ``reconcile`` gives per method. Every reconciled
    value is an expression over a node's own base and two small aggregates:
    branch sums and counts per region, and region sums and counts per
    model. The branch rows meet only those aggregates, so the largest table
    is never shuffled more than once, whatever the number of methods.
    """
    level = F.col("level")
    leaves = nodes.select(F.col("series_id").alias("unique_id"), F.col("region").alias("_region"))
    branch = (base.where(level == "branch").join(leaves, "unique_id")
              .select(*keys, "unique_id", "_region", F.col("base").alias("_b")))
    region = base.where(level == "region").select(*keys, F.col("unique_id").alias("_region"),
                                                  F.col("base").alias("_R"))
    total = base.where(level == "total").select(*keys, F.col("base").alias("_T"))
    per_region = branch.groupBy(*keys, "_region").agg(F.sum("_b").alias("_Sb"), F.count(F.lit(1)).alias("_kb"))
    per_model = region.groupBy(*keys).agg(F.sum("_R").alias("_Sr"), F.count(F.lit(1)).alias("_kr"))
    leaf_sum = branch.groupBy(*keys).agg(F.sum("_b").alias("_B"))

    def share(own: str, total_col: str, count: str) -> F.Column:
        return F.when(F.col(total_col) == 0, 1.0 / F.col(count)).otherwise(F.col(own) / F.col(total_col))

    region_share = share("_R", "_Sr", "_kr")
    branch_share = share("_b", "_Sb", "_kb")
    rows = (
        branch.join(per_region, [*keys, "_region"]).join(region, [*keys, "_region"], "left")
        .join(per_model, keys, "left").join(total, keys, "left")
        .select(F.lit("branch").alias("level"), "unique_id", *keys, F.col("_b").alias("base"),
                F.col("_b").alias("bottom_up"),
                (F.col("_T") * region_share * branch_share).alias("top_down"),
                (F.col("_R") * branch_share).alias("middle_out"))
        .unionByName(
            region.join(per_region, [*keys, "_region"], "left").join(per_model, keys, "left")
            .join(total, keys, "left")
            .select(F.lit("region").alias("level"), F.col("_region").alias("unique_id"), *keys,
                    F.col("_R").alias("base"), F.col("_Sb").alias("bottom_up"),
                    (F.col("_T") * region_share).alias("top_down"), F.col("_R").alias("middle_out")))
        .unionByName(
            total.join(per_model, keys, "left").join(leaf_sum, keys, "left")
            .select(F.lit("total").alias("level"), F.lit(TOTAL_ID).alias("unique_id"), *keys,
                    F.col("_T").alias("base"), F.col("_B").alias("bottom_up"),
                    F.col("_T").alias("top_down"), F.col("_Sr").alias("middle_out"))))
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(c).alias("reconciled"))
                                  for m, c in [("base", "base"), ("bottom_up", "bottom_up"),
                                               ("top_down", "top_down"), ("middle_out", "middle_out")]]))
    return rows.select("level", "unique_id", *keys, "base", methods.alias("_m")).select(
        "level", "unique_id", *keys, "base", "_m.method", "_m.reconciled")


def over_horizon(rec: DataFrame, quarters: list[str]) -> DataFrame:
    """Repeats a constant forecast over the given quarter ends."""
    qs = F.array(*[F.lit(q).cast("timestamp_ntz") for q in quarters])
    return rec.withColumn("ds", F.explode(qs))


def level_scores(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Mean node MSE per level and overall, relative to the level's Naive-base score.

    ``forecasts``: ``(level, unique_id, model, method, ds, yhat)``;
    ``actuals``: ``(unique_id, ds, y)``.
    """
    node_mse = (forecasts.join(actuals.select("unique_id", "ds", "y"), ["unique_id", "ds"])
                .groupBy("level", "unique_id", "model", "method")
                .agg(F.avg((F.col("y") - F.col("yhat")) ** 2).alias("mse")))
    # One aggregate gives both the per-level and the overall mean (level rolled up).
    scores = (node_mse.rollup("model", "method", "level")
              .agg(F.avg("mse").alias("score"), F.grouping_id().alias("_g"))
              .where(F.col("_g") <= 1)
              .withColumn("level", F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.col("level"))))
    # Scores are a few dozen rows, so the Naive-base reference is a window over them.
    ref = F.max(F.when((F.col("model") == "Naive") & (F.col("method") == "base"), F.col("score"))).over(
        Window.partitionBy("level"))
    return scores.select("level", "model", "method",
                         F.when(ref == 0, F.lit(None).cast("double"))
                         .otherwise(F.col("score") / ref).alias("relative_mse"))


MODEL_ORDER = {"Naive": 0, "Median": 1, "AutoARIMA": 2}
METHOD_ORDER = {"base": 0, "bottom_up": 1, "top_down": 2, "middle_out": 3}


def _order_expr(col: str, order: dict) -> F.Column:
    expr = F.lit(len(order))
    for k, v in reversed(list(order.items())):
        expr = F.when(F.col(col) == k, F.lit(v)).otherwise(expr)
    return expr


TIE_TOLERANCE = 1e-9


def best_per_level(scores: DataFrame, tolerance: float = TIE_TOLERANCE) -> DataFrame:
    """Per level the (model, method) with the smallest non-null relative_mse, first in order on ties.

    Scores within ``tolerance`` (relative) of the level's lowest count as
    tied: methods that agree in exact arithmetic (a naive total summed
    bottom-up, say) differ in the last bits depending on summation order,
    which changes with partitioning, and that noise must not pick the winner.
    """
    ok = scores.where(F.col("relative_mse").isNotNull())
    low = ok.groupBy("level").agg(F.min("relative_mse").alias("_min"))
    close = (ok.join(low, "level")
             .where(F.col("relative_mse") <= F.col("_min") + tolerance * F.abs(F.col("_min"))))
    order = F.struct(_order_expr("model", MODEL_ORDER).alias("m"), _order_expr("method", METHOD_ORDER).alias("t"),
                     F.col("relative_mse").alias("v"))
    return (close.groupBy("level")
            .agg(F.min_by(F.struct("model", "method", "relative_mse"), order).alias("_b"))
            .select("level", "_b.model", "_b.method", "_b.relative_mse"))