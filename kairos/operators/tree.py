"""Hierarchies of any depth: roll-up along a list of level columns, and reconciled forecasts.

A hierarchy is a table of nodes ``(depth, unique_id, parent_id, keys..., base)``; the root has depth 0 and no
parent, and ``keys`` tell the forecasts of one node apart (a date, a model). The number of levels is a property
of the data's shape, not of its size, so the operators here walk the tree level by level with one join or
aggregate each. A parent with a third of all nodes beneath it is summed by partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.session import materialise

ROOT = "total"


def roll_up(rows: DataFrame, levels: list[str], sums: dict[str, Column], root: str = ROOT) -> DataFrame:
    """One row per node of the hierarchy that ``levels`` name from the top down, with the summed columns.

    ``unique_id`` is the path from the root, joined by slashes; ``level`` is the level's column name. A null
    level value counts as an empty name. All levels come from one aggregate over grouping sets.
    """
    named = rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels],
                        *[value.alias(name) for name, value in sums.items()])
    # summed per leaf first, so that the sets below multiply leaves, not rows
    leaves = named.groupBy(*levels).agg(*[F.sum(c).alias(c) for c in sums])
    rolled = leaves.groupingSets([[F.col(c) for c in levels[:k]] for k in range(len(levels) + 1)], *levels).agg(
        *[F.sum(c).alias(c) for c in sums], F.grouping_id().alias("_set"))
    depth = F.lit(len(levels)) - F.bit_count("_set")
    path = F.array(F.lit(root), *levels)
    return (rolled.withColumn("depth", depth.cast("int")).select(
        "depth", F.element_at(F.array(F.lit(root), *[F.lit(c) for c in levels]), F.col("depth") + 1).alias("level"),
        F.array_join(F.slice(path, F.lit(1), F.col("depth") + 1), "/").alias("unique_id"),
        F.when(F.col("depth") > 0, F.array_join(F.slice(path, F.lit(1), F.col("depth")), "/")).alias("parent_id"), *sums))


def with_shares(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``share``: a node's base over the sum of its siblings' (itself included), or equal parts where that is 0."""
    siblings = nodes.where("depth > 0").groupBy("parent_id", *keys).agg(F.sum("base").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    share = F.when(F.col("_sum") == 0, 1 / F.col("_n")).otherwise(F.col("base") / F.col("_sum"))
    return nodes.join(siblings, ["parent_id", *keys], "left").withColumn("share", share).drop("_sum", "_n")


def keep_level(nodes: DataFrame, depth: int, deepest: int, keys: list[str]) -> DataFrame:
    """``(unique_id, keys..., yhat)``: the base forecasts of one level, summed upwards and split downwards.

    ``nodes`` carries the shares of ``with_shares``. Every parent's forecast equals the sum of its children's.
    """
    parents = nodes.select("unique_id", "parent_id", "depth", *keys)
    kept = nodes.where(F.col("depth") == depth).select("unique_id", "parent_id", *keys, F.col("base").alias("yhat"))
    found, rows = [kept], kept
    for d in range(depth - 1, -1, -1):
        sums = rows.groupBy(F.col("parent_id").alias("unique_id"), *keys).agg(F.sum("yhat").alias("yhat"))
        rows = parents.where(F.col("depth") == d).join(sums, ["unique_id", *keys]).select("unique_id", "parent_id", *keys, "yhat")
        found.append(rows)
    rows = kept
    for d in range(depth + 1, deepest + 1):
        above = rows.select(F.col("unique_id").alias("parent_id"), *keys, F.col("yhat").alias("_above"))
        rows = nodes.where(F.col("depth") == d).join(above, ["parent_id", *keys]).select(
            "unique_id", "parent_id", *keys, (F.col("_above") * F.col("share")).alias("yhat"))
        found.append(rows)
    out = found[0]
    for rows in found[1:]:
        out = out.unionByName(rows)
    return out.drop("parent_id")


def least_squares(nodes: DataFrame, deepest: int, keys: list[str]) -> DataFrame:
    """``(unique_id, keys..., yhat)``: coherent forecasts nearest to the base forecasts.

    They minimise the sum over all nodes of (yhat - base)^2 / w, where w is the number of leaves beneath a
    node. On the way up each node learns the value that suits its subtree best and how firmly (its variance);
    on the way down the difference between a parent and its children's wishes is shared out by variance. That
    equals the matrix solution without a matrix. All leaves must lie on the deepest level.
    """
    up = materialise(nodes.where(F.col("depth") == deepest).select(
        "unique_id", "parent_id", *keys, F.col("base").alias("wish"), F.lit(1.0).alias("variance"), F.lit(1.0).alias("w"),
        F.lit(0.0).alias("below"), F.lit(0.0).alias("spread")), "subtree-wishes")
    levels = [up]
    for d in range(deepest - 1, -1, -1):
        children = up.groupBy(F.col("parent_id").alias("unique_id"), *keys).agg(
            F.sum("wish").alias("below"), F.sum("variance").alias("spread"), F.sum("w").alias("w"))
        both = 1 / F.col("spread") + 1 / F.col("w")
        up = materialise(nodes.where(F.col("depth") == d).join(children, ["unique_id", *keys]).select(
            "unique_id", "parent_id", *keys, ((F.col("below") / F.col("spread") + F.col("base") / F.col("w")) / both).alias("wish"),
            (1 / both).alias("variance"), "w", "below", "spread"), "subtree-wishes")
        levels.append(up)
    rows = levels.pop().withColumn("yhat", F.col("wish"))
    out = rows.select("unique_id", *keys, "yhat")
    for level in reversed(levels):
        above = rows.select(F.col("unique_id").alias("parent_id"), *keys,
                            ((F.col("yhat") - F.col("below")) / F.col("spread")).alias("_step"))
        rows = level.join(above, ["parent_id", *keys]).withColumn("yhat", F.col("wish") + F.col("variance") * F.col("_step"))
        out = out.unionByName(rows.select("unique_id", *keys, "yhat"))
    return out
