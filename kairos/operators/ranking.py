"""Ranks over few, very large groups without putting a group in one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to
a single task. When groups are few and large (a class label, the whole
table) that is one task for a third of the data. Instead the rows are
range-partitioned on ``(group, order)``, numbered inside each partition,
written once, and shifted by the counts of the earlier partitions of the same group.
Only a table of per-partition counts (one row per partition and group)
is aggregated on the side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.session import materialise

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _in_order(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
              partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by group and order, numbered, and written once.

    Range bounds are sampled anew whenever the plan runs, so everything that depends on the numbers
    must read this one written table.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return materialise(ordered.withColumn("_mid", F.monotonically_increasing_id()), "ordered").withColumn(
        "_pid", F.shiftright("_mid", _LOCAL_BITS))


def _before(totals: DataFrame, group_cols: list[str], value: str) -> Column:
    """Sum of ``value`` over the earlier partitions of a group."""
    return F.coalesce(F.sum(value).over(Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))


def rank_in_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                   name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row within its group by ``order_cols``.

    ``order_cols`` must make the order total (end with a unique key). Null groups rank too.
    """
    tagged = _in_order(df, group_cols, order_cols, partitions)
    counts = tagged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    offsets = counts.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_pid").alias("_p"),
                            _before(counts, group_cols, "_cnt").alias("_off"), "_first")
    same = reduce(lambda x, c: x & F.col(c).eqNullSafe(F.col(f"_g_{c}")), group_cols, F.col("_pid") == F.col("_p"))
    return tagged.join(offsets, same).withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_mid", "_pid", "_off", "_first", "_p", *[f"_g_{c}" for c in group_cols])


def cumulate_in_groups(df: DataFrame, group_cols: list[str], order: str, value: str, name: str,
                       total: str) -> DataFrame:
    """Adds the running sum of ``value`` up to each row of its group and the group's whole sum.

    ``order`` must be unique within a group, and groups not null.
    """
    tagged = _in_order(df, group_cols, [order], None)
    sums = tagged.groupBy(*group_cols, "_pid").agg(F.sum(value).alias("_sum"))
    offsets = sums.select(*group_cols, "_pid", _before(sums, group_cols, "_sum").alias("_off"),
                          F.sum("_sum").over(Window.partitionBy(*group_cols)).alias(total))
    local = Window.partitionBy(*group_cols, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.withColumn("_local", F.sum(value).over(local)).join(offsets, [*group_cols, "_pid"])
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_mid", "_pid", "_off", "_local"))


def group_sizes(df: DataFrame, group_cols: list[str], name: str = "group_size") -> DataFrame:
    """Adds the row count of each row's group (aggregate and join, not a window)."""
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, group_cols)



def top_k_in_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, numbered 1..k in ``name``.

    Two rounds keep a huge group out of any single task: rows are first
    ranked within (group, input partition), which spreads a hot group over
    as many tasks as it has partitions, and only the best ``k`` of each
    survive; the second round ranks at most ``k`` rows per partition and
    group. ``order_cols`` must make the order total.
    """
    local = df.withColumn("_part", F.spark_partition_id())
    first = Window.partitionBy(*group_cols, "_part").orderBy(*order_cols)
    kept = (local.withColumn("_local", F.row_number().over(first))
            .where(F.col("_local") <= k).drop("_local", "_part"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return kept.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k)
