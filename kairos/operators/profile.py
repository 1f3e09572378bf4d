"""Column profiles: describe, value counts, modes, medians, histograms and densities.

Every profile is an aggregate with map-side partial aggregation. Where a
statistic of one pass feeds the next (a minimum before binning, a spread
before smoothing) only that one-row-per-column result is carried over.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.operators.ranking import cumulate_in_groups, rank_in_groups


def melt(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value",
         cast: str = "double") -> DataFrame:
    """Long form ``(column_name, value)`` of the listed columns, nulls dropped."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value))
                                for c in cols]))
    return df.select(pairs.alias("_p")).select(f"_p.{name}", f"_p.{value}").where(F.col(value).isNotNull())


def strict_pivot(df: DataFrame, index: list[str], column: str, value: str, values: list) -> DataFrame:
    """Long to wide with one column per listed ``values`` entry; two rows for one cell is an error.

    One grouped aggregate with a pivot: each cell carries its row count next
    to its value, and a count above one raises inside the query (on the
    executors), so the check costs no extra pass and nothing is collected.
    A cell with no row is null; the cell value may itself be null.
    """
    cells = df.groupBy(*index).pivot(column, values).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.col(value)).alias("v"))
    out = []
    for v in values:
        n, x = F.col(f"`{v}_n`"), F.col(f"`{v}_v`")
        msg = F.concat(F.lit(f"duplicate cell for {column}={v} at "),
                       F.to_json(F.struct(*[F.col(k) for k in index])))
        out.append(F.when(n > 1, F.raise_error(msg)).otherwise(x).alias(str(v)))
    return cells.select(*index, *out)


def pick_columns(df: DataFrame, keep: list[str], containing: str | None = None,
                 positions: list[int] | None = None) -> DataFrame:
    """``keep`` and those other columns whose name contains a text or that stand at given positions.

    Positions count the columns outside ``keep`` from 0, negative ones from the end. Without any
    condition all columns stay.
    """
    others = [c for c in df.columns if c not in keep]
    if containing is not None:
        others = [c for c in others if containing in c]
    if positions is not None:
        others = [others[i] for i in positions]
    return df.select(*keep, *[F.col(f"`{c}`") for c in others])


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column.

    The moments are one aggregate over all columns; the quartiles are exact
    and rank-based (``exact_quantiles``) over the long form, so no column's
    distinct values are ever gathered in one task.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")).alias(c))
    rows = df.agg(*aggs).select(F.explode(F.array(*[F.col(c) for c in cols])).alias("_r")).select("_r.*")
    quartiles = exact_quantiles(melt(df, cols), "value", ["column_name"], [0.25, 0.5, 0.75],
                                ["p25", "p50", "p75"])
    return (rows.join(quartiles, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Counts of each non-null value per column, rank 1 the most frequent, ties by value."""
    long = melt(df, cols, cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # A near-unique column has as many values as rows, so ranks are range-partitioned
    # rather than computed in one window task per column.
    ranked = rank_in_groups(counts, ["column_name"], [F.desc("count"), F.asc("value")], "_rank")
    return ranked.withColumn("rank", F.col("_rank").cast("int")).drop("_rank")


def modes(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """All tied most frequent values per group, sorted; ``mode`` is the lowest of them."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(*keys, col)
              .agg(F.count(F.lit(1)).alias("_c")))
    top = counts.groupBy(*keys).agg(F.max("_c").alias("count"))
    tied = (counts.join(top, keys).where(F.col("_c") == F.col("count"))
            .groupBy(*keys, "count").agg(F.array_sort(F.collect_list(col)).alias("modes")))
    groups = df.select(*keys).distinct()
    return (groups.join(tied, keys, "left")
            .select(*keys,
                    F.coalesce(F.col("modes"), F.array().cast("array<string>")).alias("modes"),
                    F.col("modes")[0].alias("mode"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def lowest_mode(df: DataFrame, col: str):
    """The most frequent non-null value of ``col``, the lowest on ties (a driver-side scalar)."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
           .agg(F.min_by(F.col(col), F.struct(-F.col("_c"), F.col(col))).alias("m"))).first()
    return row["m"] if row else None


def histogram(df: DataFrame, cols: list[str], bin_size: float) -> DataFrame:
    """Density histogram per column, bins of ``bin_size`` starting at the column minimum."""
    long = melt(df, cols)
    stats = long.groupBy("column_name").agg(F.min("value").alias("_m"), F.count(F.lit(1)).alias("_n"))
    binned = (long.join(stats, "column_name")
              .withColumn("bin", F.floor((F.col("value") - F.col("_m")) / bin_size).cast("int")))
    return (binned.groupBy("column_name", "bin", "_m", "_n")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("column_name", "bin", (F.col("_m") + F.col("bin") * bin_size).alias("bin_start"),
                    "count", (F.col("count") / (F.col("_n") * bin_size)).alias("density")))


_KDE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("point", T.IntegerType()),
    T.StructField("partial", T.DoubleType())])


def kde(df: DataFrame, cols: list[str], points: int = 500) -> DataFrame:
    """Gaussian kernel density of each column on an even grid, Scott-style bandwidth.

    Values are first collapsed to ``(column, value, count)``. Each task then
    evaluates its values against the fixed grid with numpy and emits one
    partial sum per grid point; a final aggregate adds the partial sums. The
    work grows with the data, the exchanged rows only with tasks x grid.
    """
    long = melt(df, cols)
    weighted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("double").alias("w"))
    stats = {r["column_name"]: r for r in long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    grid = {}
    for c, r in stats.items():
        if r["n"] and r["s"] and r["s"] > 0:
            h = r["s"] * r["n"] ** (-0.2)
            xs = r["lo"] + np.arange(points) * (r["hi"] - r["lo"]) / (points - 1)
            grid[c] = (xs, h)

    def partial_sums(batches):
        acc = {}
        for pdf in batches:
            for c, part in pdf.groupby("column_name"):
                if c not in grid:
                    continue
                xs, h = grid[c]
                z = (xs[None, :] - part["value"].to_numpy()[:, None]) / h
                s = (np.exp(-0.5 * z * z) * part["w"].to_numpy()[:, None]).sum(axis=0)
                acc[c] = acc.get(c, 0.0) + s
        for c, s in acc.items():
            yield pd.DataFrame({"column_name": c, "point": np.arange(points, dtype="int32"),
                                "partial": s})

    sums = (weighted.mapInPandas(partial_sums, _KDE_SCHEMA)
            .groupBy("column_name", "point").agg(F.sum("partial").alias("_s")))
    rows = [(c, float(g[0][0]), float(g[0][-1]), float(g[1]), int(stats[c]["n"])) for c, g in grid.items()]
    params = df.sparkSession.createDataFrame(
        rows, "column_name string, lo double, hi double, h double, n long")
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    return (sums.join(F.broadcast(params), "column_name")
            .select("column_name", "point",
                    (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
                    (F.col("_s") * norm / (F.col("n") * F.col("h"))).alias("density")))


def stack_offsets(df: DataFrame, group: str, order: str, value: str, name: str = "offset") -> DataFrame:
    """Add the base each row's bar starts at when rows of a group are stacked by ``order``.

    The base is the sum of ``value`` over the earlier rows of the group, 0
    for the first. Feed it pre-aggregated rows: the window holds one group.
    """
    earlier = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0.0)))


def exact_quantiles(df: DataFrame, value: str, keys: list[str], probs: list[float],
                    names: list[str]) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group, one column per probability.

    The built-in exact percentile keeps a histogram of every distinct value
    of a group and merges it in one task. Here equal values are counted
    first, so a value that fills half a column is one row, and running counts
    over the sorted values are spread over many tasks. Quantile p sits at
    0-based position p * (n - 1), between the values at its floor and
    ceiling (Spark's interpolation). Null values are ignored; groups are
    formed by non-null keys, and a group without values gets no row.
    """
    present = F.col("_v").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(present)
    counts = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = cumulate_in_groups(counts, keys, "_v", "_c", "_upto", "_n")

    def value_at(position):
        return F.max(F.when((position < F.col("_upto")) & (position >= F.col("_upto") - F.col("_c")), F.col("_v")))

    picked = [F.max("_n").alias("_n")]
    for i, p in enumerate(probs):
        at = (F.col("_n") - 1) * F.lit(float(p))
        picked += [value_at(F.floor(at)).alias(f"_a{i}"), value_at(F.ceil(at)).alias(f"_b{i}")]
    found = placed.groupBy(*keys).agg(*picked)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        at = (F.col("_n") - 1) * F.lit(float(p))
        low, high = F.col(f"_a{i}"), F.col(f"_b{i}")
        out.append(F.when(F.ceil(at) == F.floor(at), low)
                   .otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high).alias(name))
    return found.where("_n is not null").select(*keys, *out)
