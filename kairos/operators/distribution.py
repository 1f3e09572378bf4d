"""One-sample tests of groups against stated normal distributions, for groups of any size."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kairos.models.stattests import kolmogorov_pvalue, normal_cdf
from kairos.operators.ranking import cumulate_in_groups


@F.pandas_udf(DoubleType())
def _normal_cdf(z: pd.Series) -> pd.Series:
    return pd.Series(normal_cdf(z.to_numpy()) if len(z) else [], dtype=float)


@F.pandas_udf(DoubleType())
def _tail(d: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([kolmogorov_pvalue(a, b) for a, b in zip(d, n)], dtype=float)


def ks_against_normal(values: DataFrame, stated: DataFrame, group: str, value: str) -> DataFrame:
    """Kolmogorov-Smirnov test of each group's values against Normal(mean, std).

    ``stated`` holds one row per group with ``mean`` and ``std``, from wherever the caller takes them. The
    result adds ``n``, ``d_stat``, the largest distance between the two distribution functions, and the
    asymptotic ``p_value``. Equal values are counted first, and the running counts of a group are spread over many tasks,
    so a group may hold a third of all rows. Groups without a positive ``std`` or without values give no row;
    null groups and null or NaN values are left out.
    """
    counts = values.where(F.col(group).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value)).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_here"))
    placed = cumulate_in_groups(counts, [group], value, "_here", "_upto", "_all")
    known = stated.where(F.col("std") > 0).select(group, "mean", "std")
    steps = placed.join(known, group).withColumn("_f", _normal_cdf((F.col(value) - F.col("mean")) / F.col("std")))
    above, below = F.col("_upto") / F.col("_all") - F.col("_f"), F.col("_f") - (F.col("_upto") - F.col("_here")) / F.col("_all")
    tests = steps.groupBy(group, "mean", "std").agg(F.max("_all").alias("n"), F.max(F.greatest(above, below)).alias("d_stat"))
    return tests.select(group, F.col("n").cast("long").alias("n"), "mean", "std", "d_stat", _tail("d_stat", "n").alias("p_value"))
