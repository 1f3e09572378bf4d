"""Ranking in large groups: positions and top-k against brute-force sorts."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kairos.operators.ranking import cumulate_in_groups, rank_in_groups, top_k_in_groups


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    # One hot group with most rows, a few small ones, repeated scores and a one-row group.
    rows = [("hot", rnd.randint(0, 50), i) for i in range(3000)]
    rows += [(f"g{j}", rnd.randint(0, 5), 10_000 + 100 * j + i) for j in range(5) for i in range(1 + 7 * j)]
    rows.append(("single", 3, 99_999))
    return rows


def _brute(rows, k=None):
    out = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        out[g] = [r[2] for r in (ordered if k is None else ordered[:k])]
    return out


def test_top_k_matches_sort_over_many_partitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, score int, id long").repartition(7, "id")
    got = top_k_in_groups(df, ["grp"], [F.desc("score"), F.asc("id")], 20).collect()
    by_group = {}
    for r in sorted(got, key=lambda r: (r["grp"], r["rank"])):
        by_group.setdefault(r["grp"], []).append(r["id"])
    assert by_group == _brute(rows, 20)
    assert all(1 <= r["rank"] <= 20 for r in got)


def test_rank_in_groups_matches_sort(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "grp string, score int, id long")
    got = rank_in_groups(df, ["grp"], [F.desc("score"), F.asc("id")], "pos", partitions=6).collect()
    by_group = {}
    for r in sorted(got, key=lambda r: (r["grp"], r["pos"])):
        by_group.setdefault(r["grp"], []).append(r["id"])
    assert by_group == _brute(rows)
    for ids in by_group.values():
        assert len(ids) == len(set(ids))


def test_exact_quantiles_match_the_builtin_percentile(spark):
    from kairos.operators.profile import exact_quantiles
    rnd = random.Random(3)
    # A hot group with many repeated values, small groups with missing values, and a one-row group.
    rows = [("hot", float(rnd.randint(0, 40))) for _ in range(2000)]
    rows += [(f"g{j}", rnd.choice([None, rnd.random()])) for j in range(6) for _ in range(1 + 3 * j)]
    rows.append(("one", 5.0))
    df = spark.createDataFrame(rows, "grp string, v double").repartition(5)
    probs, names = [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    got = {r["grp"]: tuple(r[n] for n in names) for r in exact_quantiles(df, "v", ["grp"], probs, names).collect()}
    q = F.percentile("v", F.array(*[F.lit(p) for p in probs]))
    want = {r["grp"]: tuple(r["q"]) for r in df.groupBy("grp").agg(q.alias("q")).collect() if r["q"] is not None}
    assert got.keys() == want.keys()
    for g, vals in want.items():
        assert all(abs(a - b) <= 1e-12 for a, b in zip(got[g], vals)), g
    overall = exact_quantiles(df, "v", [], [0.5], ["m"]).first()["m"]
    assert abs(overall - df.agg(F.median("v")).first()[0]) <= 1e-12


def test_ranks_with_columns_outside_the_order(spark):
    df = (spark.range(0, 120_000, 1, 6)
          .withColumn("grp", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None)
                      .otherwise(F.concat(F.lit("g"), F.col("id") % 40)))
          .withColumn("score", F.xxhash64("id") % 1000).withColumn("body", F.sha2(F.col("id").cast("string"), 256)))
    got = rank_in_groups(df, ["grp"], ["score", "id"], "pos", partitions=9)
    want = Window.partitionBy("grp").orderBy("score", "id")
    assert got.count() == 120_000
    assert got.withColumn("w", F.row_number().over(want)).where("pos != w").count() == 0


def test_running_sums_with_a_value_that_fills_half_a_group(spark):
    rows = [("a", float(i), 1 + 5000 * (i == 3)) for i in range(50)] + [("b", 1.0, 2)]
    out = cumulate_in_groups(spark.createDataFrame(rows, "k string, v double, c long"), ["k"], "v", "c", "upto", "n")
    total = 0
    for r in sorted(out.where("k = 'a'").collect(), key=lambda r: r.v):
        total += r.c
        assert (r.upto, r.n) == (total, 5050)
    assert out.where("k = 'b'").first().upto == 2
