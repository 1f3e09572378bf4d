"""Shapley contributions against all subsets, and distribution tests against a plain calculation."""

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest

from kairos.ml.explain import tree_output, tree_shap
from kairos.operators.distribution import ks_against_normal
from kairos.plans.shipment_cost_queries import DRIVERS, route_cost_shift_test, shipment_cost_drivers_job
from kairos.sources.tables import SCHEMAS
from sqlcheck import data_root


def random_tree(rng, depth, features):
    tree = {k: [] for k in ("feature", "threshold", "left", "right", "value", "cover")}

    def grow(d, cover):
        i = len(tree["feature"])
        for k, v in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1), ("value", [rng.normal()]), ("cover", float(cover))):
            tree[k].append(v)
        if d and cover > 1 and rng.random() < 0.9:
            tree["feature"][i], tree["threshold"][i] = int(rng.integers(features)), float(rng.normal())
            part = int(rng.integers(1, cover))
            tree["left"][i], tree["right"][i] = grow(d - 1, part), grow(d - 1, cover - part)
        return i
    grow(depth, 1000)
    return {k: np.array(v) for k, v in tree.items()}


def subset_value(tree, x, known, node=0):
    """Expected output when only the features in ``known`` follow the row."""
    f = tree["feature"][node]
    if f < 0:
        return tree["value"][node][0]
    left, right = tree["left"][node], tree["right"][node]
    if f in known:
        return subset_value(tree, x, known, left if x[f] <= tree["threshold"][node] else right)
    a, b = tree["cover"][left], tree["cover"][right]
    return (a * subset_value(tree, x, known, left) + b * subset_value(tree, x, known, right)) / (a + b)


@pytest.mark.parametrize("seed", range(6))
def test_contributions_equal_the_sum_over_subsets(seed):
    rng = np.random.default_rng(seed)
    tree, x = random_tree(rng, 5, 4), rng.normal(size=(40 if seed % 2 else 7, 4))
    phi, base = tree_shap(tree, x, 4)
    assert base[0] == pytest.approx(subset_value(tree, x[0], ()))
    assert base[0] + phi[:, :, 0].sum(1) == pytest.approx(tree_output(tree, x)[:, 0])
    for row, got in zip(x[:7], phi):
        for i in range(4):
            others = [j for j in range(4) if j != i]
            exact = sum((subset_value(tree, row, (*s, i)) - subset_value(tree, row, s)) / (4 * math.comb(3, k))
                        for k in range(4) for s in itertools.combinations(others, k))
            assert got[i, 0] == pytest.approx(exact, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cost_shares_add_up(spark, folder):
    rows = shipment_cost_drivers_job(spark, os.path.join(data_root(), folder)).toPandas()
    ships = spark.read.parquet(os.path.join(data_root(), folder, "shipments.parquet")).dropDuplicates(["shipment_id"]).toPandas()
    assert len(rows) == len(ships) and rows["base_value"].nunique() == 1
    total = rows["base_value"] + rows[[f"by_{d}" for d in DRIVERS]].sum(axis=1)
    assert total.to_numpy() == pytest.approx(rows["prediction"].to_numpy(), rel=1e-9)
    both = rows.merge(ships, on="shipment_id").dropna(subset=["cost"])
    assert ((both["prediction"] - both["cost"]) ** 2).mean() < both["cost"].var(ddof=0)


def plain_distance(x, mean, std):
    cdf = [0.5 * (1 + math.erf((v - mean) / std / math.sqrt(2))) for v in sorted(x)]
    return max(max((i + 1) / len(x) - f, f - i / len(x)) for i, f in enumerate(cdf))


def test_distance_to_a_stated_normal(spark):
    rng = np.random.default_rng(2)
    groups = {"a": np.round(rng.normal(3, 2, 300), 1), "b": rng.normal(0, 1, 1), "c": rng.normal(0, 1, 50)}
    values = spark.createDataFrame([(g, float(v)) for g, x in groups.items() for v in x] + [("a", None), (None, 1.0)], "g string, v double")
    stated = spark.createDataFrame([("a", 3.0, 2.0), ("b", 0.0, 1.0), ("c", 0.0, 0.0), ("d", 0.0, 1.0)], "g string, mean double, std double")
    rows = {r.g: r for r in ks_against_normal(values.repartition(5), stated, "g", "v").collect()}
    assert rows.keys() == {"a", "b"}
    for g, mean, std in (("a", 3.0, 2.0), ("b", 0.0, 1.0)):
        assert rows[g].n == len(groups[g]) and rows[g].d_stat == pytest.approx(plain_distance(groups[g], mean, std), abs=1e-12)
        assert 0 <= rows[g].p_value <= 1


def test_route_costs_against_their_past(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, dt.date(2024 + (i % 3 == 0), 1, 1), "A・B " if i % 2 else "C・D", 1.0, 1.0, 1,
             float(np.exp(rng.normal(2 + (i % 2) * (i % 3 == 0), 0.5))), dt.datetime(2025, 2, 1)) for i in range(600)]
    spark.createDataFrame([*rows, rows[0], (9999, dt.date(2025, 1, 1), "A・B", 1.0, 1.0, 1, 0.0, None)], SCHEMAS["shipments"]).write.parquet(
        f"{tmp_path}/shipments.parquet")
    found = {r.unique_id: r for r in route_cost_shift_test(spark, str(tmp_path)).collect()}
    assert found.keys() == {"A・B", "C・D"} and not found["A・B"].same
    for route, odd in (("A・B", 1), ("C・D", 0)):
        early, late = ([math.log(r[6]) for r in rows if r[0] % 2 == odd and (r[0] % 3 == 0) == new] for new in (False, True))
        mean, std, got = np.mean(early), np.std(early, ddof=1), found[route]
        assert (got.n, got.mean, got.std) == (100, pytest.approx(mean), pytest.approx(std))
        assert got.d_stat == pytest.approx(plain_distance(late, mean, std))
        tail = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * 100 * got.d_stat ** 2) for k in range(1, 100))
        assert got.p_value == pytest.approx(tail) and got.same == (tail > 0.05)
