"""Survival models: probability ranges, accuracy bookkeeping and exact Shapley sums."""

from __future__ import annotations

import numpy as np
from kairos.ml import explain as X


def test_tree_shap_brute_force_small_tree():
    # A made-up depth-2 tree on features 0 and 2 with known covers.
    tree = {"feature": np.array([0, 2, -1, -1, -1]), "threshold": np.array([0.5, 1.0, 0, 0, 0]),
            "left": np.array([1, 3, -1, -1, -1]), "right": np.array([2, 4, -1, -1, -1]),
            "value": np.array([[0.5, 0.5], [0.4, 0.6], [0.9, 0.1], [0.2, 0.8], [0.7, 0.3]]),
            "cover": np.array([10.0, 6.0, 4.0, 4.0, 2.0])}
    Xs = np.array([[0.0, 9.0, 0.0], [1.0, 9.0, 2.0]])
    phi, base = X.tree_shap(tree, Xs, 3)
    assert np.allclose(phi[:, 1, :], 0.0)
    leaf = np.array([[0.2, 0.8], [0.9, 0.1]])
    assert np.allclose(base + phi.sum(axis=1), leaf)
    # With two features, feature 0's value at row 0 is the average of its two marginal gains.
    v = {(): base, (0,): np.array([0.2 * 4 / 6 + 0.7 * 2 / 6, 0.8 * 4 / 6 + 0.3 * 2 / 6]),
         (2,): np.array([0.6 * 0.2 + 0.4 * 0.9, 0.6 * 0.8 + 0.4 * 0.1]), (0, 2): leaf[0]}
    want0 = 0.5 * ((v[(0,)] - v[()]) + (v[(0, 2)] - v[(2,)]))
    assert np.allclose(phi[0, 0], want0)


def test_missing_ages_are_filled_without_a_shuffle_by_class(spark, sf_small):
    from kairos.plans.passenger_queries import feature_frame, load_passengers
    plan = feature_frame(load_passengers(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_forest_contributions_need_no_more_memory_than_a_small_one():
    import tracemalloc

    from kairos.ml.explain import forest_shap
    tree = {"feature": np.array([0, -1, -1]), "threshold": np.zeros(3), "left": np.array([1, -1, -1]),
            "right": np.array([2, -1, -1]), "value": np.array([[0.5, 0.5], [1.0, 0.0], [0.0, 1.0]]),
            "cover": np.array([4.0, 2.0, 2.0])}
    X = np.random.default_rng(0).normal(size=(5000, 10))
    peaks = []
    for trees in ([tree] * 3, [tree] * 60):
        tracemalloc.start()
        forest_shap(trees, X, 10)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
