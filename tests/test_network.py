"""The small network: one step against a plain calculation, shards, and early stopping."""

import numpy as np
import pytest

from kairos.ml.network import Network, fit_network, gradient, initial_network, predict, train_epoch


def plain_loss(net, x, y):
    """Mean log-loss, unit by unit without matrices."""
    total = 0.0
    for row, label in zip(x, y):
        values = list(row)
        for k, (w, b) in enumerate(net.layers()):
            values = [sum(v * w[i][j] for i, v in enumerate(values)) + b[j] for j in range(len(b))]
            if k < len(net.sizes) - 1:
                values = [max(v, 0.0) for v in values]
        p = 1 / (1 + np.exp(-values[0]))
        total -= np.log(p if label else 1 - p)
    return total / len(y)


def plain_gradient(net, x, y, eps=1e-6):
    steps = eps * np.eye(len(net.weights))
    moved = lambda d: plain_loss(Network(net.sizes, net.weights + d), x, y)
    return np.array([(moved(d) - moved(-d)) / (2 * eps) for d in steps])


def made_up_rows(n=32, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2))
    return x, (x[:, 0] * x[:, 1] > 0).astype(float)


def test_one_step_equals_a_plain_calculation(spark):
    x, y = made_up_rows()
    net = initial_network((2, 4, 3), 1)
    slope = plain_gradient(net, x, y)
    assert gradient(net, x, y) == pytest.approx(slope, abs=1e-6)
    # the first Adam step moves every weight against the sign of its gradient
    expected = net.weights - 0.01 * slope / (np.abs(slope) + 1e-8)
    rows = spark.createDataFrame([(i, *map(float, r), int(v), False) for i, (r, v) in enumerate(zip(x, y))],
                                 "id long, a double, b double, label int, held boolean")
    one = fit_network(rows, "id", ["a", "b"], (4, 3), epochs=1, batch=32, rate=0.01, seed=1)
    moved = np.abs(slope) > 1e-4
    assert one.weights[moved] == pytest.approx(expected[moved], abs=1e-5)


def test_batches_follow_one_another():
    x, y = made_up_rows(70)
    net = initial_network((2, 4), 1)
    w, (m, v), order = net.weights.copy(), np.zeros((2, len(net.weights))), np.random.default_rng(5).permutation(70)
    for t, rows in enumerate([order[:32], order[32:64], order[64:]], 1):
        g = gradient(Network(net.sizes, w), x[rows], y[rows])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g ** 2
        w = w - 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    got, _ = train_epoch(net, np.zeros((2, len(w))), 0, x, y, 32, 0.1, np.random.default_rng(5))
    assert got == pytest.approx(w)


def test_shards_learn_together_and_stop_early(spark):
    points = spark.range(3000).selectExpr("id", "(id % 20 - 9.5) / 6 AS a", "(id % 7 - 3) / 2 AS b").selectExpr(
        "id", "a", "b", "int(a * b > 0) AS label", "id % 5 = 0 AS held")
    net = fit_network(points, "id", ["a", "b"], (16, 8), epochs=15, rate=0.01, rows_per_shard=800)
    hits = predict(net, points, "id", ["a", "b"]).join(points, "id").selectExpr("avg(int((p1 > 0.5) = (label = 1)))").first()[0]
    assert hits > 0.95
    # labels of the held rows turned round: every epoch is worse there, so an early state stays
    opposite = points.selectExpr("id", "a", "b", "if(held, 1 - label, label) AS label", "held")
    kept = fit_network(opposite, "id", ["a", "b"], (16, 8), epochs=15, rate=0.01, patience=2, rows_per_shard=800)
    p = lambda n: n.probability(np.array([[1.5, 1.5], [-1.5, 1.5]]))
    assert abs(p(kept)[0] - p(kept)[1]) < 0.5 < p(net)[0] - p(net)[1]
    assert len(fit_network(points.limit(0), "id", ["a", "b"], (16, 8)).weights) == 2 * 16 + 16 + 16 * 8 + 8 + 8 + 1
