"""A small feed-forward network for two classes, trained in small batches on the executors.

The rows are dealt into shards once. In each epoch every shard starts from the same weights and walks through
its rows in batches; the weights that the shards arrive at are averaged by one aggregate, weighted by rows. A
table of one shard is thus trained exactly as on one machine, and larger ones cost one job per epoch whatever
the number of batches. Only the weights pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.ml.classifiers import best_round
from kairos.session import materialise

ROWS_PER_SHARD = 50_000
_LOSS = -1


class Network(NamedTuple):
    """Layer sizes from inputs to the last hidden layer, and all weights in one vector."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Weight matrix and offsets of every layer; the last one has a single output."""
        out, at = [], 0
        for a, b in zip(self.sizes, [*self.sizes[1:], 1]):
            out.append((self.weights[at:at + a * b].reshape(a, b), self.weights[at + a * b:at + a * b + b]))
            at += a * b + b
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``x``."""
        return _forward(self, x)[1]


def _forward(net: Network, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    inputs = [x]
    *hidden, (last, offset) = net.layers()
    for w, b in hidden:
        inputs.append(np.maximum(inputs[-1] @ w + b, 0))
    return inputs, 1 / (1 + np.exp(-np.clip((inputs[-1] @ last + offset)[:, 0], -40, 40)))


def gradient(net: Network, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean log-loss of a batch with respect to all weights."""
    inputs, p = _forward(net, x)
    error, parts = ((p - y) / len(y))[:, None], []
    for (w, _), before in zip(reversed(net.layers()), reversed(inputs)):
        parts.append(np.concatenate([(before.T @ error).ravel(), error.sum(0)]))
        error = (error @ w.T) * (before > 0)
    return np.concatenate(parts[::-1])


def initial_network(sizes: tuple[int, ...], seed: int) -> Network:
    """Random weights scaled by each layer's inputs, and zero offsets."""
    rng = np.random.default_rng(seed)
    return Network(sizes, np.concatenate([np.concatenate([rng.normal(0, math.sqrt(2 / a), a * b), np.zeros(b)])
                                          for a, b in zip(sizes, [*sizes[1:], 1])]))


def train_epoch(net: Network, moments: np.ndarray, steps: int, x: np.ndarray, y: np.ndarray, batch: int,
                rate: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moments after one pass over the rows in random order, one Adam step per batch."""
    w, (m, v) = net.weights.copy(), moments.copy()
    order = rng.permutation(len(y))
    for at in range(0, len(y), batch):
        steps += 1
        rows = order[at:at + batch]
        g = gradient(Network(net.sizes, w), x[rows], y[rows])
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)
    return w, np.stack([m, v])


def deal_rows(rows: DataFrame, key: str, features: list[str], rows_per_shard: int) -> DataFrame:
    """One row per shard: its inputs, labels and validation marks, in the order of the key's hash."""
    shards = max(1, math.ceil(rows.count() / rows_per_shard))
    one = F.struct(F.xxhash64(key).alias("h"), F.col(key).alias("key"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                   F.col("label").cast("double").alias("y"), F.col("held").cast("boolean").alias("held"))
    packed = rows.groupBy(F.pmod(F.xxhash64(key), F.lit(shards)).alias("shard")).agg(F.sort_array(F.collect_list(one)).alias("r"))
    return materialise(packed.select("shard", F.flatten("r.x").alias("x"), F.col("r.y").alias("y"), F.col("r.held").alias("held")), "shards")


def _epoch(net: Network, moments: np.ndarray, epoch: int, batch: int, rate: float, seed: int):
    """Per shard: the loss of the given weights on its validation rows, and its new weights times its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in batches:
            for shard, x, y, held in zip(*[data.column(c) for c in ("shard", "x", "y", "held")]):
                y = y.values.to_numpy(zero_copy_only=False)
                x = x.values.to_numpy(zero_copy_only=False).reshape(len(y), -1)
                held = held.values.to_numpy(zero_copy_only=False).astype(bool)
                p = np.clip(net.probability(x[held]), 1e-15, 1 - 1e-15)
                loss = -np.where(y[held] > 0.5, np.log(p), np.log1p(-p)).sum()
                n, most = int((~held).sum()), np.zeros(0)
                if n:
                    steps = epoch * math.ceil(n / batch)
                    w, m = train_epoch(net, moments, steps, x[~held], y[~held], batch, rate,
                                       np.random.default_rng([seed, epoch, shard.as_py()]))
                    most = np.concatenate([w, *m]) * n
                yield pa.record_batch([pa.array(np.arange(-1, len(most)), pa.int64()), pa.array(np.append(loss, most)),
                                       pa.array(np.append(held.sum(), np.full(len(most), n)), pa.int64())], ["place", "total", "n"])
    return run


def fit_network(rows: DataFrame, key: str, features: list[str], hidden: tuple[int, ...], epochs: int = 50, batch: int = 32,
                patience: int = 5, rate: float = 1e-3, seed: int = 0, rows_per_shard: int = ROWS_PER_SHARD) -> Network:
    """A network trained on the rows that are not ``held``; the weights with the lowest loss on the held ones are kept.

    ``rows`` holds the unique ``key``, standardised ``features``, ``label`` (0 or 1) and ``held``. Training ends after
    ``epochs``, or after ``patience`` of them in a row without a lower validation loss. Without held rows all
    epochs run; without any rows the initial weights are returned.
    """
    shards = deal_rows(rows, key, features, rows_per_shard)
    net = initial_network((len(features), *hidden), seed)
    moments, states, losses = np.zeros((2, len(net.weights))), [], []
    for epoch in range(epochs + 1):
        sums = {r.place: (r.total, r.n) for r in shards.mapInArrow(
            _epoch(net, moments, epoch, batch, rate, seed), "place long, total double, n long").groupBy("place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).collect()}
        loss, held = sums.get(_LOSS, (0.0, 0))
        states.append(net)
        losses.append(loss / held if held else -float(epoch))
        if len(sums) <= 1 or best_round(losses, patience)[1]:
            break
        flat = np.array([sums[i][0] / sums[i][1] for i in range(3 * len(net.weights))])
        weights, *moments = np.split(flat, 3)
        net, moments = Network(net.sizes, weights), np.stack(moments)
    return states[best_round(losses, patience)[0] - 1]


def predict(net: Network, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """``key`` and ``p1``, the probability of class 1, for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in batches:
            x = data.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, net.sizes[0])
            yield pa.record_batch([data.column(0), pa.array(net.probability(x))], [key, "p1"])
    inputs = rows.select(key, F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    return inputs.mapInArrow(run, f"{key} {dict(rows.dtypes)[key]}, p1 double")
