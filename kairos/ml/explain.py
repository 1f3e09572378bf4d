"""Exact Shapley contributions for tree ensembles (path-dependent expectation).

For one tree, the value of a feature subset S at a row is the tree's
output when the features in S follow the row and every other split is
averaged over its children by training cover. That value is a sum over the
leaves, so each leaf adds its part of every contribution by itself, in time
polynomial in its depth, for a whole batch of rows at once with numpy.
Forest contributions are the means over trees.

The fitted trees are read from the model into small arrays once on the
driver (their size is bounded by the model, not the data) and shipped to
the tasks that score the rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

def tree_arrays(java_root, regression: bool = False) -> dict:
    """Flattens an MLlib tree into arrays: feature, threshold, children, values, cover.

    The values are the class shares of a classification tree or the prediction of a regression tree.
    """
    feat, thr, left, right, values, cover = [], [], [], [], [], []

    def visit(node) -> int:
        i = len(feat)
        stats, total = list(node.impurityStats().stats()), float(node.impurityStats().count())
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        values.append([float(node.prediction())] if regression else [s / total if total else 0.0 for s in stats])
        cover.append(total)
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            feat[i] = int(split.featureIndex())
            thr[i] = float(split.threshold())
            left[i] = visit(node.leftChild())
            right[i] = visit(node.rightChild())
        return i

    visit(java_root)
    return {"feature": np.array(feat), "threshold": np.array(thr), "left": np.array(left),
            "right": np.array(right), "value": np.array(values), "cover": np.array(cover)}


def forest_arrays(model, regression: bool = False) -> list[dict]:
    return [tree_arrays(t._java_obj.rootNode(), regression) for t in model.trees]


def leaf_shares(covers: list[float], follows: np.ndarray) -> np.ndarray:
    """Shapley weights (patterns x features) of one leaf that is reached through splits on distinct features.

    ``covers`` is the share of training rows that goes the leaf's way at each feature's splits, ``follows`` says
    for each pattern which features lead a row there. The sum over all feature subsets of one size is a
    coefficient of a product of one linear factor per feature, so no subset is ever listed.
    """
    m = len(covers)
    weights = [1 / (m * math.comb(m - 1, k)) for k in range(m)]
    out = np.empty(follows.shape)
    for i in range(m):
        coefficients = [np.ones(len(follows))]
        for j in range(m):
            if j != i:
                coefficients = [(coefficients[k] * covers[j] if k < len(coefficients) else 0)
                                + (coefficients[k - 1] * follows[:, j] if k else 0) for k in range(len(coefficients) + 1)]
        out[:, i] = (follows[:, i] - covers[i]) * sum(w * c for w, c in zip(weights, coefficients))
    return out


def tree_shap(tree: dict, X: np.ndarray, n_features: int):
    """Contributions (rows x features x outputs) and base values (outputs) of one tree.

    One walk down the tree visits every leaf once, with the features on its way. It is a loop, since a function
    that calls itself would hold on to the arrays after its last call.
    """
    phi = np.zeros((X.shape[0], n_features, tree["value"].shape[1]))
    base = np.zeros(tree["value"].shape[1])

    ahead: list[tuple[int, dict[int, tuple[float, np.ndarray]]]] = [(0, {})]
    while ahead:
        node, path = ahead.pop()
        f = int(tree["feature"][node])
        if f >= 0:
            lower = X[:, f] <= tree["threshold"][node]
            children = tree["left"][node], tree["right"][node]
            total = sum(tree["cover"][c] for c in children)
            share, follows = path.get(f, (1.0, True))
            for child, goes in zip(children[::-1], (~lower, lower)):
                ahead.append((child, path | {f: (share * (tree["cover"][child] / total if total else 0.5), follows & goes)}))
            continue
        value, covers = tree["value"][node], [share for share, _ in path.values()]
        base[:] += math.prod(covers) * value
        if not path or not len(X):
            continue
        follows = np.stack([goes for _, goes in path.values()], 1)
        m = len(covers)
        if m < 20 and 1 << m < len(X):  # fewer patterns than rows
            patterns = (np.arange(1 << m)[:, None] >> np.arange(m) & 1).astype(float)
            shares = leaf_shares(covers, patterns)[follows @ (1 << np.arange(m))]
        else:
            shares = leaf_shares(covers, follows.astype(float))
        for i, feature in enumerate(path):
            phi[:, feature] += shares[:, i, None] * value
    return phi, base


def tree_output(tree: dict, X: np.ndarray) -> np.ndarray:
    """The tree's own value for every row."""
    node = np.zeros(len(X), int)
    while True:
        f = tree["feature"][node]
        inner = np.flatnonzero(f >= 0)
        if not len(inner):
            return tree["value"][node]
        at = node[inner]
        lower = X[inner, f[inner]] <= tree["threshold"][at]
        node[inner] = np.where(lower, tree["left"][at], tree["right"][at])


def forest_shap(trees: list[dict], X: np.ndarray, n_features: int):
    """Means over the trees; they are added up one by one, so that memory does not grow with the forest."""
    phi, base = tree_shap(trees[0], X, n_features)
    for tree in trees[1:]:
        more, level = tree_shap(tree, X, n_features)
        phi += more
        base += level
    return phi / len(trees), base / len(trees)


SHAP_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()), T.StructField("class", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("contribution", T.DoubleType()),
    T.StructField("base_value", T.DoubleType())])


def explain(rows: DataFrame, trees: list[dict], features: list[str], id_col: str = "passenger_id") -> DataFrame:
    """Shapley contributions for every row of ``rows`` (an id and the feature columns)."""
    n_features = len(features)

    def batches(it):
        for pdf in it:
            X = pdf[features].to_numpy(dtype=float)
            phi, base = forest_shap(trees, X, n_features)
            ids = pdf[id_col].to_numpy()
            n_cls = phi.shape[2]
            out = pd.DataFrame({
                id_col: np.repeat(ids, n_features * n_cls),
                "class": np.tile(np.repeat(np.arange(n_cls), n_features), len(ids)).astype("int32"),
                "feature": np.tile(np.array(features, dtype=object), len(ids) * n_cls),
                "contribution": phi.transpose(0, 2, 1).reshape(-1),
                "base_value": np.tile(np.repeat(base, n_features), len(ids)),
            })
            yield out

    return rows.select(id_col, *features).mapInPandas(batches, SHAP_SCHEMA)


def explain_predictions(rows: DataFrame, trees: list[dict], features: list[str], key: str) -> DataFrame:
    """One row per input row: ``prediction`` of a regression forest, ``base_value`` and ``by_<feature>`` contributions."""
    names = [key, "prediction", "base_value", *[f"by_{f}" for f in features]]

    def batches(it):
        for pdf in it:
            X = pdf[features].to_numpy(dtype=float)
            phi, base = forest_shap(trees, X, len(features))
            prediction = np.mean([tree_output(t, X)[:, 0] for t in trees], axis=0)
            yield pd.DataFrame(dict(zip(names, [pdf[key], prediction, np.full(len(X), base[0]), *phi[:, :, 0].T])))

    return rows.select(key, *features).mapInPandas(
        batches, f"{key} {dict(rows.dtypes)[key]}, " + ", ".join(f"{n} double" for n in names[1:]))
