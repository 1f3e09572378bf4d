"""Text quality classifier trained from trusted positives and unlabelled text.

The model is logistic over a few properties of the text itself. Training minimises the non-negative
unbiased risk: the loss of the positives weighted by the class prior, plus the loss of the unlabelled
rows as negatives less the share that the hidden positives among them add, held at zero or above. The
class prior is estimated from the same two samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, row_identity, small_enough

FEATURES = ("upper_share", "symbol_share", "mark_share", "digit_share", "other_share", "mean_word_chars",
            "same_as_previous", "repeated_pairs", "log_words")
THRESHOLD = 0.3
MAX_POSITIVES = 20_000
MAX_UNLABELLED = 40_000

# Byte classes: upper-case letters, symbols, exclamation and question marks, digits, everything that is
# neither a letter, a blank, usual punctuation nor a byte of a multi-byte character.
_CLASS = np.full(256, 4, np.int64)
for _members, _kind in ((range(65, 91), 0), (b"#*$%&|<>=~^_\\{}[]@", 1), (b"!?", 2), (range(48, 58), 3),
                        ([*range(97, 123), *range(128, 256), *b" \t\r\n.,;:'\"()-/"], 5)):
    _CLASS[list(_members)] = _kind


def describe_text(text: str | None) -> list[float]:
    """The model's inputs for one whole text; zeros for a null or blank one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    share = (np.bincount(raw, minlength=256) @ np.eye(6)[_CLASS]) / len(raw)
    n = len(words)
    pairs = list(zip(words, words[1:]))
    same = sum(a == b for a, b in pairs) / n
    return [*share[:5].tolist(), min(len(text) / n, 50.0), same,
            1 - len(set(pairs)) / len(pairs) if pairs else 0.0, float(np.log1p(n))]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [describe_text(value.as_py()) for value in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), batch.column("who"), pa.array(rows, pa.list_(pa.float64()))],
                              ["doc_id", "who", "features"])


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing: CRC-32 of its id, as text, divides by five."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


class QualityModel(NamedTuple):
    prior: float
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: Column) -> Column:
        """Probability of good quality as a column expression."""
        total = F.lit(float(self.bias))
        for i in range(len(FEATURES)):
            z = (features[i] - float(self.mean[i])) / float(self.scale[i])
            total = total + float(self.weights[i]) * F.greatest(F.lit(-6.0), F.least(F.lit(6.0), z))
        return 1 / (1 + F.exp(-total))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _descend(gradient, size: int, steps: int, rate: float = 0.03) -> np.ndarray:
    """Adam from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(w) + 1e-3 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled rows.

    A plain classifier first tells the two samples apart. Among rows that score above a cut, the
    unlabelled share is at least prior times the positive share, with equality where no negatives are
    left; the lowest ratio over the cuts is the estimate.
    """
    def gradient(w):
        return (-(positive * (1 - _sigmoid(positive @ w))[:, None]).mean(0)
                + (unlabelled * _sigmoid(unlabelled @ w)[:, None]).mean(0))
    w = _descend(gradient, positive.shape[1], 400)
    p, u = positive @ w, unlabelled @ w
    cuts = np.quantile(p, np.linspace(0.05, 0.7, 14))
    return float(np.clip(min((u >= c).mean() / (p >= c).mean() for c in cuts), 0.05, 0.98))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 1500) -> QualityModel:
    """Minimise the non-negative unbiased risk. Without positives the model scores 0.5 throughout."""
    width = len(FEATURES)
    if not len(positive) or not len(unlabelled):
        return QualityModel(0.5, np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, scale = positive.mean(0), np.maximum(positive.std(0), 1e-2)
    prepare = lambda x: np.hstack([np.clip((x - mean) / scale, -6, 6), np.ones((len(x), 1))])
    p, u = prepare(positive), prepare(unlabelled)
    prior = estimate_prior(p, u)

    def gradient(w):
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        as_positive = -(p * (1 - sp)[:, None]).mean(0)
        as_negative = (u * su[:, None]).mean(0) - prior * (p * sp[:, None]).mean(0)
        risk = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        return prior * as_positive + as_negative if risk >= 0 else -as_negative
    w = _descend(gradient, width + 1, steps)
    return QualityModel(prior, mean, scale, w[:-1], float(w[-1]))


def _sample(features: DataFrame, limit: int) -> np.ndarray:
    rows = features.orderBy(F.xxhash64("doc_id", F.lit(7))).limit(limit).select("features").toPandas()
    return np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))


def score_quality(docs: DataFrame, labels: DataFrame, max_positives: int = MAX_POSITIVES,
                  max_unlabelled: int = MAX_UNLABELLED, threshold: float = THRESHOLD,
                  keys: bool = False) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Whole texts are described once and all rows are scored. The model is fitted on at most
    ``max_positives`` documents labelled 1 and ``max_unlabelled`` others, chosen by a hash of the id
    outside the held-out fifth. Labels, language and source are never inputs. An id with
    contradicting labels is not trusted. Null ids, null, empty and repeated texts are scored too.
    ``keys`` adds the identity of the row as ``who``.
    """
    texts = docs.select("doc_id", row_identity(F.col("doc_id"), F.col("text")).alias("who"), "text")
    described = materialise(texts.mapInArrow(
        _describe, "doc_id bigint, who struct<doc:bigint,hash:bigint>, features array<double>"), "text-features")
    learn = described.where(~held_out(F.col("doc_id")))
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("low")).where("low = 1")
    model = fit_quality(_sample(learn.join(trusted, "doc_id", "left_semi"), max_positives),
                        _sample(learn, max_unlabelled))
    scored = described.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              model.score(F.col("features")).alias("score"), "who").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
    return scored.select("doc_id", "held_out", "score", "predicted", *["who"] * keys)


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that the classifier scores below ``threshold``; all columns stay."""
    identity = row_identity(F.col("doc_id"), F.col("text"))
    poor = materialise(score_quality(docs, labels, threshold=threshold, keys=True).where("predicted = 0")
                       .select(F.col("who").alias("poor")).distinct(), "poor-documents")
    side = F.broadcast(poor) if small_enough(poor, 32) else poor
    rows = docs.select(F.struct("*").alias("doc"), identity.alias("who"))
    return rows.join(side, F.col("who") == F.col("poor"), "left_anti").select("doc.*")
