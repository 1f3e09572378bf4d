"""Toxicity classifier trained from confirmed toxic texts and unlabelled ones.

A few hundred terms (words and beginnings of words) that toxic texts use more often than others are chosen
first. The model is logistic over the share that each term has of a text's words. Training minimises the
non-negative positive-unlabelled risk: toxic texts count with the class prior, unlabelled ones as harmless
less the share that the toxic texts among them explain, and that difference may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise
from kairos.llm.hashing import BYTE, in_slices, mix, powers
from kairos.llm.quality_classifier import held_out

THRESHOLD = 0.5
MAX_POSITIVES, MAX_UNLABELLED, MAX_TERMS = 10_000, 20_000, 400
# Words are compared whole and by their first bytes, so that inflected and made-up forms share a term.
STEMS = (4, 6, 8)
# Evidence that a term belongs to toxic texts, as the logarithm of a likelihood ratio, and the texts behind it.
MIN_GAIN, MIN_TEXTS = 8.0, 3
# A term's share of the words of a text counts in percent, up to this.
_MOST = 5.0

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of lower-case texts, the text that each belongs to, and the number of words of every text.

    A word is a run of ASCII letters and digits and of all characters outside ASCII.
    """
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = _LETTERS[raw]
    starts = np.flatnonzero(~inside[:-1] & inside[1:]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE[raw] * up[:-1], out=sums[1:])
    first = np.cumsum([1, *[len(t) + 1 for t in texts]])
    owner = np.searchsorted(first, starts, side="right") - 1
    terms, owners = [mix((sums[ends] - sums[starts]) * down[starts])], [owner]
    for n in STEMS:
        long = ends - starts > n
        terms.append(mix((sums[starts[long] + n] - sums[starts[long]]) * down[starts[long]] + np.uint64(n)))
        owners.append(owner[long])
    return (np.concatenate(terms).view(np.int64), np.concatenate(owners), np.bincount(owner, minlength=len(texts)))


def _lower(column: pa.Array) -> Iterator[bytes]:
    return ((v.as_py() or "").lower().encode() for v in column)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many unlabelled texts hold each term, added up per group of texts."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for start, part in in_slices(_lower(batch.column("text")), 4 << 20):
            terms, owner, _ = text_terms(part)
            order = np.lexsort((owner, terms))
            terms, owner = terms[order], owner[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            term, place = np.unique(terms[new], return_inverse=True)
            hits = toxic[start + owner[new]]
            yield pa.record_batch([pa.array(term, pa.int64()), pa.array(np.bincount(place, hits, len(term)).astype(np.int64)),
                                   pa.array(np.bincount(place, ~hits, len(term)).astype(np.int64))], ["term", "in_toxic", "in_others"])


def _shares(part: list[bytes], vocabulary: np.ndarray) -> np.ndarray:
    """Percentage of each text's words that each term of the sorted vocabulary has."""
    terms, owner, words = text_terms(part)
    out = np.zeros((len(part), len(vocabulary)), np.float32)
    if len(vocabulary) and len(terms):
        place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[place] == terms
        np.add.at(out, (owner[known], place[known]), 1)
    return np.minimum(out * 100 / np.maximum(words, 1)[:, None], _MOST)


class ToxicityModel(NamedTuple):
    prior: float
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, part: list[bytes]) -> np.ndarray:
        return _sigmoid(_shares(part, self.vocabulary) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    w, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of toxic texts among the unlabelled ones, from one score per text.

    Above a cut that harmless texts rarely pass, the unlabelled share is the prior times the toxic share.
    """
    cuts = np.quantile(positive, np.linspace(0.2, 0.7, 11))
    return float(np.clip(min((unlabelled >= c).mean() / (positive >= c).mean() for c in cuts), 0.005, 0.9))


def fit_toxicity(positive: np.ndarray, unlabelled: np.ndarray, vocabulary: np.ndarray, steps: int = 400) -> ToxicityModel:
    """Minimise the non-negative risk. Without toxic or other texts the model scores 0 throughout."""
    if not len(positive) or not len(unlabelled) or not len(vocabulary):
        return ToxicityModel(0.0, vocabulary, np.zeros(len(vocabulary), np.float32), -40.0)
    one = lambda x: np.hstack([x, np.ones((len(x), 1), np.float32)])
    p, u = one(positive), one(unlabelled)
    decay = np.append(np.full(len(vocabulary), 1e-4, np.float32), 0).astype(np.float32)

    def apart(w):
        return (_sigmoid(u @ w) @ u / len(u) - (1 - _sigmoid(p @ w)) @ p / len(p)) / 2 + decay * w
    start = np.zeros(p.shape[1], np.float32)
    first = _adam(apart, start, steps // 2, 0.05)
    prior = class_prior(p @ first, u @ first)

    def risk(w):
        a, b = p @ w, u @ w
        harmless = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        negative = _sigmoid(b) @ u / len(u) - prior * (_sigmoid(a) @ p) / len(p)
        if harmless < 0:
            return -negative
        return negative - prior * ((1 - _sigmoid(a)) @ p) / len(p) + decay * w
    w = _adam(risk, start, steps, 0.05)
    return ToxicityModel(prior, vocabulary, w[:-1], float(w[-1]))


def _sample(docs: DataFrame, labels: DataFrame, max_positives: int, max_unlabelled: int) -> DataFrame:
    """Texts to learn from, marked toxic or not, chosen by a hash of their ids outside the held-out fifth."""
    learn = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    confirmed = labels.groupBy("doc_id").agg(F.min("toxic").alias("low")).where("low = 1").select("doc_id")
    order = F.xxhash64("doc_id", F.lit(11))
    ids = learn.select("doc_id").distinct()
    chosen = materialise(
        ids.join(confirmed, "doc_id", "left_semi").orderBy(order).limit(max_positives).withColumn("toxic", F.lit(True)).unionByName(
            ids.orderBy(order).limit(max_unlabelled).withColumn("toxic", F.lit(False))), "toxicity-sample")
    # at most the two limits' sum of ids
    return materialise(learn.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-texts")


def _choose_terms(sample: DataFrame, limit: int) -> np.ndarray:
    """Terms that stand out most in toxic texts, by the likelihood ratio of the two shares of texts."""
    sizes = sample.agg(F.sum(F.col("toxic").cast("long")).alias("p"), F.sum((~F.col("toxic")).cast("long")).alias("u")).head()
    if not sizes.p or not sizes.u:
        return np.zeros(0, np.int64)
    counts = sample.mapInArrow(_count_terms, "term long, in_toxic long, in_others long").groupBy("term").agg(
        F.sum("in_toxic").alias("a"), F.sum("in_others").alias("b")).where(F.col("a") >= MIN_TEXTS)
    a, b, p, u = F.col("a"), F.col("b"), float(sizes.p), float(sizes.u)
    both = (a + b) / (p + u)
    gain = a * F.log(a / p / both) + F.when(b > 0, b * F.log(b / u / both)).otherwise(0.0)
    rows = counts.where((a / p > 2 * b / u) & (gain >= MIN_GAIN)).orderBy(gain.desc(), "term").limit(limit).select("term").collect()
    return np.sort(np.array([r.term for r in rows], np.int64))


def _share_rows(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in in_slices(_lower(batch.column("text")), 1 << 20):
                rows = [row.tobytes() for row in _shares(part, vocabulary).astype(np.float16)]
                yield pa.record_batch([batch.column("toxic").slice(start, len(part)), pa.array(rows, pa.binary())], ["toxic", "shares"])
    return run


def _score_rows(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in in_slices(_lower(batch.column("text")), 1 << 20):
                yield pa.record_batch([batch.column("doc_id").slice(start, len(part)),
                                       pa.array(model.score(part).astype(float))], ["doc_id", "score"])
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_positives: int = MAX_POSITIVES,
                   max_unlabelled: int = MAX_UNLABELLED, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit the model on at most ``max_positives`` confirmed and ``max_unlabelled`` other documents.

    Documents whose id is in the held-out fifth are never learned from, nor is an id with contradicting labels.
    """
    sample = _sample(docs, labels, max_positives, max_unlabelled)
    vocabulary = _choose_terms(sample, max_terms)
    rows = sample.mapInArrow(_share_rows(vocabulary), "toxic boolean, shares binary").toPandas()
    shares = np.frombuffer(b"".join(rows["shares"]), np.float16).reshape(len(rows), len(vocabulary)).astype(np.float32)
    toxic = rows["toxic"].to_numpy(bool)
    return fit_toxicity(shares[toxic], shares[~toxic], vocabulary)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **limits: int) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Whole texts are scored; a null or empty one has no words and scores as a text without toxic terms.
    Labels, language and source are never inputs. Repeated rows are scored each, other columns ignored, and
    an empty table gives an empty one. ``limits`` are those of ``learn_toxicity``. In scripts without blanks
    a term is a whole run of characters or its beginning.
    """
    texts = docs.select("doc_id", "text")
    model = learn_toxicity(texts, labels, **limits)
    return texts.mapInArrow(_score_rows(model), "doc_id bigint, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
