"""Packing of texts into padded training batches with length buckets of least padding.

A histogram of all lengths goes to the driver (one number per length up to the longest sequence).
Dynamic programming places the bucket boundaries where the total padding is smallest. Each input
partition then fills batches of one bucket up to the token budget, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import NON_SPACE, only_columns

MAX_TOKENS = 2048
BATCH_TOKENS = 16_384
BUCKETS = 8
ROWS_AT_ONCE = 500

WORD = re.compile(NON_SPACE + "+")


def length_histogram(docs: DataFrame, max_tokens: int = MAX_TOKENS) -> np.ndarray:
    """Number of sequences of each length from 0 to ``max_tokens`` after long texts are split."""
    n = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(NON_SPACE + "+")).cast("long")
    rows = docs.select(n.alias("n")).groupBy((F.col("n") % max_tokens).alias("rest")).agg(
        F.count("*").alias("texts"), F.sum(F.expr(f"n div {max_tokens}")).alias("full")).collect()
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in rows:
        counts[row["rest"]] += row["texts"] if row["rest"] else 0
        counts[max_tokens] += row["full"]
    return counts


def best_boundaries(counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` upper lengths that minimise the padding of all sequences together."""
    used = np.flatnonzero(counts)
    used = used[used > 0]
    if not len(used):
        return []
    edges = np.concatenate([[0], used])
    number = np.concatenate([[0], np.cumsum(counts[used])])
    tokens = np.concatenate([[0], np.cumsum(counts[used] * used)])
    # padding[i, j]: lengths after edge i up to edge j, all padded to edge j
    padding = edges * (number - number[:, None]) - (tokens - tokens[:, None])
    padding = np.where(np.tri(len(edges), k=-1, dtype=bool), np.inf, padding.astype(float))
    best, steps = padding[0], []
    for _ in range(min(buckets, len(used)) - 1):
        total = best[:, None] + padding
        steps.append(total.argmin(0))
        best = total.min(0)
    at, out = len(edges) - 1, []
    for step in reversed(steps):
        out.append(int(edges[at]))
        at = int(step[at])
    return sorted({*out, int(edges[at])} - {0})


def _pieces(text: str, max_tokens: int) -> list[tuple[str, int]]:
    """Consecutive pieces of at most ``max_tokens`` words that join to the whole text."""
    n = len(WORD.findall(text))
    if n <= max_tokens:
        return [(text, n)]
    starts = [m.start() for k, m in enumerate(WORD.finditer(text)) if k % max_tokens == 0]
    cuts = [0, *starts[1:], len(text)]
    return [(text[a:b], min(max_tokens, n - k * max_tokens)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


class BatchFiller:
    def __init__(self, boundaries: list[int], max_tokens: int, batch_tokens: int):
        self.boundaries, self.max_tokens, self.batch_tokens = boundaries, max_tokens, batch_tokens

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part = context.partitionId() if context else 0
        dealt = [0] * len(self.boundaries)
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for piece, (content, n) in enumerate(_pieces(text.as_py() or "", self.max_tokens)):
                    if not n:
                        rows.append((doc_id, piece, content, 0, None, None, None))
                        continue
                    b = int(np.searchsorted(self.boundaries, n))
                    number, slot = divmod(dealt[b], max(1, self.batch_tokens // self.boundaries[b]))
                    dealt[b] += 1
                    rows.append((doc_id, piece, content, n, self.boundaries[b], f"{b}-{part}-{number}", slot))
            types = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)],
                                  ["doc_id", "piece", "text", "n_tokens", "padded_tokens", "batch", "slot"])


def pack_documents(docs: DataFrame, max_tokens: int = MAX_TOKENS, batch_tokens: int = BATCH_TOKENS,
                   buckets: int = BUCKETS) -> DataFrame:
    """Sequences with their batch: every text once, whole, in pieces of at most ``max_tokens`` words.

    All sequences of a batch are padded to the same ``padded_tokens``, and a batch holds at most
    ``batch_tokens`` with padding. Each input partition leaves at most one unfilled batch per bucket.
    A null or blank text gives one row without a batch. Repeated rows are packed as often as they occur.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold at least one sequence of max_tokens")
    boundaries = best_boundaries(length_histogram(docs, max_tokens), buckets)
    return only_columns(docs, "doc_id", "text").mapInArrow(
        BatchFiller(boundaries, max_tokens, batch_tokens),
        "doc_id bigint, piece int, text string, n_tokens int, padded_tokens int, batch string, slot int")
