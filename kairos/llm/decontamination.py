"""Benchmark decontamination by greedy string tiling.

A test item is leaked into a document when non-overlapping common passages of both cover most of the
item, in whatever order they stand. Short token seeds shared with an item select the pairs worth
comparing. For those, running Karp-Rabin hashes find the longest common passage of unmarked tokens; it
is marked as a tile, and the search repeats until only passages below the minimum are left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, only_columns, row_identity, small_enough

MIN_MATCH = 4
MIN_COVERAGE = 0.6
BLOCK_BYTES = 8 << 20

TOKEN = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS = 22


def _running(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every ``width`` neighbouring token numbers."""
    n = len(ids) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _BASE + ids[k:k + n]
    return out


def _prefix(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(ids), _BASE)]))
    return np.concatenate([[np.uint64(0)], np.cumsum(ids * powers[:-1])]), powers


def _common(doc: tuple, item: tuple, width: int) -> tuple[int, int] | None:
    """Start of a common passage of ``width`` tokens in the document and in the item."""
    (ds, dp), (ts, tp) = doc, item
    d, t = ds[width:] - ds[:-width], ts[width:] - ts[:-width]
    top = max(len(dp), len(tp))
    powers = dp if len(dp) == top else tp
    d, t = d * powers[top - 1 - np.arange(len(d))], t * powers[top - 1 - np.arange(len(t))]
    hit = np.flatnonzero(np.isin(d, t))
    return (int(hit[0]), int(np.flatnonzero(t == d[hit[0]])[0])) if len(hit) else None


def tile(doc: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(document start, item start, length)``, longest first."""
    doc, item, tiles = doc.copy(), item.copy(), []
    spare = np.uint64(1 << 40)
    doc[doc == 0] = spare
    longest = min(len(doc), len(item))
    while longest >= min_match:
        sums = _prefix(doc), _prefix(item)
        low, high, found = min_match, longest, None
        while low <= high:
            width = (low + high + 1) // 2
            at = _common(*sums, width)
            if at:
                found, low = (*at, width), width + 1
            else:
                high = width - 1
        if not found:
            break
        d, t, longest = found
        tiles.append(found)
        doc[d:d + longest] = spare + np.uint64(1)
        item[t:t + longest] = spare + np.uint64(2)
    return tiles


def _reach(ids: np.ndarray, other: np.ndarray, width: int) -> int:
    """How many tokens stand in passages of ``width`` tokens that also occur in the other text."""
    shared = np.flatnonzero(np.isin(_running(ids, width), _running(other, width)))
    return len(np.unique(shared[:, None] + np.arange(width)))


class LeakFinder:
    """Compares texts with one block of test items; sent to the executors as it is."""

    def __init__(self, items: list[tuple[int, str]], min_match: int, min_coverage: float):
        self.min_match, self.min_coverage = min_match, min_coverage
        self.vocabulary: dict[str, int] = {}
        self.items, seeds, owners = [], [], []
        for item_id, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                            for w in TOKEN.findall((text or "").lower())], np.uint64)
            if not len(ids):
                continue
            grams = _running(ids, min(min_match, len(ids)))
            seeds.append(grams)
            owners.append(np.full(len(grams), len(self.items)))
            self.items.append((item_id, ids))
        self.widths = sorted({min(min_match, len(ids)) for _, ids in self.items})
        grams = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(grams, kind="stable")
        self.seeds = grams[order]
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]
        self.known = np.zeros(1 << _BITS, bool)
        self.known[self.seeds >> np.uint64(64 - _BITS)] = True

    def leaks(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item id, item tokens, covered tokens, tiles)`` for every item leaked into the text."""
        number = self.vocabulary.get
        ids = np.array([number(w, 0) for w in TOKEN.findall((text or "").lower())], np.uint64)
        found = set()
        for width in self.widths:
            grams = _running(ids, width)
            grams = np.unique(grams[self.known[grams >> np.uint64(64 - _BITS)]])
            left = np.searchsorted(self.seeds, grams)
            right = np.searchsorted(self.seeds, grams, side="right")
            for a, b in zip(left[right > left], right[right > left]):
                found.update(self.owners[a:b].tolist())
        out = []
        for k in sorted(found):
            item_id, item = self.items[k]
            width = min(self.min_match, len(item))
            if _reach(item, ids, width) < self.min_coverage * len(item):
                continue
            if width < self.min_match and _reach(ids, item, width) < self.min_coverage * len(ids):
                continue
            tiles = tile(ids, item, width)
            covered = sum(n for _, _, n in tiles)
            if covered >= self.min_coverage * len(item):
                out.append((item_id, len(item), covered, len(tiles)))
        return out

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaks = [], []
            for i, text in enumerate(batch.column("text")):
                for leak in self.leaks(text.as_py()):
                    rows.append(i)
                    leaks.append(leak)
            columns = list(zip(*leaks)) or [()] * 4
            yield pa.record_batch(
                [batch.column("who").take(pa.array(rows, pa.int64())),
                 batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *[pa.array(c, pa.int64()) for c in columns]],
                ["who", "doc_id", "item_id", "item_tokens", "covered_tokens", "tiles"])


def _leaks(docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float,
           block_bytes: int) -> DataFrame:
    texts = docs.select(row_identity(F.col("doc_id"), F.col("text")).alias("who"), "doc_id", "text")
    items = only_columns(benchmark, "item_id", "text").where(F.col("text").isNotNull()).distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        finder = LeakFinder(sorted((r[0], r[1]) for r in part if r[0] is not None)
                            + [(None, r[1]) for r in part if r[0] is None], min_match, min_coverage)
        found = texts.mapInArrow(
            finder, "who struct<doc:bigint,hash:bigint>, doc_id bigint, item_id bigint, item_tokens bigint, "
                    "covered_tokens bigint, tiles bigint")
        out = found if out is None else out.unionAll(found)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
               min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document row and test item leaked into it, with the share of the item covered.

    Tokens are runs of word characters without regard to case. Items shorter than ``min_match``
    tokens are common phrases: they must occur whole and make up ``min_coverage`` of the text too. Null and empty items and texts match nothing. Repeated document rows are
    all reported. Test items are compared in blocks of about ``block_bytes``, each sent to the
    executors and held against every whole text.
    """
    return _leaks(docs, benchmark, min_match, min_coverage, block_bytes).select(
        "doc_id", "item_id", "item_tokens", "covered_tokens", "tiles",
        (F.col("covered_tokens") / F.col("item_tokens")).alias("coverage"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the rows into which a test item leaked; all columns stay."""
    leaked = materialise(_leaks(docs, benchmark, min_match, min_coverage, BLOCK_BYTES)
                         .select(F.col("who").alias("leaked")).distinct(), "leaked-documents")
    side = F.broadcast(leaked) if small_enough(leaked, 32) else leaked
    rows = docs.select(F.struct("*").alias("doc"), row_identity(F.col("doc_id"), F.col("text")).alias("who"))
    return rows.join(side, F.col("who") == F.col("leaked"), "left_anti").select("doc.*")
