"""Compresses vectors into short codes: one codebook index for each part of the vector.

Every part of a vector is replaced by the nearest entry of that part's codebook. The nearest entry is found
in a tree over the entries (a geometric near-neighbour access tree): a few entries are split points, every
other entry belongs to its nearest split point, and each split point knows how near and how far each group
lies from it. The triangle inequality then rules out whole groups. Distances are whole numbers, so ties are
settled exactly; bounds are rounded outwards and rule a group out only if it is strictly farther.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, small_enough

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
# Scaled components saturate here, so that squared distances of up to 2,048 components fit 64 bits.
LIMIT = 1 << 25
_SPLITS = 8
_SALTS = 32


class EntryTree:
    """Exact nearest entries of a codebook part, ties to the lower index."""

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None):
        self.entries = entries
        self.index = np.arange(len(entries)) if index is None else index
        self.groups: list[EntryTree] = []
        if len(self.index) <= _SPLITS:
            self.splits = self.index
            return
        self.splits = self._spread(min(_SPLITS, len(self.index)))
        rest = np.setdiff1d(self.index, self.splits)
        squares = _squares(entries[rest], entries[self.splits])
        owner = squares.argmin(1)
        low, high = [], []
        for k in range(len(self.splits)):
            mine = owner == k
            if not mine.any():
                continue
            far = np.sqrt(squares[mine].astype(float))
            low.append(_down(far.min(0)))
            high.append(_up(far.max(0)))
            members = rest[mine]
            # a group without its own split points always shrinks, so the tree ends
            self.groups.append(EntryTree(entries, members))
        self.low, self.high = np.array(low), np.array(high)

    def _spread(self, count: int) -> np.ndarray:
        """Split points far from one another: each is the entry farthest from those chosen before."""
        chosen = [int(self.index[0])]
        nearest = _squares(self.entries[self.index], self.entries[chosen])[:, 0]
        while len(chosen) < count:
            free = ~np.isin(self.index, chosen)
            chosen.append(int(self.index[np.where(free, nearest, -1).argmax()]))
            nearest = np.minimum(nearest, _squares(self.entries[self.index], self.entries[chosen[-1:]])[:, 0])
        return np.sort(np.array(chosen))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each query and the squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        which = np.full(len(queries), len(self.entries))
        self._search(queries, np.arange(len(queries)), best, which)
        return which, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, which: np.ndarray) -> None:
        squares = _squares(queries[rows], self.entries[self.splits])
        place = squares.argmin(1)
        found, entry = squares[np.arange(len(rows)), place], self.splits[place]
        better = (found < best[rows]) | ((found == best[rows]) & (entry < which[rows]))
        best[rows[better]], which[rows[better]] = found[better], entry[better]
        if not self.groups:
            return
        distance = np.sqrt(squares.astype(float))
        above, below = _up(distance), _down(distance)
        for k, group in enumerate(self.groups):
            reach = _up(np.sqrt(best[rows].astype(float)))[:, None]
            # every member is at least this far away; equal distances stay in, since the index may be lower
            out = (_down(below - self.high[k]) > reach) | (_down(self.low[k] - above) > reach)
            left = rows[~out.any(1)]
            if len(left):
                group._search(queries, left, best, which)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to the few rows of ``b``, in whole numbers."""
    total = np.zeros((len(a), len(b)), np.int64)
    for c in range(a.shape[1]):
        step = a[:, c, None] - b[None, :, c]
        total += step * step
    return total


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(np.nextafter(x, np.inf), np.inf)


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(np.nextafter(x, -np.inf), -np.inf)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assign(vectors: np.ndarray, trees: list[EntryTree]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of every vector's parts."""
    size = vectors.shape[1] // len(trees)
    found = [tree.nearest(vectors[:, p * size:(p + 1) * size]) for p, tree in enumerate(trees)]
    return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _cell_sums(codebooks: np.ndarray):
    """Sums and counts of the parts nearest to each entry, over a whole partition."""
    parts, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), parts * size)
            codes, _ = _assign(vectors, trees)
            for p in range(parts):
                order = np.argsort(codes[:, p], kind="stable")
                cells, first, often = np.unique(codes[order, p], return_index=True, return_counts=True)
                if len(cells):
                    sums[p * entries + cells] += np.add.reduceat(vectors[order, p * size:(p + 1) * size], first, 0)
                    counts[p * entries + cells] += often
        cell = np.repeat(np.flatnonzero(counts), size)
        place = np.tile(np.arange(size), len(cell) // size)
        yield pa.record_batch([pa.array(cell, pa.int64()), pa.array(place, pa.int64()), pa.array(sums[cell, place], pa.int64()),
                               pa.array(counts[cell], pa.int64())], ["cell", "place", "total", "n"])
    return run


def _encode(codebooks: np.ndarray):
    parts, _, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        for batch in batches:
            codes, errors = _assign(_matrix(batch.column("vector"), parts * size), trees)
            digits = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(digits, pa.string()),
                                   pa.array(errors.sum(1), pa.int64())], ["vec_id", "label", "code", "error"])
    return run


def whole_vectors(vectors: DataFrame, vector: str, parts: int) -> tuple[DataFrame, int]:
    """Rows whose vector is complete, as whole numbers, and their length.

    The length is that of the complete vector with the lowest id that divides into ``parts``; vectors of
    another length are left out, like null ones and those with a null, NaN or infinite component.
    """
    value = F.col(vector)
    whole = F.transform(value, lambda x: F.floor(F.greatest(F.lit(float(-LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * SCALE))))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(value.isNotNull() & usable & (F.size(value) > 0) & (F.size(value) % parts == 0)).select(
        "vec_id", "label", whole.alias("vector"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("n")).head()
    width = first.n if first else 0
    return kept.where(F.size("vector") == width), width


def learn_codebooks(kept: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of shape (parts, entries, width / parts), improved from the vectors with the lowest ids.

    Each round sends one row per partition, entry and component to the aggregate; the driver sees the
    codebooks only.
    """
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    size = width // parts
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        cells = kept.select("vector").mapInArrow(_cell_sums(books), "cell long, place long, total long, n long").groupBy(
            "cell", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        books = books.copy()
        for r in cells:
            books[r.cell // len(start), r.cell % len(start), r.place] = r.total // r.n
    return books


def _same_label(label: Column) -> Column:
    """A never-null text for a label; null has its own."""
    return F.coalesce(F.concat(F.lit("="), label.cast("string")), F.lit(""))


def encode_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every complete vector.

    ``code`` holds two hexadecimal digits per part (so ``entries`` is 256 at most), ``error`` the squared
    distance between the vector and its code in steps of 1/256, and ``label_error`` its sum over all vectors
    with the same label, null labels together. Incomplete vectors are left out (see ``whole_vectors``);
    components beyond 131,072 count as that. Repeated rows are coded each; an empty table gives an empty one.
    """
    complete, width = whole_vectors(vectors, vector, parts)
    if not width:
        return complete.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                               F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    kept = materialise(complete, "whole-vectors")
    books = learn_codebooks(kept, width, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    label_type = dict(kept.dtypes)["label"]
    coded = materialise(kept.mapInArrow(_encode(books), f"vec_id bigint, label {label_type}, code string, error bigint")
                        .withColumn("same", _same_label(F.col("label"))), "vector-codes")
    totals = materialise(coded.groupBy("same").agg(F.sum("error").alias("label_error")), "label-errors")
    if small_enough(totals, 64):
        joined = coded.join(F.broadcast(totals), "same")
    else:
        # one label may hold a third of all vectors, so its rows are dealt over several keys
        joined = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(_SALTS))).join(
            totals.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long")))), ["same", "salt"])
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
