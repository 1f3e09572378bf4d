"""Removal of byte passages that occur more than once, by bucketed suffix sorting.

Two equal strings of ``length`` bytes, wherever they start, have a pair of aligned positions in a
difference cover. So a sparse sample of positions is enough to find where repeats can be:

1. The blocks at the cover positions of all texts are ranked; blocks that tie mark candidate suffixes.
2. Only the candidate suffixes are dealt into buckets. Each bucket is sorted on its own by the
   fingerprint of the suffix's first ``length`` bytes, and equal neighbours are repeats.

Both steps move packed arrays of fingerprints, one per task and bucket, never the texts, and hold one
bucket in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, small_enough
from kairos.llm.hashing import BYTE, in_slices, mix, powers

LENGTH = 400
ORDER = 13
UNIT_ENTRIES = 1 << 20
BUCKET_ENTRIES = 1 << 20


def difference_cover(order: int) -> tuple[int, np.ndarray]:
    """Modulus ``order**2 + order + 1`` and ``order + 1`` residues whose differences are all residues.

    They are the zeros of a linear recurrence of degree three over the integers modulo a prime.
    """
    modulus = order * order + order + 1
    for a, b, c in product(range(order), range(order), range(1, order)):
        s = [0, 0, 1]
        while len(s) < modulus:
            s.append((a * s[-1] + b * s[-2] + c * s[-3]) % order)
        zeros = np.flatnonzero(np.array(s) == 0)
        if len(zeros) == order + 1 and len(np.unique((zeros[:, None] - zeros) % modulus)) == modulus:
            return modulus, zeros
    raise ValueError("the order must be a prime")


MODULUS, COVER = difference_cover(ORDER)


def cover_positions(n: int) -> np.ndarray:
    """All positions below ``n`` in the cover, in order."""
    at = (np.arange(n // MODULUS + 1)[:, None] * MODULUS + COVER).ravel()
    return at[:np.searchsorted(at, n)]


def block_hashes(raw: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the ``length`` bytes from each start."""
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE[raw] * up[:-1], out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * down[starts])


_PACKED = "unit bigint, bucket bigint, data binary"


def _packed(units: list, buckets: list, data: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(units, pa.int64()), pa.array(buckets, pa.int64()), pa.array(data, pa.binary())],
                           ["unit", "bucket", "data"])


class Dealer:
    """Deals fingerprints of many texts into buckets, packed per unit of work.

    ``choose`` gives the segments ``(first, positions)`` of a row. A unit's layout, the text, first
    position and number of entries of each segment, travels as a row of its own with a negative bucket.
    """

    def __init__(self, choose: Callable, length: int, buckets: int, kept: str):
        self.choose, self.length, self.buckets, self.kept = choose, length, buckets, kept

    def _flush(self, unit: int, layout: list, hashes: list) -> pa.RecordBatch:
        values = np.concatenate(hashes)
        bucket = (values & np.uint64(0xFFFFFFFF)) % np.uint64(self.buckets)
        order = np.argsort(bucket.astype(np.uint32), kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        keys = (values >> np.uint64(32)).astype(np.uint32) if self.kept == "u4" else values
        data = [np.array(layout, np.int64).tobytes()]
        for part in np.split(order, starts[1:]):
            # the entry numbers ascend, so their upper halves compress to nothing
            data.append(keys[part].tobytes() + (part & 0xFFFF).astype("u2").tobytes() + (part >> 16).astype("u2").tobytes())
        return _packed([unit] * len(data), [-1 - unit, *names.astype(np.int64).tolist()], data)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        unit, seen = (context.partitionId() if context else 0) << 32, set()
        layout, hashes, size = [], [], 0
        for batch in batches:
            rows = []
            for i, text_id in enumerate(batch.column("text_id").to_pylist()):
                if text_id not in seen:
                    seen.add(text_id)
                    rows.append(i)
            column = batch.column("text")
            texts = (column[i].as_py().encode("utf-8", "replace") for i in rows)
            for start, part in in_slices(texts):
                raw, offset, at = np.frombuffer(b"".join(part), np.uint8), 0, []
                for i, text in enumerate(part):
                    row = rows[start + i]
                    for first, positions in self.choose(batch, row, len(text)):
                        if len(positions):
                            layout.append((batch.column("text_id")[row].as_py(), first, len(positions)))
                            at.append(positions + offset)
                    offset += len(text)
                if at:
                    hashes.append(block_hashes(raw, np.concatenate(at), self.length))
                    size += len(hashes[-1])
                if size >= UNIT_ENTRIES:
                    yield self._flush(unit, layout, hashes)
                    unit, layout, hashes, size = unit + 1, [], [], 0
        if size:
            yield self._flush(unit, layout, hashes)


def _ties(table: pa.Table, kept: str) -> pa.Table:
    """Sort one bucket; per unit the numbers of the entries that equal another entry."""
    bucket = table["bucket"][0].as_py()
    if bucket < 0:
        return table
    width = np.dtype(kept).itemsize
    keys, entries = [], []
    for data in table["data"]:
        raw = data.as_buffer()
        n = raw.size // (width + 4)
        keys.append(np.frombuffer(raw, kept, n))
        halves = np.frombuffer(raw, "u2", 2 * n, width * n)
        entries.append(halves[:n].astype("u4") | halves[n:].astype("u4") << 16)
    values = np.concatenate(keys)
    order = np.argsort(values)
    equal = values[order][1:] == values[order][:-1]
    tied = np.zeros(len(values), bool)
    tied[order[1:][equal]] = True
    tied[order[:-1][equal]] = True
    marks = np.split(tied, np.cumsum([len(k) for k in keys])[:-1])
    found = [(u, e[m].tobytes()) for u, e, m in zip(table["unit"].to_pylist(), entries, marks) if m.any()]
    batch = _packed([u for u, _ in found], [bucket] * len(found), [d for _, d in found])
    return pa.Table.from_batches([batch])


def _runs(starts: np.ndarray, before: int, after: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the stretches ``[start - before, start + after)``, cut at 0 and ``top``."""
    low, high = np.maximum(starts - before, 0), np.minimum(starts + after, top)
    new = np.concatenate([[True], low[1:] > high[:-1]])
    return low[new], high[np.concatenate([new[1:], [True]])]


def repeated_stretches(texts: DataFrame, choose: Callable, place: Callable, entries: int, length: int,
                       kept: str, before: int, after: int) -> DataFrame:
    """Per text the merged stretches around its positions whose ``length`` bytes occur elsewhere too."""
    buckets = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), entries // BUCKET_ENTRIES + 1)

    def ties(table: pa.Table) -> pa.Table:
        return _ties(table, kept)

    def resolve(table: pa.Table) -> pa.Table:
        """From the entry numbers of one unit back to texts and positions."""
        numbers, layout = [], None
        for bucket, data in zip(table["bucket"].to_pylist(), table["data"]):
            if bucket < 0:
                layout = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, 3)
            else:
                numbers.append(np.frombuffer(data.as_buffer(), "u4"))
        ids, lows, highs = [], [], []
        if numbers:
            entry = np.sort(np.concatenate(numbers)).astype(np.int64)
            ends = np.cumsum(layout[:, 2])
            segment = np.searchsorted(ends, entry, side="right")
            position = place(layout[segment, 1], entry - (ends - layout[:, 2])[segment])
            owner = layout[segment, 0]
            cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1
            for at, text_id in zip(np.split(position, cuts), owner[np.concatenate([[0], cuts])].tolist()):
                low, high = _runs(at, before, after, np.iinfo(np.int64).max)
                ids.append(text_id)
                lows.append(low)
                highs.append(high)
        many = pa.list_(pa.int64())
        return pa.table([pa.array(ids, pa.int64()), pa.array(lows, many), pa.array(highs, many)],
                        ["text_id", "low", "high"])

    dealt = texts.mapInArrow(Dealer(choose, length, buckets, kept), _PACKED)
    tied = dealt.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(ties, _PACKED)
    return tied.groupBy("unit").applyInArrow(resolve, "text_id bigint, low array<bigint>, high array<bigint>")


def find_repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per distinct text with repeats: the merged byte runs ``[low, high)`` that repeated strings cover.

    ``texts`` has columns ``text_id``, equal for equal texts, and ``text``. Exact copies are held against
    each other by their id alone; here they count as one text.
    """
    if length <= MODULUS:
        raise ValueError(f"length must exceed the modulus of the cover, {MODULUS}")
    block = length - MODULUS + 1
    long = texts.where(F.octet_length("text") >= length)
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def samples(batch: pa.RecordBatch, row: int, n: int) -> list:
        return [(0, cover_positions(n - block + 1))]

    def sample_place(first: np.ndarray, number: np.ndarray) -> np.ndarray:
        return number // len(COVER) * MODULUS + COVER[number % len(COVER)]

    near = repeated_stretches(long, samples, sample_place, total * len(COVER) // MODULUS, block, "u4",
                              length - block, 1)
    near = materialise(near.groupBy("text_id").agg(F.first(F.struct("low", "high")).alias("r"))
                       .select("text_id", "r.*"), "candidate-suffixes")
    side = F.broadcast(near) if small_enough(near, 100) else near
    candidates = materialise(long.join(side, "text_id").groupBy("text_id").agg(
        F.first(F.struct("text", "low", "high")).alias("r")).select("text_id", "r.*"), "candidate-texts")
    suffixes = candidates.agg(F.coalesce(F.sum(F.aggregate(
        F.zip_with("high", "low", lambda a, b: a - b), F.lit(0).cast("long"), lambda t, n: t + n)), F.lit(0))).first()[0]

    def stretches(batch: pa.RecordBatch, row: int, n: int) -> list:
        ends = zip(batch.column("low")[row].as_py(), batch.column("high")[row].as_py())
        return [(low, np.arange(low, min(high, n - length + 1))) for low, high in ends]

    def place(first: np.ndarray, number: np.ndarray) -> np.ndarray:
        return first + number

    return repeated_stretches(candidates, stretches, place, suffixes, length, "u8", 0, length)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, the removed runs as arrays ``low`` and ``high`` (end exclusive) and
    the remaining bytes ``kept`` for every row. Texts are UTF-8 bytes, null is empty, and no string
    crosses a document. Overlapping occurrences count. Repeats are judged on the input, so all
    occurrences go; a text of ``length`` bytes or more that occurs twice, in repeated rows too, goes whole.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("text_id", F.xxhash64("text"))
    copies = materialise(rows.groupBy("text_id").agg(
        F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("size"), F.min("doc_id").alias("first_id"))
        .where((F.col("n") > 1) & (F.col("size") >= length)), "copies")
    # One copy of each text stands for all: held against each other, copies would make every byte of theirs a candidate.
    first = copies.select("text_id", "first_id", F.lit(True).alias("copied"))
    first = F.broadcast(first) if small_enough(copies, 30) else first
    once = rows.join(first, "text_id", "left").where(F.col("copied").isNull() | F.col("doc_id").eqNullSafe(F.col("first_id")))
    copies = copies.select("text_id", F.array(F.lit(0).cast("long")).alias("low"), F.array("size").alias("high"))
    parts = find_repeated_runs(once.select("text_id", "text"), length).join(copies, "text_id", "left_anti")
    runs = materialise(parts.unionByName(copies), "repeated-runs")
    side = F.broadcast(runs) if small_enough(runs, 100) else runs
    none = F.array().cast("array<bigint>")
    cut = rows.join(side, "text_id", "left").select(
        "doc_id", F.col("text").cast("binary").alias("raw"), F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("low", none).alias("low"), F.coalesce("high", none).alias("high"))
    slices = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), "high"), F.concat("low", F.array("n_bytes")),
                        lambda a, b: F.substring(F.col("raw"), (a + 1).cast("int"), (b - a).cast("int")))
    kept = F.when(F.size("low") == 0, F.col("raw")).otherwise(
        F.aggregate(slices, F.lit(b""), lambda done, part: F.concat(done, part)))
    return cut.select("doc_id", "n_bytes", "low", "high", kept.alias("kept"))
