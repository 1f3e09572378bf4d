"""Near-duplicate join of texts by the Jaccard similarity of their word shingles.

Texts that agree in a band of MinHash values are candidates. Within a group of connected candidates,
pairs are compared by further MinHash values, a few at a time: once the posterior probability that a
pair reaches the threshold is below the tolerance, it is dropped. The remaining pairs are counted
exactly on their shingle sets. Large groups are compared block by block, and a task returns one row per
text with its number of links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, small_enough
from kairos.llm.components import connected_components
from kairos.llm.hashing import in_slices, mix, shingles

WIDTH = 5
THRESHOLD = 0.8
TOLERANCE = 1e-7
BANDS, ROWS = 48, 6
STEP, STEPS = 16, 4
BLOCK_BYTES = 4 << 20

_random = np.random.default_rng(5)
_BAND_MUL = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_ADD = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_TEST_MUL = _random.integers(0, 1 << 31, STEP * STEPS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TEST_ADD = _random.integers(0, 1 << 32, STEP * STEPS, dtype=np.uint32)


def min_hashes(marks: np.ndarray, starts: np.ndarray, mul: np.ndarray, add: np.ndarray) -> np.ndarray:
    """One row of minima for each text; its shingles begin at ``starts``."""
    low = (marks >> np.uint64(32)).astype(np.uint32)
    out, work = np.empty((len(mul), len(starts)), np.uint32), np.empty_like(low)
    for k in range(len(mul)):
        np.multiply(low, mul[k], out=work)
        np.add(work, add[k], out=work)
        np.minimum.reduceat(work, starts, out=out[k])
    return out.T


def _bands(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Band keys of every text with words; exact copies inside a partition are described once."""
    seen: set[int] = set()
    for batch in batches:
        ids = batch.column("text_id").to_pylist()
        fresh = [i for i, t in enumerate(ids) if not (t in seen or seen.add(t))]
        column = batch.column("text")
        texts = ((column[i].as_py() or "").encode("utf-8", "replace") for i in fresh)
        for start, part in in_slices(texts):
            marks, of = shingles(part, width)
            if not len(marks):
                continue
            owners, starts = np.unique(of, return_index=True)
            low = min_hashes(marks, starts, _BAND_MUL, _BAND_ADD).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(owners), 1))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, :, k])
            text_ids = np.array([ids[fresh[start + i]] for i in owners], np.int64)
            yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(text_ids, BANDS))],
                                  ["band", "text_id"])


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """Per step, the matches among all values so far below which a pair is dropped.

    With a uniform prior, the similarity given m of n matches is Beta(m + 1, n - m + 1); it reaches the
    threshold with the probability that n + 1 trials at the threshold succeed at most m times.
    """
    out = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        odds = np.cumsum([comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(n + 1)])
        out.append(int(np.searchsorted(odds, tolerance)))
    return out


class BlockJoin:
    """Compares the texts of one pair of blocks, or of several small groups."""

    def __init__(self, width: int, threshold: float, tolerance: float):
        self.width, self.threshold = width, threshold
        self.fewest = fewest_matches(threshold, tolerance)

    def links(self, texts: list[bytes], side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of links of each text, and the smallest number it is linked to, itself included.

        ``side`` is 0 for all texts of one block; of two blocks, only pairs across them count.
        """
        sets, tests = [], []
        for _, part in in_slices(texts):
            marks, of = shingles(part, self.width)
            owners, starts = np.unique(of, return_index=True)
            found = {o: np.unique(m) for o, m in zip(owners.tolist(), np.split(marks, starts[1:]))} if len(marks) else {}
            sets += [found.get(i, np.zeros(0, np.uint64)) for i in range(len(part))]
            low = np.zeros((len(part), STEP * STEPS), np.uint32)
            if len(marks):
                low[owners] = min_hashes(marks, starts, _TEST_MUL, _TEST_ADD)
            tests.append(low)
        low, sizes = np.vstack(tests), np.array([len(s) for s in sets])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(names) + 1, np.uint8)
        n = len(texts)
        count, root = np.zeros(n, np.int64), np.arange(n)

        def top(i):
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i
        across = side.any()
        for i in range(n - 1):
            others = np.arange(i + 1, n)
            if across:
                others = others[side[others] != side[i]]
            smaller = np.minimum(sizes[others], sizes[i])
            others = others[(smaller > 0) & (smaller >= self.threshold * np.maximum(sizes[others], sizes[i]) - 1e-9)]
            matches = np.zeros(len(others), np.int64)
            for k, least in enumerate(self.fewest):
                if not len(others):
                    break
                columns = slice(k * STEP, (k + 1) * STEP)
                matches = matches + (low[others, columns] == low[i, columns]).sum(1)
                others, matches = others[matches >= least], matches[matches >= least]
            if not len(others):
                continue
            own = numbers[offsets[i]:offsets[i + 1]]
            marked[own] = 1
            common = np.array([marked[numbers[offsets[j]:offsets[j + 1]]].sum(dtype=np.int64) for j in others])
            marked[own] = 0
            others = others[common >= self.threshold * (sizes[i] + sizes[others] - common) - 1e-9]
            count[i] += len(others)
            count[others] += 1
            for j in others:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
        return count, np.array([top(i) for i in range(n)])

    def compare(self, table: pa.Table) -> pa.Table:
        table = table.sort_by([("grp", "ascending"), ("text_id", "ascending")])
        group, ids = table["grp"].to_numpy(), table["text_id"].to_numpy()
        blocks = (table["block"].to_numpy() != table["low"].to_numpy()).astype(np.int8)
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        counts, roots = np.zeros(len(ids), np.int64), ids.copy()
        for a, b in zip(edges, edges[1:]):
            texts = [t.as_py().encode("utf-8", "replace") for t in table["text"].slice(a, b - a)]
            counts[a:b], root = self.links(texts, blocks[a:b])
            roots[a:b] = ids[a:b][root]
        return pa.table({"text_id": ids, "n_links": counts, "root": roots})


def similar_texts(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD,
                  tolerance: float = TOLERANCE, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Links per text and the links themselves, thinned to what connects each group.

    ``docs`` has columns ``text_id`` and ``text``.
    """
    spark = docs.sparkSession
    bands = materialise(docs.where("text is not null").mapInArrow(lambda b: _bands(b, width), "band bigint, text_id bigint"), "bands")
    shared = materialise(bands.groupBy("band").agg(F.min("text_id").alias("a"), F.max("text_id").alias("z"))
                         .where("a < z").select("band", "a"), "shared-bands")
    groups = connected_components(bands.join(shared, "band").select("a", F.col("text_id").alias("b")))
    groups = materialise(groups.select(F.col("node").alias("text_id"), F.col("root").alias("grp")), "candidate-groups")
    members = docs.join(F.broadcast(groups) if small_enough(groups, 40) else groups, "text_id")
    members = materialise(members.groupBy("text_id", "grp").agg(F.first("text").alias("text")), "candidates")
    sizes = members.groupBy("grp").agg(F.sum(F.octet_length("text") + 200).alias("bytes")).withColumn(
        "blocks", F.ceil(F.col("bytes") / block_bytes))
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    bins = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(3 * total // block_bytes) + 1)
    placed = members.join(sizes.select("grp", "blocks"), "grp").withColumn(
        "block", F.pmod(F.xxhash64("text_id"), F.col("blocks")))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "text_id", "grp", "text", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("grp"), F.lit(bins))).otherwise(F.col("grp")).alias("bin"),
        (F.col("blocks") == 1).alias("whole"))
    join = BlockJoin(width, threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        return join.compare(table)
    key = ["whole", "bin", "low", "high"]
    compared = materialise(pairs.repartition(bins, *key).groupBy(*key).applyInArrow(
        compare, "text_id bigint, n_links bigint, root bigint"), "compared")
    return (compared.groupBy("text_id").agg(F.sum("n_links").alias("n_links")).where("n_links > 0"),
            compared.where("text_id != root").select(F.col("text_id").alias("a"), F.col("root").alias("b")))


def _named(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))


def classify_texts(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """One row per distinct text: the smallest text of its class (``root``), ids, copies and links."""
    named = _named(docs)
    counts, links = similar_texts(named.select("text_id", "text"), width, threshold)
    classes = materialise(connected_components(links).select(F.col("node").alias("text_id"), "root"), "classes")
    ids = materialise(named.groupBy("text_id").agg(F.min("doc_id").alias("text_class"), F.count("*").alias("n_copies")),
                      "text-ids")
    joined = ids.join(classes, "text_id", "left").join(counts, "text_id", "left").withColumn(
        "root", F.coalesce("root", "text_id"))
    lowest = joined.groupBy("root").agg(F.min("text_class").alias("class_id"))
    return materialise(joined.join(lowest, "root").select(
        "text_id", "root", "class_id", "text_class", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "n_copies"), "texts")


def find_near_duplicates(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its class of near-duplicates and the number of its links.

    Two texts are linked when the sets of their ``width``-word shingles have a Jaccard similarity of
    ``threshold`` or more; words are split at blanks and compared as they are. ``class_id`` is the
    smallest document id among all that are connected by links or equal text, ``text_class`` the smallest
    with the very same text, ``n_copies`` their number, and ``n_links`` the number of different texts
    linked to this one. Texts without words are linked to nothing; null and empty texts are one text.
    Texts shorter than a shingle are linked when all their words agree. Repeated rows stay. Rows without
    an id are classified too, but name a class only when all its rows lack one.
    """
    texts = classify_texts(docs, width, threshold)
    return _named(docs).select("doc_id", "text_id").join(texts, "text_id").drop("text_id", "root")


def keep_one_per_class(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, that with the smallest id.

    All columns stay. Rows without an id stand behind all others; of repeated rows one is kept.
    """
    texts = classify_texts(docs, width, threshold).select("text_id", "root")
    rows = _named(docs).groupBy("doc_id", "text_id").agg(F.count("*").alias("n")).join(texts, "text_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    best = rows.groupBy("root").agg(F.min(order).alias("best"))
    changes = materialise(rows.join(best, "root").withColumn("keep", order.eqNullSafe(F.col("best")))
                          .where("not keep or n > 1")
                          .select(F.col("doc_id").alias("id"), F.col("text_id").alias("of"), "keep"), "dropped-documents")
    side = F.broadcast(changes) if small_enough(changes, 40) else changes
    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")).join(
        side, (F.col("text_id") == F.col("of")) & F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    repeated = marked.where("keep").select("doc.*", F.col("text_id").alias("_text")).dropDuplicates(["doc_id", "_text"])
    return marked.where("keep is null").select("doc.*").unionByName(repeated.drop("_text"))
