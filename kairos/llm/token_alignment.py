"""Aligns the tokens of two tokenizers over the same texts and counts which tokens end together.

Each text is tokenised whole by both tokenizers. Where both have a token that starts with a space at the
same byte, the text is cut, so that only short windows of tokens are left between the cuts. A window's
alignment depends on its token ids alone, and words recur, so most windows are looked up, not computed.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, small_enough
from kairos.llm.hashing import in_slices

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of blanks from this length on overflow the stack of the faster encoder.
_LONG_BLANK = re.compile(r"\s{5000}")
# A worker forgets its windows beyond this number and learns them anew.
MAX_WINDOWS = 200_000

LINKS = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int32())]))
ROW = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                 ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("links", LINKS)])


def _byte_alphabet() -> dict[str, int]:
    """Byte behind each character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Bytes of every token id, their lengths, and whether they start with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens], bool)

    def spells(self, ids: tuple[int, ...], raw: bytes) -> bool:
        return b"".join([self.tokens[i] for i in ids]) == raw


class ByteTokenizer(Vocabulary):
    """Byte-level BPE read from a tokenizer's JSON file; special tokens inside a text are plain text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._slow = Tokenizer.from_file(path)
        self._slow.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]["vocab"]
        special = {t.content for t in self._slow.get_added_tokens_decoder().values()}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model.items() if token not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(model.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)

    def encode(self, text: str) -> tuple[int, ...]:
        if _LONG_BLANK.search(text):
            return tuple(self._slow.encode(text, add_special_tokens=False).ids)
        return tuple(self._fast.encode_ordinary(text))


class PieceTokenizer(Vocabulary):
    """Sentence pieces with byte fallback; the model itself puts a space before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        super().__init__([bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(pieces)])

    def encode(self, text: str) -> tuple[int, ...]:
        return tuple(self._model.encode(text))


def align_window(a: tuple[int, ...], b: tuple[int, ...], size_a: list[int], size_b: list[int]) -> tuple[str, tuple[int, ...]]:
    """Groups of two token runs over the same bytes, as text, and the pairs of ids that end together.

    ``size_a`` and ``size_b`` give the bytes of each token id.
    """
    groups, links, i, j, from_a, from_b = [], [], 0, 0, 0, 0
    ahead = size_a[a[0]] - size_b[b[0]]
    while True:
        if ahead < 0:
            i += 1
            ahead += size_a[a[i]]
        elif ahead > 0:
            j += 1
            ahead -= size_b[b[j]]
        else:
            x, y = a[i], b[j]
            if i == from_a and j == from_b:
                groups.append(f"{x}|{y}")
            else:
                groups.append(f"{','.join(map(str, a[from_a:i + 1]))}|{','.join(map(str, b[from_b:j + 1]))}")
            links.append(x << 32 | y)
            i, j = i + 1, j + 1
            if i == len(a):
                return ";".join(groups), tuple(links)
            from_a, from_b, ahead = i, j, size_a[a[i]] - size_b[b[j]]


class Aligner:
    """Aligns texts under two tokenizers and remembers the windows it has seen."""

    def __init__(self, a: Vocabulary, b: Vocabulary, max_windows: int = MAX_WINDOWS):
        self.a, self.b, self.max_windows, self.windows = a, b, max_windows, {}
        self.sizes = a.lengths.tolist(), b.lengths.tolist()

    def cuts(self, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[list[int], list[int]]:
        """Token positions in both runs where tokens that start with a space begin at the same byte, and both ends."""
        at_a, at_b = np.flatnonzero(self.a.spaced[ids_a]), np.flatnonzero(self.b.spaced[ids_b])
        long_a, long_b = self.a.lengths[ids_a], self.b.lengths[ids_b]
        begin_a, begin_b = (np.cumsum(long_a) - long_a)[at_a], (np.cumsum(long_b) - long_b)[at_b]
        marked = np.zeros((2, long_a.sum() + 1), bool)
        marked[0, begin_a], marked[1, begin_b] = True, True
        return [*at_a[marked[1, begin_a]].tolist(), len(ids_a)], [*at_b[marked[0, begin_b]].tolist(), len(ids_b)]

    def align(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        """Token counts, groups and linked pairs of a whole text; None where a tokenizer does not keep its bytes."""
        spaced = " " + text
        a, b, raw = self.a.encode(spaced), self.b.encode(text), spaced.encode()
        if not (self.a.spells(a, raw) and self.b.spells(b, raw)):
            return None
        ids_a, ids_b = np.array(a, np.uint32), np.array(b, np.uint32)
        # a window's key is its ids, packed into bytes; the top bit tells the second tokenizer's from the first's
        packed_a, packed_b = ids_a.tobytes(), (ids_b | np.uint32(1 << 31)).tobytes()
        found, i, j, get = [], 0, 0, self.windows.get
        for k, m in zip(*self.cuts(ids_a, ids_b)):
            if k == i:
                continue
            key = packed_a[4 * i:4 * k] + packed_b[4 * j:4 * m]
            window = get(key)
            if window is None:
                if len(self.windows) >= self.max_windows:
                    self.windows.clear()
                groups, links = align_window(a[i:k], b[j:m], *self.sizes)
                window = self.windows[key] = groups, np.array(links, np.int64).tobytes()
            found.append(window)
            i, j = k, m
        pairs = np.frombuffer(b"".join([w[1] for w in found]), np.int64)
        return len(a), len(b), ";".join([w[0] for w in found]), pairs


@cache
def _aligner(folder: str) -> Aligner:
    """One aligner per worker process, so that later tasks start with its vocabularies and windows."""
    return Aligner(ByteTokenizer(os.path.join(folder, BYTE_MODEL)), PieceTokenizer(os.path.join(folder, PIECE_MODEL)))


def _align_batches(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(folder)
        # windows form no cycles, and searching hundreds of thousands of them for some takes a tenth of the time
        gc.disable()
        for batch in batches:
            texts = (v.as_py() or "" for v in batch.column("text"))
            for start, part in in_slices(texts, 1 << 21):
                rows, pairs, times, sizes = [], [], [], [0]
                for text in part:
                    result = aligner.align(text) if text else None
                    n_a, n_b, groups, links = result or (0, 0, "", np.zeros(0, np.int64))
                    different, often = np.unique(links, return_counts=True)
                    rows.append((n_a, n_b, len(links), hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
                    pairs.append(different)
                    times.append(often)
                    sizes.append(len(different))
                n_a, n_b, n_links, digests = zip(*rows)
                entries = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(pairs), pa.int64()), pa.array(np.concatenate(times), pa.int32())], fields=list(LINKS.value_type))
                yield pa.record_batch([
                    batch.column("doc_id").slice(start, len(part)), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                    pa.array(n_links, pa.int64()), pa.array(n_links, pa.int64()), pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), entries).cast(LINKS)], schema=ROW)
    return run


def align_tokenizers(docs: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Alignment of every row of ``docs`` and the table of linked token pairs.

    ``folder`` holds the two tokenizers on every machine; the environment variable TOKENIZER_DIR names it by
    default. The first table has one row per document: ``doc_id``, token counts ``n_a`` and ``n_b``,
    ``n_groups`` (shortest runs of tokens over the same bytes), ``n_links`` (pairs of tokens that end
    together, one per group), ``n_best`` (links whose pair is the most frequent one of its second token in
    the whole corpus, ties included), ``count_sum`` (corpus counts of the pairs, summed over the links) and
    ``groups_sha256``. The second table holds ``a``, ``b``, ``count`` and ``best`` of every pair.

    A null or empty text, or one whose bytes a tokenizer changes, has no tokens: zeros and an empty digest.
    Repeated rows each count. Other columns are ignored. Empty tables give empty tables.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = materialise(docs.select("doc_id", "text").mapInArrow(
        _align_batches(folder), "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "links array<struct<pair:bigint,times:int>>").withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    counts = materialise(counts.withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)), "linked-pairs")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = materialise(counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")),
                        "token-pairs")
    side = F.broadcast(pairs) if small_enough(pairs, 17) else pairs
    sums = links.join(side, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    per_document = aligned.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
    return per_document, pairs.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"),
                                      "count", "best")
