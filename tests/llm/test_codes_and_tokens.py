"""Vector codes and tokenizer alignment against brute force, and toxicity on held-out documents; odd rows for all."""

import collections
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import kairos.llm.vector_codes as vector_codes
from kairos.llm.token_alignment import BYTE_MODEL, PIECE_MODEL, Aligner, align_tokenizers
from kairos.llm.toxicity import score_toxicity
from kairos.llm.vector_codes import EntryTree, encode_vectors
from sqlcheck import data_root

VECTORS = "vec_id long, embedding array<float>, label int, code string, vector string, same string, salt int"


def plain_codes(rows, parts=16, entries=64):
    kept = [r for r in sorted(rows, key=lambda r: (r.vec_id is None, r.vec_id or 0, r.embedding or []))
            if r.embedding and len(r.embedding) == 32 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    v = np.array([[int(np.floor(256 * np.float64(np.clip(x, -131072, 131072)))) for x in r.embedding] for r in kept], np.int64).reshape(len(kept), parts, -1)
    books = v[:entries].transpose(1, 0, 2).copy()
    distances = lambda: ((v[:, :, None, :] - books[None]) ** 2).sum(-1)
    for _ in range(2):
        codes = distances().argmin(2)
        for p in range(parts):
            for e in set(codes[:, p]):
                books[p, e] = v[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes, errors = distances().argmin(2), distances().min(2).sum(1)
    labels = collections.Counter()
    for r, e in zip(kept, errors):
        labels[r.label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return collections.Counter((r.vec_id, bytes(c.tolist()).hex(), int(e), labels[r.label], digest) for r, c, e in zip(kept, codes, errors))


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    good = [(i, [float(x) for x in np.round(rng.normal(size=32), 1)], int(i % 3) if i % 5 else None) for i in range(300)]
    odd = [(7, good[7][1], 1), (7, good[7][1], 1), (None, good[8][1], None), (900, None, 1), (901, [None] * 32, 1), (902, [float("nan")] * 32, 2),
           (903, [float("inf")] + [0.0] * 31, 2), (904, [], 0), (905, [0.0] * 16, 0), (906, [0.0] * 33, 0), (907, [3e38] + [-0.001] * 31, 5)]
    return spark.createDataFrame([(*r, "x", "x", "x", 1) for r in good + odd], VECTORS)


def test_codes_equal_brute_force(vectors, monkeypatch):
    expected = plain_codes(vectors.collect())
    assert sum(expected.values()) == 304
    assert collections.Counter(map(tuple, encode_vectors(vectors).collect())) == expected
    # labels too many for every executor: the same result from a join over dealt keys
    monkeypatch.setattr(vector_codes, "small_enough", lambda *_: False)
    assert collections.Counter(map(tuple, encode_vectors(vectors).collect())) == expected


def test_codes_of_few_or_no_vectors(vectors):
    few = vectors.where("vec_id < 5 OR vec_id > 899")
    assert collections.Counter(map(tuple, encode_vectors(few).collect())) == plain_codes(few.collect())
    assert encode_vectors(vectors.limit(0)).columns == encode_vectors(few).columns and encode_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_tree_finds_the_lowest_nearest_entry(seed):
    rng = np.random.default_rng(seed)
    size, reach = int(rng.integers(1, 200)), [2, 5, 1000, 1 << 25][seed % 4]
    entries, queries = rng.integers(-reach, reach, (size, 4)), rng.integers(-reach, reach, (500, 4))
    squares = ((queries[:, None] - entries[None]) ** 2).sum(2)
    which, best = EntryTree(entries).nearest(queries)
    assert (which == squares.argmin(1)).all() and (best == squares.min(1)).all()


def plain_alignment(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, BYTE_MODEL)), SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
    a.encode_special_tokens = True
    out, count = [], collections.Counter()
    for r in rows:
        text, links, groups = r.text or "", [], []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text)
        tokens_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(tokens_b) != (" " + text).encode():
            out.append((r.doc_id, 0, 0, [], ""))
            continue
        # the byte-level vocabulary writes one character per byte
        ends_a, ends_b = np.cumsum([len(a.id_to_token(i)) for i in ids_a]).tolist(), np.cumsum([len(t) for t in tokens_b]).tolist()
        from_a = from_b = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
            links.append((ids_a[i - 1], ids_b[j - 1]))
            groups.append(",".join(map(str, ids_a[from_a:i])) + "|" + ",".join(map(str, ids_b[from_b:j])))
            from_a, from_b = i, j
        count.update(links)
        out.append((r.doc_id, len(ids_a), len(ids_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = collections.Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    return collections.Counter((i, n, m, len(ls), len(ls), sum(count[x] == highest[x[1]] for x in ls), sum(count[x] for x in ls), h)
                               for i, n, m, ls, h in out)


TEXTS = [(1, "The quick brown fox, the quick dog."), (1, "The quick brown fox, the quick dog."), (2, None), (3, ""), (None, "no id"), (4, " "),
         (5, "a  b\n\n\tc  "), (6, "<|endoftext|> and </s> <unk>"), (7, "has the mark ▁ itself"), (8, "naïve Straße 漢字 \U0001F600 ½"),
         (9, " " * 6000 + "x"), (10, "word" * 3000), (11, " ".join(f"w{i % 700}" for i in range(20_000))), (12, "\x00 zero")]


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 1, "x", "x") for i, t in TEXTS], "doc_id long, text string, row int, links string, pair string")
    per_document, pairs = align_tokenizers(docs)
    assert collections.Counter(map(tuple, per_document.collect())) == plain_alignment(docs.collect())
    by_b = collections.defaultdict(list)
    for r in pairs.collect():
        by_b[r.b].append(r)
    assert all(r.best == (r["count"] == max(x["count"] for x in rows)) for rows in by_b.values() for r in rows)
    assert [t.count() for t in align_tokenizers(docs.limit(0))] == [0, 0]


def test_forgotten_windows_change_nothing():
    from kairos.llm.token_alignment import ByteTokenizer, PieceTokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a, b = ByteTokenizer(os.path.join(folder, BYTE_MODEL)), PieceTokenizer(os.path.join(folder, PIECE_MODEL))
    text = " ".join(f"word{i % 50} und{i % 7}" for i in range(500))
    few, many = Aligner(a, b, 3).align(text), Aligner(a, b).align(text)
    assert few[:3] == many[:3] and (few[3] == many[3]).all()


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    rows = score_toxicity(docs, labels).join(labels, "doc_id").where("held_out AND quality = 1").collect()
    toxic, clean = [r.predicted for r in rows if r.toxic], [r.predicted for r in rows if not r.toxic]
    assert len(toxic) > 50 and sum(toxic) >= 0.93 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_toxicity_of_odd_rows(spark):
    texts = [(i, t, "x", 1) for i, t in TEXTS]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic string, score int")
    labels = spark.createDataFrame([(1, None, 1), (1, None, 0), (None, None, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == 0 for r in rows)
    assert score_toxicity(docs.limit(0), labels).count() == 0
    # made-up insults in two of five texts; the others are harmless
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 < 2, "you grobnik smerdolt again").otherwise("have a good day").alias("text"))
    known = many.where("doc_id % 10 = 0").select("doc_id", F.lit(1).alias("toxic"))
    found = score_toxicity(many, known).join(many, "doc_id").collect()
    assert all(r.predicted == ("grobnik" in r.text) for r in found)
