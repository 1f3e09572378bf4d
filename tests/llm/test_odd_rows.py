"""Every document operator on nulls, empty, long and repeated rows, empty tables and clashing columns."""

import pytest
from pyspark.sql import functions as F

from kairos.llm.decontamination import drop_leaks, find_leaks
from kairos.llm.line_dedup import drop_repeated_lines
from kairos.llm.near_duplicates import find_near_duplicates, keep_one_per_class
from kairos.llm.packing import pack_documents
from kairos.llm.quality_classifier import drop_poor, score_quality
from kairos.llm.quality_rules import judge_texts
from kairos.llm.repeated_passages import remove_repeats
from kairos.llm.surrogates import replace_entities

SCHEMA = "doc_id long, text string, who string, text_id string, words string, n long, lines string, doc string, low string"
LONG = " ".join(f"word{i % 9000}" for i in range(30_000))


def _rows():
    texts = [(1, "one two three"), (1, "one two three"), (1, "other text of the same id"), (2, None), (None, None),
             (None, "no id at all"), (None, "no id at all"), (3, ""), (4, " \n\t "), (5, LONG), (6, "a\nb\nc\nd"), (7, "a\nb\nc\nd")]
    return [(i, t, "x", "x", "x", 1, "x", "x", "x") for i, t in texts]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (5, 1, 0), (5, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "one two three"), (1, "one two three"), (2, None), (None, ""), (3, "?!")],
                                 "item_id long, text string")


def test_operators_that_report_on_every_row(odd, none, labels):
    for operator in (judge_texts, remove_repeats, find_near_duplicates, lambda d: score_quality(d, labels)):
        assert operator(odd).count() == len(_rows())
        assert operator(none).count() == 0


def test_operators_that_change_texts_keep_rows_and_columns(odd, none):
    for operator in (drop_repeated_lines, lambda d: replace_entities(d, "key").drop("n_replaced")):
        out = operator(odd)
        assert out.columns == odd.columns and out.count() == len(_rows())
        assert operator(none).count() == 0


def test_repeated_lines_stay_in_the_first_document_only(odd):
    texts = {r.doc_id: r.text for r in drop_repeated_lines(odd).where("doc_id >= 2").collect()}
    assert texts == {2: None, 3: "", 4: " \n\t ", 5: LONG, 6: "a\nb\nc\nd", 7: ""}


def test_one_row_of_each_class_stays(odd, none):
    kept = sorted((r.doc_id or 0, r.text or "") for r in keep_one_per_class(odd).collect())
    assert kept == sorted([(1, "one two three"), (1, "other text of the same id"), (2, ""), (0, "no id at all"),
                           (4, " \n\t "), (5, LONG), (6, "a\nb\nc\nd")])
    assert keep_one_per_class(odd).columns == odd.columns
    assert keep_one_per_class(none).count() == 0


def test_leaks_in_repeated_rows_and_without_items(odd, none, benchmark):
    assert [(r.doc_id, r.item_id) for r in find_leaks(odd, benchmark).collect()] == [(1, 1), (1, 1)]
    assert drop_leaks(odd, benchmark).count() == len(_rows()) - 2
    assert find_leaks(odd, benchmark.limit(0)).count() == 0 and find_leaks(none, benchmark).count() == 0


def test_quality_without_trusted_labels_keeps_everything(odd, none, labels):
    out = score_quality(odd, labels.limit(0))
    assert {(r.score, r.predicted) for r in out.collect()} == {(0.5, 1)}
    assert drop_poor(odd, labels.limit(0)).count() == len(_rows())
    assert drop_poor(none, labels).count() == 0


def test_packing_joins_to_the_whole_texts(odd, none):
    pieces = pack_documents(odd, max_tokens=1000, batch_tokens=4000)
    whole = pieces.where("doc_id = 5").orderBy("piece").collect()
    assert "".join(r.text for r in whole) == LONG and len(whole) == 30
    assert pieces.where("batch is null").count() == pieces.where("n_tokens = 0").count() == 4
    full = pieces.groupBy("batch").agg(F.sum("padded_tokens").alias("t"), F.countDistinct("padded_tokens").alias("k"))
    assert full.where("batch is not null and (t > 4000 or k > 1)").count() == 0
    assert pack_documents(none).count() == 0
