"""From raw documents to packed training batches.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet and read
again as the next stage's documents. All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.llm.common import documents, materialise, read_table
from kairos.llm.decontamination import drop_leaks
from kairos.llm.line_dedup import drop_repeated_lines
from kairos.llm.near_duplicates import keep_one_per_class
from kairos.llm.packing import pack_documents
from kairos.llm.quality_classifier import drop_poor


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_poor(docs, read_table(spark, data_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with later copies of line runs cut from their texts."""
    return drop_repeated_lines(docs)


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents into which no benchmark item leaked."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All remaining texts, whole, in padded batches."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_text),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
