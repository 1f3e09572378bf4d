"""Corpus jobs over the tables of a data folder, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.chat import rotate_perspectives
from kairos.llm.common import documents, read_table
from kairos.llm.decontamination import find_leaks
from kairos.llm.line_dedup import drop_repeated_lines
from kairos.llm.near_duplicates import find_near_duplicates
from kairos.llm.packing import pack_documents
from kairos.llm.quality_classifier import score_quality
from kairos.llm.quality_rules import judge_texts
from kairos.llm.repeated_passages import remove_repeats
from kairos.llm.surrogates import replace_entities
from kairos.llm.token_alignment import align_tokenizers
from kairos.llm.toxicity import score_toxicity
from kairos.llm.url_rules import judge_urls
from kairos.llm.vector_codes import encode_vectors

# Name of the setting that holds the secret key of the surrogates, and the key without it.
SURROGATE_KEY, DEFAULT_KEY = "spark.kairos.surrogateKey", "not-secret"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of lines of six words and of runs of three lines or fifty words, or more."""
    return drop_repeated_lines(documents(spark, data_dir))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in padded batches of up to 16,384 tokens from eight length buckets."""
    return pack_documents(documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and the rule-based verdict for every document."""
    return judge_texts(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share covered."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations rendered for training from each speaker's side, turn by turn."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once all passages of 400 bytes that occur twice are cut."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("low").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def private_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates under the session's key."""
    return replace_entities(documents(spark, data_dir), spark.conf.get(SURROGATE_KEY, DEFAULT_KEY))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return score_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return find_near_duplicates(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned toxicity score of every document."""
    return score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokenizers(documents(spark, data_dir))[0]


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding as a 16-byte code, with its error."""
    return encode_vectors(read_table(spark, data_dir, "embeddings"))
