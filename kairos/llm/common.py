"""Helpers shared by the corpus operators: word rules, row identities, scratch tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.session import materialise
from kairos.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
NON_SPACE = r"[^\x20\x09-\x0D]"

__all__ = ["NON_SPACE", "SPACE", "documents", "materialise", "only_columns", "read_table", "row_identity",
           "small_enough", "words_of"]


def words_of(text: Column) -> Column:
    """Whitespace-separated words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def only_columns(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, so that a caller's extra columns cannot clash with derived ones."""
    return df.select(*[F.col(f"`{name}`") for name in names])


def row_identity(doc_id: Column, text: Column) -> Column:
    """Sortable, never-null identity of a document row: its id, then a hash of id and text.

    Rows that repeat both id and text are one document delivered twice and share an identity.
    """
    return F.struct(F.coalesce(doc_id, F.lit(-1).cast("long")).alias("doc"),
                    F.xxhash64(doc_id, text).alias("hash"))


def small_enough(df: DataFrame, row_bytes: int, limit_bytes: int = 64 << 20) -> bool:
    """Whether a written table of rows of about ``row_bytes`` may be sent to every executor."""
    return df.count() * row_bytes <= limit_bytes


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
