"""Rule-based quality filter: one threshold table compiled into one Spark projection.

Every measure and every rule is a built-in column expression, so the whole filter runs inside the
scan stage: no shuffle, no user function, and each document is judged from its own row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import NON_SPACE, SPACE, only_columns, words_of

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "are", "with", "as",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein", "eine", "nicht", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "du", "que", "dans", "pour",
    "el", "los", "las", "y", "en", "es", "por", "con", "para", "no", "su", "del",
)


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("dup_line_share", None, 0.5),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _pairs(items: Column, shift: int, merge) -> Column:
    """``merge(items[i], items[i + shift])`` for every i; the right side is null past the end."""
    return F.zip_with(items, F.slice(items, shift + 1, F.size(items)), merge)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines, repeated three-word windows and stop words per row.

    A null or empty text counts zero everywhere. Rows are never merged, so repeated rows stay.
    ``n_repeat_words`` is the number of words inside three-word windows that occur at least twice in
    the text. Windows are compared by a 64-bit hash; their positions are sorted only in texts that
    repeat a window at all.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = only_columns(docs, "doc_id", "text").select(
        "doc_id",
        words_of(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE)).alias("lines"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    two = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b))
    three = F.zip_with(two, F.slice("words", 3, F.size("words")), lambda a, b: F.xxhash64(a, b))
    grams = base.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.slice(three, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("grams"))
    ordered = grams.withColumn("ordered", F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.sort_array(F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twins = _pairs(F.col("ordered"), 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = ordered.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(
        F.filter(twins, lambda pair: pair.isNotNull())))))
    covered = _pairs(F.col("starts"), 1, lambda a, b: F.least(b - a, F.lit(3)))
    return starts.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
    ).drop("grams", "ordered", "starts")


def _passes(rule: Rule) -> Column:
    value = F.col(rule.measure)
    low = F.lit(True) if rule.low is None else value >= rule.low
    return low if rule.high is None else low & (value <= rule.high)


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = MIN_WORDS,
                max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Measures, ratios, the names of the failed rules and the verdict for every row of ``docs``.

    ``base_failed`` marks texts that are too short or mostly repeated; null and empty texts are too
    short. ``kept`` is true when neither the base test nor any rule fails.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = measure_texts(docs).withColumns({
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))})
    failed = F.array_compact(F.array(*[F.when(~_passes(r), F.lit(r.measure)) for r in rules]))
    return measured.withColumn("failed_rules", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules", "mean_word_chars", "symbols_per_word", "stop_word_share", "dup_line_share")
