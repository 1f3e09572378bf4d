"""Removal of repeated runs of lines by winnowing.

A run counts when it has ``min_run`` lines, or fewer lines that hold ``min_words`` words together, or is one
line of prose of ``min_line_words`` words, such as a licence notice. A line of code that recurs alone stays, since
the lines around it need it. Every such stretch of lines is a window, unless
each of its lines counts alone. The smallest line hash of a window is its fingerprint, so two equal
runs always select the same fingerprint, at the same place within the run. Neighbouring windows mostly
share one fingerprint, and those whose fingerprint stands at a single place in all texts are dropped at
once; the others are joined with the first place their run occurs. Runs that overlap or touch merge,
which extends a match to its full length in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import NON_SPACE, materialise, row_identity, small_enough

MIN_RUN = 3
MIN_WORDS = 50
MIN_LINE_WORDS = 6
CODE_SIGNS = r"[{}()\[\];=<>]"


def _reads_as_prose(line: Column, words: Column) -> Column:
    """Whether a line has at most one sign of code in three words, and does not end as a statement or block head does."""
    return (F.regexp_count(line, F.lit(CODE_SIGNS)) * 3 <= words) & ~line.rlike(r"[{}(\[;=,:]\s*$")


def _longer(windows: Column, lines: Column, width: int) -> Column:
    """Windows of ``width`` lines from those that are one line shorter."""
    grown = F.zip_with(windows, F.slice(lines, width, F.greatest(F.size(lines), F.lit(1))), lambda a, b: F.struct(
        F.least(a["mark"], b["mark"]).alias("mark"), F.xxhash64(a["run"], b["run"]).alias("run"),
        (a["words"] + b["words"]).alias("words"), (a["alone"] & b["alone"]).alias("alone")))
    return F.slice(grown, F.lit(1), F.greatest(F.size(lines) - (width - 1), F.lit(0)))


def line_windows(docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS,
                 min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """One row per window: document, first line, width, fingerprint, its line and hash of the whole run.

    Windows without a word are layout and have no row.
    """
    alone = min(min_line_words, min_words)
    # counted in a step of its own, since the count is needed several times
    counted = F.transform(F.split("text", "\n"), lambda line: F.struct(
        line.alias("text"), F.regexp_count(line, F.lit(NON_SPACE + "+")).alias("words")))

    def window(line: Column, i: Column) -> Column:
        text, words = line["text"], line["words"]
        counts_alone = (words >= min_words) | ((words >= alone) & _reads_as_prose(text, words))
        return F.struct(F.struct(F.xxhash64(text).alias("hash"), i.alias("line")).alias("mark"), F.xxhash64(text).alias("run"),
                        words.alias("words"), (words > 0 if min_run == 1 else counts_alone).alias("alone"))
    rows = docs.where(F.col("text").isNotNull()).select(
        row_identity(F.col("doc_id"), F.col("text")).alias("who"), F.transform(counted, window).alias("w1"))
    for width in range(2, min_run + 1):
        rows = rows.withColumn(f"w{width}", _longer(F.col(f"w{width - 1}"), F.col("w1"), width))

    def chosen(width: int) -> Column:
        placed = F.transform(f"w{width}", lambda w, i: F.struct(i.alias("start"), F.lit(width).alias("width"), w.alias("w")))
        needed = 1 if width == min_run else min_words
        return F.filter(placed, lambda p: p["w"]["alone"] if width == 1 else (p["w"]["words"] >= needed) & ~p["w"]["alone"])
    windows = rows.select("who", F.explode(F.concat(*[chosen(k) for k in range(1, min_run + 1)])).alias("p"))
    return windows.select("who", "p.start", "p.width", F.col("p.w.mark.hash").alias("mark"), "p.w.mark.line", "p.w.run")


def repeated_lines(docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS,
                   min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """Per document the numbers (from 0) of the lines that belong to a run seen earlier.

    Earlier means a smaller document id, then a smaller hash of the row, then an earlier line.
    """
    windows = materialise(line_windows(docs, min_run, min_words, min_line_words), "line-windows")
    spot, place = F.xxhash64("who", "line"), F.struct("who", "start")
    shared = materialise(windows.groupBy("mark").agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
                         .where("first < last").select("mark"), "line-marks")
    first = materialise(
        windows.join(shared, "mark").groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last").select("run", "first"), "line-runs")
    later = windows.join(first, "run").where(place > F.col("first")).groupBy("who").agg(
        F.collect_set(F.struct("start", "width")).alias("runs"))
    return later.select("who", F.array_distinct(F.flatten(F.transform(
        "runs", lambda r: F.sequence(r["start"], r["start"] + r["width"] - 1)))).alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS,
                        min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``docs`` with every later copy of a run of lines cut from ``text``.

    A run has ``min_run`` lines or ``min_words`` words, or more, or is one line of prose of ``min_line_words`` words.
    All columns and rows stay. Null and empty texts and runs without a word are unchanged; a text that
    consists of repeated runs alone becomes empty.
    Rows that repeat both id and text are one document delivered twice: they get the same result and do
    not erase each other.
    """
    removed = materialise(repeated_lines(docs, min_run, min_words, min_line_words), "repeated-lines")
    marked = removed.select(F.col("who").alias("key"), "removed")
    rows = docs.select(F.struct("*").alias("doc"),
                       row_identity(F.col("doc_id"), F.col("text")).alias("who"))
    side = F.broadcast(marked) if small_enough(marked, 200) else marked
    joined = rows.join(side, F.col("who") == F.col("key"), "left").select(
        "doc", "removed", F.when(F.col("removed").isNotNull(), F.split("doc.text", "\n")).alias("lines"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed")),
        lambda i: F.get(F.col("lines"), i))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
