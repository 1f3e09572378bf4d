"""Chat examples from every participant's point of view.

Each dialogue is rendered once per participant: that speaker becomes the assistant, whose turns are
trained on; all others become users who carry their names. One output row is one rendered turn, so a
conversation of any length is spread over tasks and never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import only_columns

CONTEXT_ROLE = "system"
UNNAMED = "unknown"
START, END = "<|im_start|>", "<|im_end|>"


def plain(text: Column) -> Column:
    """``text`` without chat markup: every ``<|`` gets a backslash inside, and one more if it has some already.

    Taking one backslash out of each such place restores the text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """Rendered turns of every conversation for each of its speakers.

    ``rendered`` is the turn in chat markup; the turns of one ``(conv_id, perspective)`` in order of
    ``turn`` make up the dialogue. ``trained`` marks the assistant's turns, and of those the characters
    from ``mask_start`` on, ``mask_length`` of them, count for the loss: the text and its end mark.
    Markup inside a text or name is written as plain text, and a name takes one line, so that no message
    can open a turn. System turns are context, not a participant. A null or blank role speaks as ``unknown``; a null text
    is empty; a turn without a conversation id is a dialogue of its own; repeated turns stay repeated.
    """
    role = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit(UNNAMED))
    turns = only_columns(conversations, "conv_id", "turn", "role", "text").select(
        "conv_id", "turn", role.alias("speaker"), plain(F.coalesce("text", F.lit(""))).alias("text"))
    named = turns.where(F.col("conv_id").isNotNull())
    speakers = named.where(F.col("speaker") != CONTEXT_ROLE).select(
        "conv_id", F.col("speaker").alias("perspective")).distinct()
    alone = turns.where(F.col("conv_id").isNull() & (F.col("speaker") != CONTEXT_ROLE))
    seen = named.join(speakers, "conv_id").unionByName(alone.withColumn("perspective", F.col("speaker")))
    as_role = (F.when(F.col("speaker") == CONTEXT_ROLE, CONTEXT_ROLE)
               .when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user"))
    out = seen.withColumn("role", as_role).withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(F.lit(START), F.col("role"),
                    F.coalesce(F.concat(F.lit(" name="), plain(F.regexp_replace("name", r"\s+", " "))), F.lit("")), F.lit("\n"))
    trained = F.col("role") == "assistant"
    return out.select(
        "conv_id", "perspective", "turn", "role", "name",
        F.concat(head, F.col("text"), F.lit(END + "\n")).alias("rendered"), trained.alias("trained"),
        F.when(trained, F.length(head)).otherwise(0).alias("mask_start"),
        F.when(trained, F.length("text") + len(END)).otherwise(0).alias("mask_length"))


def join_turns(rendered: DataFrame) -> DataFrame:
    """Whole dialogues as single strings, for conversations that are known to fit in one row."""
    order = F.array_sort(F.collect_list(F.struct("turn", "rendered")))
    return rendered.groupBy("conv_id", "perspective").agg(
        F.array_join(F.transform(order, lambda t: t["rendered"]), "").alias("dialogue"))
