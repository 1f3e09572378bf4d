"""Keyed changes and constraint audits over stored tables.

Tables are immutable snapshots: a batch of changes produces a new
snapshot, and constraints are checked by listing the rows that break
them instead of rejecting writes. Everything is joins and aggregates on
the table keys, so a key with many changes is combined map-side rather
than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDIT_OPS = ("upsert", "publish", "delete")


def normalised_edits(edits: DataFrame) -> DataFrame:
    """Edits with ``op`` trimmed and lower-cased, unknown ops dropped, repeated edit_ids once."""
    return (edits.dropDuplicates(["edit_id"])
            .withColumn("op", F.lower(F.trim(F.col("op"))))
            .where(F.col("op").isin(*EDIT_OPS))
            .withColumn("_ord", F.struct("edited_at", "edit_id")))


def _when_op(op: str, value: Column) -> Column:
    return F.when(F.col("op") == op, value)


def apply_edits(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """Applies upserts, publishes and deletes in ``(edited_at, edit_id)`` order per post.

    The sequential semantics reduce to aggregates: only edits after a
    post's last delete matter; a post that does not exist at that point
    comes into being at its first later upsert, and publishes before that
    are no-ops. From the edits that remain, the latest non-null title and
    body, the latest publish and the latest edit time give the new row.
    """
    e = normalised_edits(edits)
    last_del = e.groupBy("post_id").agg(F.max(_when_op("delete", F.col("_ord"))).alias("_last_del"))
    orig = posts.select("post_id", F.lit(True).alias("_exists"))
    after = (e.join(last_del, "post_id")
             .where(F.col("_last_del").isNull() | (F.col("_ord") > F.col("_last_del")))
             .join(orig, "post_id", "left"))
    starts = F.col("_exists").isNotNull() & F.col("_last_del").isNull()
    first_upsert = after.groupBy("post_id").agg(
        F.min(_when_op("upsert", F.col("_ord"))).alias("_created"))
    live = (after.join(first_upsert, "post_id")
            .where(starts | (F.col("_created").isNotNull() & (F.col("_ord") >= F.col("_created")))))
    upsert_title = F.when((F.col("op") == "upsert") & F.col("title").isNotNull(), F.col("_ord"))
    upsert_body = F.when((F.col("op") == "upsert") & F.col("body").isNotNull(), F.col("_ord"))
    changes = live.groupBy("post_id").agg(
        F.max_by("title", upsert_title).alias("_title"),
        F.max_by("body", upsert_body).alias("_body"),
        F.max_by("edited_at", "_ord").alias("_touched"),
        F.max_by("published_at", _when_op("publish", F.col("_ord"))).alias("_pub_at"),
        F.max(F.col("op") == "publish").alias("_published"),
        F.min_by(F.struct("author_id", "edited_at"), _when_op("upsert", F.col("_ord"))).alias("_creator"))
    state = last_del.join(changes, "post_id", "left")
    merged = posts.withColumn("_stored", F.lit(True)).join(state, "post_id", "full")
    existed = F.col("_stored").isNotNull() & F.col("_last_del").isNull()
    created = ~existed & F.col("_creator").isNotNull()
    published = F.coalesce(F.col("_published"), F.lit(False))
    return merged.where(existed | created).select(
        "post_id",
        F.when(existed, F.col("author_id")).otherwise(F.col("_creator.author_id")).alias("author_id"),
        F.when(existed, F.coalesce("_title", "title")).otherwise(F.col("_title")).alias("title"),
        F.when(existed, F.coalesce("_body", "body")).otherwise(F.col("_body")).alias("body"),
        F.when(existed, F.col("created_at")).otherwise(F.col("_creator.edited_at")).alias("created_at"),
        F.when(existed, F.coalesce("_touched", "updated_at")).otherwise(F.col("_touched")).alias("updated_at"),
        F.when(published, F.col("_pub_at")).when(existed, F.col("published_at")).alias("published_at"),
        F.when(published, F.lit(True)).when(existed, F.col("is_published"))
        .otherwise(F.lit(False)).alias("is_published"),
        F.when(existed, F.col("image")).alias("image"))


def requested_new_keys(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """Post ids that upserts name but that do not exist yet, with their earliest edit time."""
    e = normalised_edits(edits).where(F.col("op") == "upsert")
    return (e.join(posts.select("post_id"), "post_id", "left_anti")
            .groupBy("post_id").agg(F.min("edited_at").alias("first_edit")))


def key_audit(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """``(key, rule)`` for every row breaking a row-level rule (a boolean column)."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return (df.select(key, F.explode(F.array_compact(flags)).alias("rule")))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(key, F.lit("duplicate_key").alias("rule")))


def shared_values(df: DataFrame, key: str, value: Column, rule: str) -> DataFrame:
    """Rows whose non-null ``value`` is shared with another key."""
    v = df.select(key, value.alias("_v")).where(F.col("_v").isNotNull())
    shared = (v.groupBy("_v").agg(F.count_distinct(key).alias("_k")).where(F.col("_k") > 1))
    return v.join(shared, "_v", "left_semi").select(key, F.lit(rule).alias("rule"))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, key: str, rule: str) -> DataFrame:
    """Child rows whose foreign key matches no parent key."""
    return (child.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
            .select(key, F.lit(rule).alias("rule")))
