"""Blog tables: applying an edit batch, listings, visibility, deletes and audits.

Changes never overwrite their input: each job that changes rows writes a
new snapshot under the shared scratch root and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.operators import relational as R
from kairos.operators.ranking import rank_in_groups
from kairos.session import materialise, scratch_path
from kairos.sources.named_tables import NamedTables
from kairos.sources.tables import read_table

LISTING_NOW = "2025-12-31 00:00:00"
PREVIEW_CHARS = 30
TITLE_LIMIT = 200
ELLIPSIS = "…"


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a new Parquet snapshot (never over an existing one) and reads it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_post_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table after the edit batch, written as a new snapshot."""
    posts = read_table(spark, data_dir, "posts")
    edits = read_table(spark, data_dir, "post_edits")
    return write_snapshot(R.apply_edits(posts, edits), scratch_path(spark, "posts-snapshot"))


def preview(body, n: int = PREVIEW_CHARS):
    """The body if it has at most ``n`` characters, else its first n-1 and an ellipsis."""
    return F.when(F.char_length(body) <= n, body).otherwise(
        F.concat(F.substring(body, 1, n - 1), F.lit(ELLIPSIS)))


def published_post_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts published by the listing instant, oldest first, with author and preview."""
    posts = read_table(spark, data_dir, "posts")
    members = read_table(spark, data_dir, "members")
    now = F.lit(LISTING_NOW).cast("timestamp_ntz")
    live = posts.where(F.col("published_at").isNotNull() & (F.col("published_at") <= now))
    ranked = rank_in_groups(live, [], ["published_at", "post_id"], "rank")
    # one name per member, so that a member delivered twice does not repeat the posts
    authors = members.groupBy(F.col("member_id").alias("author_id")).agg(F.min("name").alias("author_name"))
    return (ranked.join(authors, "author_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "post_id", "published_at", "title",
                    "author_name", preview(F.col("body")).alias("preview")))


PUBLISHED_POST_LISTING_SQL = f"""
SELECT (row_number() OVER (ORDER BY published_at, post_id))::INTEGER AS rank, post_id, published_at, title,
       m.name AS author_name,
       CASE WHEN length(body) <= 30 THEN body ELSE substr(body, 1, 29) || '{ELLIPSIS}' END AS preview
FROM posts p LEFT JOIN (SELECT member_id, min(name) AS name FROM members GROUP BY member_id) m ON m.member_id = p.author_id
WHERE published_at IS NOT NULL AND published_at <= TIMESTAMP '{LISTING_NOW}'
"""


def visible_posts(posts: DataFrame, viewer_id) -> DataFrame:
    """Posts a viewer may open; ``viewer_id`` None is an anonymous visitor."""
    if viewer_id is None:
        return posts.where(F.coalesce(F.col("is_published"), F.lit(False))).select(
            F.lit(-1).cast("long").alias("viewer"), "post_id", F.lit(False).alias("can_edit"))
    return posts.select(F.lit(viewer_id).cast("long").alias("viewer"), "post_id",
                        F.col("author_id").eqNullSafe(F.lit(viewer_id)).alias("can_edit"))


def visible_posts_for_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visibility for an anonymous visitor and for the member with the smallest author id."""
    posts = read_table(spark, data_dir, "posts")
    first_author = posts.agg(F.min("author_id")).first()[0]
    return visible_posts(posts, None).unionByName(visible_posts(posts, first_author))


VISIBLE_POSTS_FOR_VIEWER_SQL = """
SELECT -1::BIGINT AS viewer, post_id, false AS can_edit FROM posts WHERE coalesce(is_published, false)
UNION ALL
SELECT (SELECT min(author_id) FROM posts), post_id, author_id IS NOT DISTINCT FROM (SELECT min(author_id) FROM posts) FROM posts
"""


def delete_members(members: DataFrame, posts: DataFrame, doomed: DataFrame):
    """Removes members listed in ``doomed`` (one ``member_id`` column) and every post they wrote.

    Returns the surviving members, surviving posts and a report of removed
    ``(table_name, id)`` rows.
    """
    ids = doomed.select("member_id").distinct()
    gone_posts = posts.join(ids.select(F.col("member_id").alias("author_id")), "author_id", "left_semi")
    report = (members.join(ids, "member_id", "left_semi")
              .select(F.lit("members").alias("table_name"), F.col("member_id").alias("id"))
              .unionByName(gone_posts.select(F.lit("posts").alias("table_name"), F.col("post_id").alias("id"))))
    kept_members = members.join(ids, "member_id", "left_anti")
    kept_posts = posts.join(ids.select(F.col("member_id").alias("author_id")), "author_id", "left_anti")
    return kept_members, kept_posts, report


def member_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes members without an e-mail and their posts; writes new snapshots; reports removals."""
    members = read_table(spark, data_dir, "members")
    posts = read_table(spark, data_dir, "posts")
    doomed = members.where(F.col("email").isNull()).select("member_id")
    kept_members, kept_posts, report = delete_members(members, posts, doomed)
    root = scratch_path(spark, "member-delete")
    kept_members.write.mode("errorifexists").parquet(f"{root}/members")
    kept_posts.write.mode("errorifexists").parquet(f"{root}/posts")
    return report


MEMBER_DELETE_CASCADE_SQL = """
SELECT 'members' AS table_name, member_id AS id FROM members WHERE email IS NULL
UNION ALL
SELECT 'posts', post_id FROM posts WHERE author_id IN (SELECT member_id FROM members WHERE email IS NULL)
"""


def post_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post breaking a key, reference, not-null, length or uniqueness rule."""
    posts = read_table(spark, data_dir, "posts")
    members = read_table(spark, data_dir, "members")
    rows = R.key_audit(posts, "post_id", {
        "title_missing": F.col("title").isNull(),
        "title_too_long": F.char_length("title") > TITLE_LIMIT,
    })
    return (rows.unionByName(R.duplicate_keys(posts, "post_id"))
            .unionByName(R.orphans(posts, "author_id", members, "member_id", "post_id", "orphan_author"))
            .unionByName(R.shared_values(posts, "post_id", F.col("title"), "title_not_unique"))
            .distinct())


POST_CONSTRAINT_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT post_id, 'duplicate_key' AS rule FROM posts GROUP BY post_id HAVING count(*) > 1
  UNION ALL SELECT post_id, 'orphan_author' FROM posts WHERE author_id NOT IN (SELECT member_id FROM members)
  UNION ALL SELECT post_id, 'title_missing' FROM posts WHERE title IS NULL
  UNION ALL SELECT post_id, 'title_too_long' FROM posts WHERE length(title) > 200
  UNION ALL SELECT post_id, 'title_not_unique' FROM posts
            WHERE title IN (SELECT title FROM posts WHERE title IS NOT NULL
                            GROUP BY title HAVING count(DISTINCT post_id) > 1))
"""


def post_flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published flag with its declared default (false) where older rows lack it."""
    posts = read_table(spark, data_dir, "posts")
    return posts.select("post_id", F.coalesce("is_published", F.lit(False)).alias("is_published"), "image")


POST_FLAG_BACKFILL_SQL = "SELECT post_id, coalesce(is_published, false) AS is_published, image FROM posts"


def assign_new_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ids after the current largest post id for posts the edit batch creates."""
    posts = read_table(spark, data_dir, "posts")
    edits = read_table(spark, data_dir, "post_edits")
    top = posts.agg(F.max("post_id")).first()[0] or 0
    req = rank_in_groups(R.requested_new_keys(posts, edits), [], ["first_edit", "post_id"], "_n")
    return req.select(F.col("post_id").alias("requested_id"), (F.lit(top) + F.col("_n")).alias("new_id"))


ASSIGN_NEW_POST_IDS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM post_edits ORDER BY edit_id),
r AS (SELECT post_id, min(edited_at) AS f FROM e
      WHERE lower(trim(op)) = 'upsert' AND post_id NOT IN (SELECT post_id FROM posts) GROUP BY post_id)
SELECT post_id AS requested_id,
       (SELECT max(post_id) FROM posts) + row_number() OVER (ORDER BY f, post_id) AS new_id
FROM r
"""


def latest_posts_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently created posts, newest first (a distributed top-k)."""
    posts = read_table(spark, data_dir, "posts")
    order = [F.desc("created_at"), F.desc("post_id")]
    top = posts.orderBy(*order).limit(10)
    # The window runs over the ten rows the top-k left, never the table.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "post_id", "created_at", "title")


LATEST_POSTS_PAGE_SQL = """
SELECT (row_number() OVER (ORDER BY created_at DESC, post_id DESC))::INTEGER AS rank, post_id, created_at, title
FROM posts ORDER BY created_at DESC, post_id DESC LIMIT 10
"""


def member_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members breaking key, not-null or case-insensitive e-mail uniqueness rules."""
    members = read_table(spark, data_dir, "members")
    rows = R.key_audit(members, "member_id", {"email_missing": F.col("email").isNull()})
    return (rows.unionByName(R.duplicate_keys(members, "member_id"))
            .unionByName(R.shared_values(members, "member_id", F.lower(F.trim("email")), "email_not_unique"))
            .distinct())


MEMBER_CONSTRAINT_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT member_id, 'duplicate_key' AS rule FROM members GROUP BY member_id HAVING count(*) > 1
  UNION ALL SELECT member_id, 'email_missing' FROM members WHERE email IS NULL
  UNION ALL SELECT member_id, 'email_not_unique' FROM members
            WHERE lower(trim(email)) IN (SELECT lower(trim(email)) FROM members WHERE email IS NOT NULL
                                         GROUP BY 1 HAVING count(DISTINCT member_id) > 1))
"""


LATER_POSTS = "2025-01-01"


def author_report(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Each member's posts: how many, how many published, and the latest one's time and title."""
    latest = F.max_by(F.struct("created_at", "title"), F.struct("created_at", "post_id"))
    written = posts.groupBy(F.col("author_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.coalesce("is_published", F.lit(False))).alias("published"), latest.alias("_last"))
    return members.select("member_id").join(written, "member_id", "left").select(
        "member_id", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"), F.coalesce("published", F.lit(0)).cast("long").alias("published"),
        F.col("_last.created_at").alias("last_post_at"), F.col("_last.title").alias("last_title"))


def author_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and posts kept as named tables; the report reads them after the later posts were appended.

    The later load arrives as a table of its own, which is dropped once its rows are in.
    """
    posts, later = read_table(spark, data_dir, "posts"), F.col("created_at") >= F.lit(LATER_POSTS).cast("timestamp_ntz")
    tables = NamedTables(spark)
    tables.create("members", read_table(spark, data_dir, "members"), "member_id")
    tables.create("posts", posts.where(~later | F.col("created_at").isNull()), "author_id")
    tables.create("later_posts", posts.where(later), "author_id")
    tables.append("posts", tables.read("later_posts"))
    tables.drop("later_posts")
    return author_report(tables.read("members"), tables.read("posts"))


AUTHOR_TABLES_SQL = """
SELECT m.member_id, count(p.post_id) AS posts, count(*) FILTER (coalesce(p.is_published, false)) AS published,
       max(p.created_at) AS last_post_at,
       (list({'t': p.title} ORDER BY p.created_at DESC, p.post_id DESC) FILTER (p.post_id IS NOT NULL))[1].t AS last_title
FROM members m LEFT JOIN posts p ON p.author_id = m.member_id GROUP BY m.member_id
"""


def merged_accounts(members: DataFrame) -> DataFrame:
    """``member_id`` and ``stays``: which account of each e-mail address every account goes into.

    Addresses are compared trimmed and in lower case. The account that joined first stays, then the smallest id; one
    without an address stays by itself.
    """
    keyed = members.select("member_id", "joined_at", _address(F.col("email")).alias("email"))
    first = keyed.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min_by("member_id", F.struct("joined_at", "member_id")).alias("stays"))
    return keyed.join(first, "email", "left").select("member_id", F.coalesce("stays", "member_id").alias("stays"))


def _address(email):
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def member_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share an e-mail address merged into one, with the posts of all of them.

    Which account went into which, and the posts under their new authors, are written as new tables in the
    shared folder; the input tables stay as they are.
    """
    members, posts = read_table(spark, data_dir, "members"), read_table(spark, data_dir, "posts")
    moves = materialise(merged_accounts(members), "merged-accounts")
    order = F.struct("joined_at", "member_id")
    known = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)
    groups = members.join(moves, "member_id").groupBy("stays").agg(
        F.min_by(F.struct("name", "joined_at", _address(F.col("email")).alias("email")), order).alias("_first"),
        known("kana"), known("age"), known("prefecture"), F.count(F.lit(1)).alias("accounts"))
    moved = materialise(posts.join(moves, F.col("author_id") == F.col("member_id"), "left").select(
        *[F.coalesce("stays", "author_id").alias(c) if c == "author_id" else posts[c] for c in posts.columns]), "posts-snapshot")
    written = moved.groupBy(F.col("author_id").alias("stays")).agg(F.count(F.lit(1)).alias("posts"))
    return groups.join(written, "stays", "left").select(
        F.col("stays").alias("member_id"), "_first.name", "kana", "_first.email", "age", "prefecture", "_first.joined_at", "accounts",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))


MEMBER_MERGE_SQL = """
WITH m AS (SELECT *, nullif(lower(trim(email)), '') AS e FROM members),
g AS (SELECT *, first_value(member_id) OVER (PARTITION BY coalesce('@' || e, member_id::VARCHAR) ORDER BY joined_at, member_id) AS stays FROM m),
w AS (SELECT stays, count(*) AS posts FROM posts JOIN g ON author_id = member_id GROUP BY stays)
SELECT stays AS member_id, (list(name ORDER BY joined_at, member_id))[1] AS name,
       (list(kana ORDER BY joined_at, member_id) FILTER (kana IS NOT NULL))[1] AS kana, any_value(e) AS email,
       (list(age ORDER BY joined_at, member_id) FILTER (age IS NOT NULL))[1] AS age,
       (list(prefecture ORDER BY joined_at, member_id) FILTER (prefecture IS NOT NULL))[1] AS prefecture,
       min(joined_at) AS joined_at, count(*) AS accounts, coalesce(any_value(posts), 0) AS posts
FROM g LEFT JOIN w USING (stays) GROUP BY stays
"""
