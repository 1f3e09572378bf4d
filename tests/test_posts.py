"""Blog-table queries: SQL statements and a step-by-step replay of the edit batch."""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_same_rows, data_root, duck
from kairos.operators.relational import apply_edits
from kairos.plans import post_queries as Q

CASES = [
    (Q.published_post_listing, Q.PUBLISHED_POST_LISTING_SQL),
    (Q.visible_posts_for_viewer, Q.VISIBLE_POSTS_FOR_VIEWER_SQL),
    (Q.member_delete_cascade, Q.MEMBER_DELETE_CASCADE_SQL),
    (Q.post_constraint_audit, Q.POST_CONSTRAINT_AUDIT_SQL),
    (Q.post_flag_backfill, Q.POST_FLAG_BACKFILL_SQL),
    (Q.assign_new_post_ids, Q.ASSIGN_NEW_POST_IDS_SQL),
    (Q.latest_posts_page, Q.LATEST_POSTS_PAGE_SQL),
    (Q.member_constraint_audit, Q.MEMBER_CONSTRAINT_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


COLS = ["post_id", "author_id", "title", "body", "created_at", "updated_at", "published_at",
        "is_published", "image"]


def replay(posts, edits):
    """Applies edits one at a time, the way a row-by-row application would."""
    table = {p["post_id"]: dict(p) for p in posts}
    seen, batch = set(), []
    for e in edits:
        if e["edit_id"] in seen:
            continue
        seen.add(e["edit_id"])
        op = e["op"].strip().lower()
        if op in ("upsert", "publish", "delete"):
            batch.append((e["edited_at"], e["edit_id"], op, e))
    for _, _, op, e in sorted(batch, key=lambda b: (b[0], b[1])):
        pid = e["post_id"]
        if op == "delete":
            table.pop(pid, None)
        elif op == "upsert":
            if pid in table:
                row = table[pid]
                if e["title"] is not None:
                    row["title"] = e["title"]
                if e["body"] is not None:
                    row["body"] = e["body"]
                row["updated_at"] = e["edited_at"]
            else:
                table[pid] = {"post_id": pid, "author_id": e["author_id"], "title": e["title"],
                              "body": e["body"], "created_at": e["edited_at"], "updated_at": e["edited_at"],
                              "published_at": None, "is_published": False, "image": None}
        elif op == "publish" and pid in table:
            row = table[pid]
            row["published_at"] = e["published_at"]
            row["is_published"] = True
            row["updated_at"] = e["edited_at"]
    return sorted(tuple(r[c] for c in COLS) for r in table.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_apply_edits_matches_replay(spark, folder):
    from kairos.sources.tables import read_table
    data_dir = os.path.join(data_root(), folder)
    posts = read_table(spark, data_dir, "posts")
    edits = read_table(spark, data_dir, "post_edits")
    got = sorted(tuple(r) for r in apply_edits(posts, edits).select(*COLS).collect())
    want = replay([r.asDict() for r in posts.collect()], [r.asDict() for r in edits.collect()])
    assert got == want


def test_apply_edits_small_cases(spark):
    posts = spark.createDataFrame(
        [(1, 10, "t1", "b1", None, None, None, None, None)],
        "post_id long, author_id long, title string, body string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, published_at timestamp_ntz, is_published boolean, image string")
    import datetime as dt
    t = lambda d: dt.datetime(2025, 6, d)
    posts = posts.withColumn("created_at", posts["created_at"]).fillna({"title": "t1"})
    posts = spark.createDataFrame([(1, 10, "t1", "b1", t(1), t(1), None, None, "img")], posts.schema)
    # Made-up edits: publish before create is ignored; delete then re-create; same-time ties by id.
    edits = [(1, 2, "publish", None, None, None, t(2), t(2)),
             (2, 2, " UPSERT", 20, "new", None, None, t(3)),
             (3, 2, "publish", None, None, None, t(5), t(4)),
             (4, 1, "upsert", None, None, "b2", None, t(2)),
             (5, 1, "delete", None, None, None, None, t(3)),
             (6, 1, "upsert", 30, "again", "b3", None, t(3)),
             (7, 3, "delete", None, None, None, None, t(1)),
             (8, 3, "bogus", 40, "x", "y", None, t(1))]
    ed = spark.createDataFrame(edits, "edit_id long, post_id long, op string, author_id long, title string, "
                                      "body string, published_at timestamp_ntz, edited_at timestamp_ntz")
    got = {r["post_id"]: r for r in apply_edits(posts, ed).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["author_id"], got[1]["title"], got[1]["body"], got[1]["image"]) == (30, "again", "b3", None)
    assert got[1]["created_at"] == t(3) and got[1]["is_published"] is False
    assert got[2]["is_published"] is True and got[2]["published_at"] == t(5) and got[2]["updated_at"] == t(4)
