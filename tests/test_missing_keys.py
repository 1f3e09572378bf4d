"""Rows whose keys or dates are missing or repeated keep their defined results."""

import datetime as dt

from kairos.operators.relational import apply_edits
from kairos.plans.post_queries import published_post_listing, visible_posts
from kairos.plans.shipment_queries import daily_route_panel
from kairos.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 1, 2)


def post(i, author=1, created=DAY):
    return (i, author, f"t{i}", "b", created, DAY, DAY, True, None)


def test_an_untouched_post_without_creation_time_stays(spark):
    posts = spark.createDataFrame([post(1, created=None), post(2)], SCHEMAS["posts"])
    edits = spark.createDataFrame([(1, 2, "upsert", 1, "new", None, None, DAY)], SCHEMAS["post_edits"])
    assert {r.post_id: r.title for r in apply_edits(posts, edits).collect()} == {1: "t1", 2: "new"}


def test_a_repeated_member_does_not_repeat_posts(spark, tmp_path):
    spark.createDataFrame([post(1), post(2, 5)], SCHEMAS["posts"]).write.parquet(f"{tmp_path}/posts.parquet")
    member = (1, "Ann", None, None, None, None, DAY)
    spark.createDataFrame([member, member], SCHEMAS["members"]).write.parquet(f"{tmp_path}/members.parquet")
    rows = published_post_listing(spark, str(tmp_path)).collect()
    assert sorted((r.rank, r.post_id, r.author_name) for r in rows) == [(1, 1, "Ann"), (2, 2, None)]


def test_nobody_may_edit_a_post_without_author(spark):
    posts = spark.createDataFrame([post(1), post(2, None)], SCHEMAS["posts"])
    assert {r.post_id: r.can_edit for r in visible_posts(posts, 1).collect()} == {1: True, 2: False}


def test_shipments_without_route_keep_their_cost(spark):
    rows = [(1, dt.date(2025, 1, 1), None, 1.0, 1.0, 1, 5.0, DAY), (2, dt.date(2025, 1, 3), None, 1.0, 1.0, 1, 7.0, DAY)]
    panel = daily_route_panel(spark.createDataFrame(rows, SCHEMAS["shipments"]))
    assert [(r.unique_id, r.y, r.shipments) for r in panel.orderBy("ds").collect()] == [(None, 5.0, 1), (None, 0.0, 0), (None, 7.0, 1)]
