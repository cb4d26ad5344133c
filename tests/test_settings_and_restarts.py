"""Results that must not depend on the session's time zone, on what arrives first, or on earlier runs."""

import datetime

import pytest

from ripple.functions.ids import author_id
from ripple.functions.times import utc_date
from ripple.operators import graph
from ripple.operators.snapshots import compact
from ripple.plans import analytics, crawl, views


def test_day_is_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(1767229200000,), (-1,)], "ms long").select(utc_date("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in rows] == [datetime.date(2026, 1, 1), datetime.date(1969, 12, 31)]


def test_author_id_with_a_line_break_is_unknown(spark):
    rows = spark.createDataFrame([("abc\n",), ("a-b_C",), ("",), (None,)], "v string").select(author_id("v")).collect()
    assert [r[0] for r in rows] == ["unk", "a-b_C", "unk", "unk"]


def test_unsettled_graphs_raise(spark):
    path = spark.createDataFrame([(i, i + 1, 1.0) for i in range(40)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        graph.connected_components(path, max_rounds=1)
    with pytest.raises(RuntimeError):
        graph.pagerank(path, max_iter=2)


def _land(spark, odd, path, *topics):
    rows = spark.read.parquet(f"{odd}/topic_messages.parquet")
    for topic in topics:
        rows.filter(rows.topic.startswith(topic)).coalesce(1).write.mode("append").parquet(path)


def test_second_crawl_with_the_new_ledger_publishes_nothing(spark, sf_small, tmp_path):
    first = {r.table: r.rows for r in crawl.extract_dataset(spark, sf_small, output=str(tmp_path / "a")).collect()}
    assert all(first.values())
    ledger = spark.read.parquet(str(tmp_path / "a/seen_ledger"))
    again = crawl.extract_dataset(spark, sf_small, output=str(tmp_path / "b"), ledger=ledger)
    assert {r.table: r.rows for r in again.collect()} == dict.fromkeys(first, 0)
    # A video not yet published, by users who are: its comments come, their edges do not.
    video = spark.read.parquet(str(tmp_path / "a/comment")).groupBy("videoId").count().orderBy("count").tail(1)[0].videoId
    comments = spark.read.parquet(str(tmp_path / "a/comment")).filter(f"videoId = '{video}'").select("id")
    fresh = ledger.join(comments, "id", "left_anti").filter(f"id != '{video}'").select("namespace", "id")
    third = crawl.extract_dataset(spark, sf_small, output=str(tmp_path / "c"), ledger=fresh)
    rows = {r.table: r.rows for r in third.collect()}
    landed = spark.read.parquet(str(tmp_path / "a/comment")).filter(f"videoId = '{video}'")
    assert rows["comment"] == landed.count() > 0
    assert rows["channel"] == rows["subscription"] == rows["like"] == 0


def test_ledger_and_snapshot_move_to_their_next_version(spark, sf_small, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = crawl.record_seen(spark, sf_small, output=ledger).collect()
    assert sorted(crawl.record_seen(spark, sf_small, output=ledger).collect()) == sorted(first)


@pytest.mark.parametrize(("entity", "kind", "key"), [
    ("video", "videos", "id"), ("comment", "commentThreads", "videoId"), ("channel", "channels", "id"),
    ("subscription", "subscriptions", "subscriberId"), ("like", "activities", "userId")])
def test_single_entity_extraction(spark, sf_small, tmp_path, entity, kind, key):
    whole = {"video": crawl.video_details, "comment": crawl.thread_comments, "channel": crawl.channel_profiles,
             "subscription": crawl.resolve_subscriptions, "like": crawl.like_activities}[entity](spark, sf_small)
    pages = spark.read.parquet(f"{sf_small}/response_pages.parquet").filter(f"kind = '{kind}'")
    keys = [r.requestKey for r in pages.select("requestKey").distinct().orderBy("requestKey").limit(8).collect()]
    given = spark.createDataFrame([(k,) for k in keys], "requestKey string")
    got = crawl.extract_entity(spark, sf_small, entity, given, topic_output=str(tmp_path / "messages"))
    want = whole.filter(whole[key].isin(keys))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(str(tmp_path / "messages")).count() == got.count() > 0
    if entity in ("comment", "subscription", "like"):
        few = crawl.extract_entity(spark, sf_small, entity, given, topic_output=str(tmp_path / "few"), limit=1)
        few = few.filter("parentID = id") if entity == "comment" else few
        assert 0 < few.groupBy(key).count().agg({"count": "max"}).first()[0] <= 1


def test_snapshot_merges_each_file_once(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/videos.parquet")
    archive, snapshot = str(tmp_path / "archive"), str(tmp_path / "snapshot")

    def merge():
        return sorted(map(repr, analytics.video_snapshot(spark, archive, snapshot).collect()))

    rows.filter("viewCount % 2 = 0").write.parquet(f"{archive}/videos.parquet")
    first = merge()
    assert merge() == first
    rows.filter("viewCount % 2 != 0 or viewCount is null").write.mode("append").parquet(f"{archive}/videos.parquet")
    both = merge()
    assert both == merge() == sorted(map(repr, compact(rows, "video").collect())) != first


def test_hot_thread_is_split(spark, sf_small):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        from ripple.operators.threads import thread_view
        comments = spark.read.parquet(f"{sf_small}/comments.parquet").repartition(8)
        view = thread_view(comments)
        view.collect()
        plan = view._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
