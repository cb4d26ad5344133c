"""Crawl bookkeeping: seen ledger, single-entity extraction, full dataset extraction.

The seen ledger is a set of ``(namespace, id)`` pairs, namespace
``<entity>-<dataset>``, recording what has already been published so a rerun
skips finished work.  All filters against it are anti-joins applied before
any JSON of the skipped pages is parsed further.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.operators import ingest
from ripple.sources.messages import Registry, frame_records
from ripple.sources.pages import PAGE_KEY, latest_pages

ENTITIES = ("video", "comment", "channel", "subscription", "like")


def namespace(entity: str, dataset: str) -> str:
    return f"{entity}-{dataset}"


def seen_ids(ledger: DataFrame, entity: str, dataset: str) -> DataFrame:
    """Ids of one namespace of the ledger: column ``id``."""
    return ledger.filter(F.col("namespace") == namespace(entity, dataset)).select("id")


def unseen_videos(pages: DataFrame, ledger: DataFrame, dataset: str) -> DataFrame:
    """Search-hit videos not yet published for ``dataset``, each once.

    ``firstQuery`` is the query of the first hit by (requestKey, pageNo, pos).
    """
    hits = ingest.search_hits(pages).select(F.col("item.id.videoId").alias("id"), "requestKey", "pageNo", "pos")
    fresh = hits.join(seen_ids(ledger, "video", dataset), "id", "left_anti")
    first = fresh.groupBy("id").agg(F.min(F.struct("requestKey", "pageNo", "pos")).alias("_f"))
    return first.select("id", F.col("_f.requestKey").alias("firstQuery"))


def unseen_commenters(pages: DataFrame, ledger: DataFrame, dataset: str,
                      comments: DataFrame | None = None) -> DataFrame:
    """Known commenters whose channel is not yet published for ``dataset``, with comment counts."""
    c = comments if comments is not None else ingest.thread_comments(pages)
    counts = c.filter(F.col("authorChannelId") != "unk").groupBy("authorChannelId") \
        .agg(F.count(F.lit(1)).alias("comments"))
    seen = seen_ids(ledger, "channel", dataset).withColumnRenamed("id", "authorChannelId")
    return counts.join(seen, "authorChannelId", "left_anti")


def record_seen(ledger: DataFrame, dataset: str, videos: DataFrame, comments: DataFrame,
                channels: DataFrame) -> DataFrame:
    """The ledger with the ids of newly published videos, comments and channels added.

    Every existing pair is kept; each (namespace, id) appears once, so
    recording the same run twice changes nothing.
    """
    new = (videos.select(F.lit(namespace("video", dataset)).alias("namespace"), "id")
           .unionByName(comments.select(F.lit(namespace("comment", dataset)).alias("namespace"), "id"))
           .unionByName(channels.select(F.lit(namespace("channel", dataset)).alias("namespace"), "id")))
    return ledger.select("namespace", "id").unionByName(new).distinct()


def pages_for_keys(pages: DataFrame, keys: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Pages of the given kinds whose requestKey is in ``keys`` (column ``requestKey``)."""
    return pages.filter(F.col("kind").isin(list(kinds))).join(keys.select("requestKey"), "requestKey", "left_semi")


def extract_entity(pages: DataFrame, entity: str, keys: DataFrame, limit: int | None = None) -> DataFrame:
    """One entity's rows for the given request keys (video ids or channel ids).

    ``video`` and ``comment`` take video ids; the others channel ids.  For
    comments, the reply pages the kept threads need are included.  ``limit``
    keeps the first threads of each video, or the first subscriptions or likes
    of each user, in response order; videos and channels have one row per key.
    """
    if entity == "video":
        return ingest.video_details(pages_for_keys(pages, keys, ["videos"]))
    if entity == "comment":
        threads = pages_for_keys(pages, keys, ["commentThreads"])
        return ingest.thread_comments(threads.unionByName(pages.filter(F.col("kind") == "comments")), limit)
    if entity == "channel":
        return ingest.channel_profiles(pages_for_keys(pages, keys, ["channels"]))
    if entity == "subscription":
        return ingest.resolve_subscriptions(pages_for_keys(pages, keys, ["subscriptions", "activities"]), limit)
    if entity == "like":
        activities = pages_for_keys(pages, keys, ["activities"])
        return ingest.like_activities(activities) if limit is None else ingest.first_likes_per_user(activities, limit).drop("rank")
    raise ValueError(f"unknown entity {entity}")


def crawl_gaps(pages: DataFrame) -> DataFrame:
    """Pages that a further run has to fetch: ``kind, requestKey, pageNo, reason, error``.

    ``failed`` pages have no body in their latest fetch.  ``missing`` ones were never fetched although landed pages call
    for them: the page after one that names a next one, details and threads of the videos found, replies of threads that
    hold only some of theirs, and the channel, subscriptions and activities of commenters.
    """
    latest = latest_pages(pages)
    failed = latest.filter(F.col("body").isNull()).select(*PAGE_KEY, F.lit("failed").alias("reason"), "error")

    def first_pages(keys: DataFrame, column: str, *kinds: str) -> DataFrame:
        key = keys.select(F.col(column).alias("requestKey")).filter(F.col("requestKey").isNotNull()).distinct()
        return key.select(F.explode(F.array(*map(F.lit, kinds))).alias("kind"), "requestKey", F.lit(0).alias("pageNo"))

    following = latest.filter(F.get_json_object("body", "$.nextPageToken").isNotNull()).select(
        "kind", "requestKey", (F.col("pageNo") + 1).cast("int").alias("pageNo"))
    called = (following.unionByName(first_pages(ingest.search_videos(pages), "id", "videos", "commentThreads"))
              .unionByName(first_pages(ingest.partial_threads(pages), "rootId", "comments"))
              .unionByName(first_pages(ingest.commenters(ingest.thread_comments(pages)), "id",
                                       "channels", "subscriptions", "activities")))
    missing = called.distinct().join(pages.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_anti")
    return failed.unionByName(missing.select(*PAGE_KEY, F.lit("missing").alias("reason"), F.lit(None).cast("string").alias("error")))


def wanted_videos(pages: DataFrame, ledger: DataFrame | None, dataset: str, query: str | None = None,
                  max_videos: int | None = None) -> DataFrame:
    """Videos that a crawl has to fetch, in column ``requestKey``.

    These are the hits of one search ``query``, or of all, capped at ``max_videos`` per query in response order.
    Videos already in the ledger use up the cap but are skipped.
    """
    hits = ingest.search_hits(pages).select("requestKey", "pageNo", "pos", F.col("item.id.videoId").alias("id"))
    if query is not None:
        hits = hits.filter(F.col("requestKey") == query)
    if max_videos is not None:
        hits = ingest._ordered(hits, max_videos)
    wanted = hits.select("id").distinct()
    if ledger is not None:
        wanted = wanted.join(seen_ids(ledger, "video", dataset), "id", "left_anti")
    return wanted.select(F.col("id").alias("requestKey"))


def wanted_comments(pages: DataFrame, videos: DataFrame, ledger: DataFrame | None, dataset: str,
                    max_threads: int | None = None) -> DataFrame:
    """Comments of the wanted videos that are not in the ledger yet."""
    threads = pages_for_keys(pages, videos, ["commentThreads"]).unionByName(pages.filter(F.col("kind") == "comments"))
    comments = ingest.thread_comments(threads, max_threads)
    return comments if ledger is None else comments.join(seen_ids(ledger, "comment", dataset), "id", "left_anti")


def crawl_tables(pages: DataFrame, videos: DataFrame, comments: DataFrame, ledger: DataFrame | None, dataset: str,
                 max_subscriptions: int | None = None, max_likes: int | None = None) -> dict[str, DataFrame]:
    """Details of the wanted videos, and what their new comments' authors are, subscribe to and like.

    Users already in the ledger are skipped with all their edges.
    """
    fresh = comments.select("authorChannelId")
    if ledger is not None:
        known = seen_ids(ledger, "channel", dataset).withColumnRenamed("id", "authorChannelId")
        fresh = fresh.join(known, "authorChannelId", "left_anti")
    edges = ingest.commenter_edges(pages, fresh, max_subscriptions, max_likes)
    return {
        "video": ingest.video_details(pages_for_keys(pages, videos, ["videos"])),
        "channel": ingest.commenter_profiles(pages, fresh),
        "subscription": edges.filter(F.col("kind") == "subscription").select(
            F.col("source").alias("subscriberId"), F.col("target").alias("channelId"), "publishedAt"),
        "like": edges.filter(F.col("kind") == "like").select(
            F.col("source").alias("userId"), F.col("target").alias("videoId"), "publishedAt"),
    }


def route(tables: dict[str, DataFrame], dataset: str, registry: Registry, payload: str = "json") -> DataFrame:
    """Framed messages of every entity table, each to topic ``<entity>-<dataset>``."""
    out = None
    for entity in ENTITIES:
        if entity in tables:
            framed = frame_records(tables[entity], entity, dataset, registry, payload)
            out = framed if out is None else out.unionByName(framed)
    return out
