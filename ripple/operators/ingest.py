"""Entity records from landed API pages.

Each mapping reads items of the latest fetch of each page of one kind and
produces rows of an entity schema.  Counts may arrive quoted or bare and
are read as text then cast; times are RFC 3339 with offsets and become
epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions.ids import UNKNOWN_AUTHOR, author_id
from ripple.functions.sentiment import TextScorer
from ripple.functions.times import duration_seconds, epoch_millis, utc_date
from ripple.operators.comments import with_scores
from ripple.schemas import VIDEO_DEFAULTS, columns
from ripple.sources.pages import latest_pages, page_items

COMMENT_SNIPPET = (
    "struct<textOriginal: string, videoId: string, parentId: string, "
    "authorChannelId: struct<value: string>, authorChannelUrl: string, "
    "authorDisplayName: string, likeCount: string, publishedAt: string>"
)
SEARCH_ITEM = ("id struct<kind: string, videoId: string>, "
               "snippet struct<channelId: string, title: string, description: string, publishedAt: string>")
VIDEO_ITEM = (
    "id string, snippet struct<channelId: string, title: string, description: string, "
    "publishedAt: string, tags: array<string>, defaultAudioLanguage: string, defaultLanguage: string>, "
    "statistics struct<viewCount: string, likeCount: string, dislikeCount: string, commentCount: string>, "
    "contentDetails struct<duration: string>"
)
THREAD_ITEM = (
    f"id string, snippet struct<videoId: string, totalReplyCount: string, "
    f"topLevelComment: struct<id: string, snippet: {COMMENT_SNIPPET}>>, "
    f"replies struct<comments: array<struct<id: string, snippet: {COMMENT_SNIPPET}>>>"
)
REPLY_ITEM = f"id string, snippet {COMMENT_SNIPPET}"
CHANNEL_ITEM = (
    "id string, snippet struct<title: string, description: string, country: string, publishedAt: string>, "
    "contentDetails struct<relatedPlaylists: struct<favorites: string>>, "
    "statistics struct<viewCount: string, videoCount: string, subscriberCount: string, "
    "hiddenSubscriberCount: string>, status struct<longUploadsStatus: string>"
)
SUBSCRIPTION_ITEM = "snippet struct<resourceId: struct<channelId: string>, publishedAt: string>"
_RESOURCE = "struct<resourceId: struct<videoId: string, channelId: string>>"
ACTIVITY_ITEM = (
    f"snippet struct<type: string, publishedAt: string>, "
    f"contentDetails struct<like: {_RESOURCE}, favorite: {_RESOURCE}, playlistItem: {_RESOURCE}, "
    f"recommendation: {_RESOURCE}, subscription: {_RESOURCE}>"
)

# Activity types (lower-cased) that count as likes, with the branch holding the video.
LIKE_TYPES = {"like": "like", "favorite": "favorite", "playlistitem": "playlistItem",
              "recommendation": "recommendation"}

VIDEO_COLUMNS = columns("video")
COMMENT_COLUMNS = columns("comment")
CHANNEL_COLUMNS = columns("channel")


def _count(c: Column) -> Column:
    """A count read from quoted or bare integer text; missing gives 0."""
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))


def _ordered(df: DataFrame, n: int | None, key: str = "requestKey") -> DataFrame:
    """Keep the first ``n`` rows per key in response order, adding ``rank``."""
    w = Window.partitionBy(key).orderBy("pageNo", "pos")
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if n is None else ranked.filter(F.col("rank") <= n)


def search_hits(pages: DataFrame) -> DataFrame:
    """Search items that are videos, with their query, page and position."""
    items = page_items(pages, ["search"], SEARCH_ITEM)
    return items.filter(F.col("item.id.videoId").isNotNull())


def search_videos(pages: DataFrame) -> DataFrame:
    """Video stub records from search hits; fields a hit lacks take schema defaults."""
    hits = search_hits(pages)
    s = F.col("item.snippet")
    d = VIDEO_DEFAULTS
    return hits.select(
        F.col("item.id.videoId").alias("id"),
        s.channelId.alias("channelId"), s.title.alias("title"), s.description.alias("description"),
        F.lit(d["duration"]).cast("bigint").alias("duration"),
        F.array().cast("array<string>").alias("tags"),
        *[F.lit(d[c]).cast("bigint").alias(c) for c in ("viewCount", "likeCount", "dislikeCount", "commentCount")],
        F.lit(d["disabledComments"]).alias("disabledComments"),
        F.lit(d["defaultAudioLanguage"]).alias("defaultAudioLanguage"),
        F.lit(d["defaultLanguage"]).alias("defaultLanguage"),
        epoch_millis(s.publishedAt).alias("publishedAt"),
    )


def first_search_hits(pages: DataFrame, n: int) -> DataFrame:
    """First ``n`` video hits per query in response order: ``requestKey, rank, id``."""
    hits = search_hits(pages).select("requestKey", "pageNo", "pos", F.col("item.id.videoId").alias("id"))
    return _ordered(hits, n).select("requestKey", "rank", "id")


def video_details(pages: DataFrame) -> DataFrame:
    """Full video records; missing counts and duration give 0, languages ``unk``, tags []."""
    items = page_items(pages, ["videos"], VIDEO_ITEM)
    s, st = F.col("item.snippet"), F.col("item.statistics")
    return items.select(
        F.col("item.id").alias("id"),
        s.channelId.alias("channelId"), s.title.alias("title"), s.description.alias("description"),
        duration_seconds(F.col("item.contentDetails.duration")).alias("duration"),
        F.coalesce(s.tags, F.array().cast("array<string>")).alias("tags"),
        *[_count(st.getField(c)).alias(c) for c in ("viewCount", "likeCount", "dislikeCount", "commentCount")],
        F.lit(False).alias("disabledComments"),
        F.coalesce(s.defaultAudioLanguage, F.lit("unk")).alias("defaultAudioLanguage"),
        F.coalesce(s.defaultLanguage, F.lit("unk")).alias("defaultLanguage"),
        epoch_millis(s.publishedAt).alias("publishedAt"),
    )


def _comment(item: Column, video_id: Column, parent_id: Column) -> list[Column]:
    s = item.getField("snippet")
    return [
        item.getField("id").alias("id"),
        s.textOriginal.alias("text"),
        video_id.alias("videoId"),
        author_id(s.authorChannelId.value).alias("authorChannelId"),
        s.authorChannelUrl.alias("authorChannelUrl"),
        s.authorDisplayName.alias("authorDisplayName"),
        s.likeCount.try_cast("bigint").alias("likeCount"),
        epoch_millis(s.publishedAt).alias("publishedAt"),
        parent_id.alias("parentID"),
    ]


def fetched_reply_items(pages: DataFrame) -> DataFrame:
    """Items of separately fetched reply pages (requestKey is the root comment id)."""
    return page_items(pages, ["comments"], REPLY_ITEM)


def fetched_replies(pages: DataFrame) -> DataFrame:
    """Comment records of fetched reply pages, linked by their own ``parentId``."""
    items = fetched_reply_items(pages)
    return items.select(*_comment(F.col("item"), F.col("item.snippet.videoId"),
                                  F.col("item.snippet.parentId")))


def thread_items(pages: DataFrame, max_threads: int | None = None) -> DataFrame:
    """Comment-thread items per video, optionally only the first ``max_threads``."""
    items = page_items(pages, ["commentThreads"], THREAD_ITEM)
    if max_threads is not None:
        items = _ordered(items, max_threads)
    return items


# Threads whose page holds only some of their replies.
_PARTIAL = "total > 0 and size(inline) != total"


def _threads(pages: DataFrame, max_threads: int | None = None) -> DataFrame:
    """Each thread's root item, video, number of replies and the replies on its own page."""
    threads = thread_items(pages, max_threads)
    top = F.col("item.snippet.topLevelComment")
    return threads.select(
        top.alias("top"),
        F.coalesce(top.snippet.videoId, F.col("item.snippet.videoId")).alias("videoId"),
        F.coalesce(F.col("item.snippet.totalReplyCount").try_cast("bigint"), F.lit(0)).alias("total"),
        F.coalesce(F.col("item.replies.comments"),
                   F.array().cast(f"array<struct<id: string, snippet: {COMMENT_SNIPPET}>>")).alias("inline"),
    ).withColumn("rootId", F.col("top.id"))


def partial_threads(pages: DataFrame) -> DataFrame:
    """Roots whose replies have to be fetched separately: ``videoId, rootId``."""
    return _threads(pages).filter(_PARTIAL).select("videoId", "rootId")


def thread_comments(pages: DataFrame, max_threads: int | None = None) -> DataFrame:
    """Comment records from thread pages: each root and its replies.

    A thread with no replies gives its root only; complete inline replies are
    used as they are; otherwise the replies are all items of the fetched
    reply pages keyed by the root id (none if those failed).  Replies take
    the root's video and the root's id as parent.  ``max_threads`` keeps the
    first threads of each video in response order, with all their replies.
    """
    t = _threads(pages, max_threads)
    # Roots and complete inline replies come from one pass over the pages.
    complete = (F.col("total") > 0) & (F.size("inline") == F.col("total"))
    landed = F.concat(F.array("top"), F.when(complete, F.col("inline")).otherwise(F.slice("inline", 1, 0)))
    landed = t.select("videoId", "rootId", F.explode(landed).alias("r")) \
        .select(*_comment(F.col("r"), F.col("videoId"), F.col("rootId")))
    partial = t.filter(_PARTIAL).select("videoId", "rootId")
    fetched = fetched_reply_items(pages).select(F.col("requestKey").alias("rootId"), F.col("item").alias("r"))
    completed = partial.join(fetched, "rootId").select(*_comment(F.col("r"), F.col("videoId"), F.col("rootId")))
    return landed.unionByName(completed)


def _channel_rows(pages: DataFrame) -> DataFrame:
    items = page_items(pages, ["channels"], CHANNEL_ITEM)
    s, st = F.col("item.snippet"), F.col("item.statistics")
    hidden = F.coalesce(F.lower(st.hiddenSubscriberCount) == "true", F.lit(False))
    return items.select(
        "requestKey", "fetchedAt", "fetch_id", "pos",
        F.col("item.id").alias("id"),
        s.title.alias("title"), s.description.alias("description"), s.country.alias("country"),
        F.coalesce(F.col("item.status.longUploadsStatus") == "allowed", F.lit(False)).alias("verified"),
        F.col("item.contentDetails.relatedPlaylists.favorites").alias("likedVideosPlaylistId"),
        _count(st.viewCount).alias("viewCount"),
        F.when(hidden, F.lit(-1).cast("bigint")).otherwise(_count(st.subscriberCount)).alias("subscriberCount"),
        hidden.alias("hiddensubscribercount"),
        _count(st.videoCount).alias("videoCount"),
        epoch_millis(s.publishedAt).alias("publishedAt"),
    )


def channel_profiles(pages: DataFrame) -> DataFrame:
    """Channel records; a hidden subscriber count becomes -1."""
    return _channel_rows(pages).select(*CHANNEL_COLUMNS)


def subscription_edges(pages: DataFrame, max_per_user: int | None = None) -> DataFrame:
    """Edges from the requested channel to each subscribed channel, or its first ``max_per_user``."""
    items = page_items(pages, ["subscriptions"], SUBSCRIPTION_ITEM)
    if max_per_user is not None:
        items = _ordered(items, max_per_user)
    return items.select(
        F.col("requestKey").alias("subscriberId"),
        F.col("item.snippet.resourceId.channelId").alias("channelId"),
        epoch_millis(F.col("item.snippet.publishedAt")).alias("publishedAt"),
    )


def _activities(pages: DataFrame) -> DataFrame:
    items = page_items(pages, ["activities"], ACTIVITY_ITEM)
    return items.withColumn("_type", F.lower(F.col("item.snippet.type")))


def activity_subscriptions(pages: DataFrame, max_per_user: int | None = None) -> DataFrame:
    """Subscription edges from activity logs of type ``subscription``, or each user's first ``max_per_user``."""
    acts = _activities(pages).filter(F.col("_type") == "subscription")
    if max_per_user is not None:
        acts = _ordered(acts, max_per_user)
    return acts.select(
        F.col("requestKey").alias("subscriberId"),
        F.col("item.contentDetails.subscription.resourceId.channelId").alias("channelId"),
        epoch_millis(F.col("item.snippet.publishedAt")).alias("publishedAt"),
    )


def _like_rows(pages: DataFrame) -> DataFrame:
    acts = _activities(pages).filter(F.col("_type").isin(list(LIKE_TYPES)))
    video = None
    for typ, branch in LIKE_TYPES.items():
        v = F.col(f"item.contentDetails.{branch}.resourceId.videoId")
        video = F.when(F.col("_type") == typ, v) if video is None else video.when(F.col("_type") == typ, v)
    return acts.select(
        "pageNo", "pos",
        F.col("requestKey").alias("userId"),
        video.alias("videoId"),
        epoch_millis(F.col("item.snippet.publishedAt")).alias("publishedAt"),
    )


def like_activities(pages: DataFrame) -> DataFrame:
    """Like edges from activities of type like, favorite, playlist item or recommendation."""
    return _like_rows(pages).select("userId", "videoId", "publishedAt")


def first_likes_per_user(pages: DataFrame, n: int) -> DataFrame:
    """First ``n`` like activities per user in response order, after the type filter."""
    ranked = _ordered(_like_rows(pages), n, key="userId")
    return ranked.select("userId", "rank", "videoId", "publishedAt")


def subscription_sources(pages: DataFrame) -> DataFrame:
    """Per user with a subscription request: did page 0 succeed, or fail on quota?"""
    first = latest_pages(pages, ["subscriptions"]).filter(F.col("pageNo") == 0)
    return first.select(
        F.col("requestKey").alias("subscriberId"),
        F.col("body").isNotNull().alias("ok"),
        F.coalesce(F.col("error").contains("quota"), F.lit(False)).alias("quota"),
    )


def resolve_subscriptions(pages: DataFrame, max_per_user: int | None = None) -> DataFrame:
    """Each user's edges from the direct list, or from activities when it failed otherwise.

    A successful request is used even when empty; a quota failure gives no
    edges.  Users are matched by semi-joins, so edge rows are never repeated.
    """
    sources = subscription_sources(pages)
    direct = subscription_edges(pages, max_per_user).join(sources.filter("ok"), "subscriberId", "left_semi")
    fallback = activity_subscriptions(pages, max_per_user).join(
        sources.filter(~F.col("ok") & ~F.col("quota")), "subscriberId", "left_semi")
    return direct.unionByName(fallback)


def commenters(comments: DataFrame) -> DataFrame:
    """Distinct known comment authors: column ``id``."""
    return comments.filter(F.col("authorChannelId") != UNKNOWN_AUTHOR) \
        .select(F.col("authorChannelId").alias("id")).distinct()


def commenter_profiles(pages: DataFrame, comments: DataFrame | None = None) -> DataFrame:
    """One channel record per distinct commenter, from the page fetched last."""
    authors = commenters(comments if comments is not None else thread_comments(pages))
    rows = _channel_rows(pages).join(authors, "id", "left_semi")
    best = F.max(F.struct("fetchedAt", "fetch_id", "pos", *[c for c in CHANNEL_COLUMNS if c != "id"]))
    picked = rows.groupBy("id").agg(best.alias("_b"))
    return picked.select("id", *[F.col(f"_b.{c}").alias(c) for c in CHANNEL_COLUMNS if c != "id"])


def commenter_edges(pages: DataFrame, comments: DataFrame | None = None, max_subscriptions: int | None = None,
                    max_likes: int | None = None) -> DataFrame:
    """Resolved subscriptions and like activities of every distinct commenter, or the first of each.

    ``kind, source, target, publishedAt``; each source row appears once.
    """
    authors = commenters(comments if comments is not None else thread_comments(pages))
    subs = resolve_subscriptions(pages, max_subscriptions).join(authors.withColumnRenamed("id", "subscriberId"),
                                             "subscriberId", "left_semi")
    likes = like_activities(pages) if max_likes is None else first_likes_per_user(pages, max_likes).drop("rank")
    likes = likes.join(authors.withColumnRenamed("id", "userId"), "userId", "left_semi")
    return subs.select(F.lit("subscription").alias("kind"), F.col("subscriberId").alias("source"),
                       F.col("channelId").alias("target"), "publishedAt").unionByName(
        likes.select(F.lit("like").alias("kind"), F.col("userId").alias("source"),
                     F.col("videoId").alias("target"), "publishedAt"))


def query_response(pages: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """Per search query and UTC day: comments, known commenters and mean sentiment under the videos it found.

    Each comment is scored once, whatever number of queries found its video.
    """
    found = search_hits(pages).select(F.col("requestKey").alias("query"), F.col("item.id.videoId").alias("videoId"))
    scored = with_scores(thread_comments(pages).select("videoId", "authorChannelId", "text", "publishedAt"), scorer=scorer)
    known = F.when(F.col("authorChannelId") != UNKNOWN_AUTHOR, F.col("authorChannelId"))
    return (scored.join(found.distinct(), "videoId").groupBy("query", utc_date("publishedAt").alias("day"))
            .agg(F.count("*").alias("comments"), F.count_distinct(known).alias("commenters"),
                 F.count("sentiment").alias("scored"), F.avg("sentiment").alias("avgSentiment")))
