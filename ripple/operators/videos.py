"""Video features: thread counts, the video view, per-video sentiment and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.sentiment import TextScorer, polarity_flags
from ripple.functions.stats import ratio_or_zero
from ripple.functions.text import has_link, tag_count, word_count
from ripple.functions.times import utc_date
from ripple.operators.comments import with_scores
from ripple.schemas import columns

VIDEO_COLUMNS = columns("video")


def roots(comments: DataFrame) -> DataFrame:
    """Thread starters: rows whose parentID equals their id (NULL is no root)."""
    return comments.filter(F.col("parentID") == F.col("id"))


def thread_counts(comments: DataFrame) -> DataFrame:
    """Root comment rows per video (repeats counted): ``videoId, threadCount``."""
    return (roots(comments.select("id", "parentID", "videoId"))
            .groupBy("videoId").agg(F.count(F.lit(1)).alias("threadCount")))


def video_features(videos: DataFrame) -> DataFrame:
    """What a video row tells by itself: ``title`` and ``description`` become word counts and ``tags`` its size;
    ``link`` flags an ``https`` link in the description."""
    return videos.select(
        "id", "channelId",
        word_count("title").alias("title"),
        word_count("description").alias("description"),
        "duration",
        tag_count("tags").alias("tags"),
        "viewCount", "likeCount", "dislikeCount", "commentCount", "disabledComments",
        "defaultAudioLanguage", "defaultLanguage", "publishedAt",
        has_link("description").alias("link"),
    )


def with_thread_counts(features: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``threadCount`` (0 if none) from ``counts`` (``videoId, threadCount``) and ``ct_ratio``."""
    threads = F.coalesce(F.col("threadCount"), F.lit(0)).cast("bigint")
    return features.join(counts, features["id"] == counts["videoId"], "left").select(
        *features.columns, threads.alias("threadCount"),
        ratio_or_zero(threads, F.col("commentCount"), guard=threads).alias("ct_ratio"))


def video_view(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """One feature row per video row.

    Besides ``video_features``, ``threadCount`` counts root comments and
    ``ct_ratio`` is ``threadCount / commentCount`` when there are threads, else 0.0.
    """
    return with_thread_counts(video_features(videos), thread_counts(comments))


def video_sentiment(videos: DataFrame, comments: DataFrame,
                    scorer: TextScorer | None = None) -> DataFrame:
    """Per distinct video id: comment, scored and polarity counts, mean sentiment.

    Comments are scored and pre-aggregated per video before the join, so a
    video holding a large share of all comments costs one row per map task.
    """
    scored = with_scores(comments.select("videoId", "text"), scorer=scorer)
    flags = polarity_flags("sentiment")
    s = F.col("sentiment")
    per_video = scored.groupBy("videoId").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(s).alias("scored"),
        F.sum(F.when(s.isNotNull(), flags["positive"])).alias("positive"),
        F.sum(F.when(s.isNotNull(), flags["neutral"])).alias("neutral"),
        F.sum(F.when(s.isNotNull(), flags["negative"])).alias("negative"),
        F.avg(s).alias("avgSentiment"),
    )
    ids = videos.select(F.col("id").alias("videoId")).distinct()
    joined = ids.join(per_video, "videoId", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "videoId",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("comments", "scored", "positive", "neutral", "negative")],
        "avgSentiment",
    )


def video_daily_comments(comments: DataFrame) -> DataFrame:
    """Per video and UTC day: distinct comments, new threads and commenters."""
    c = comments.select("id", "parentID", "videoId", "authorChannelId",
                        utc_date("publishedAt").alias("day"))
    return c.groupBy("videoId", "day").agg(
        F.count_distinct("id").alias("comments"),
        F.count_distinct(F.when(F.col("parentID") == F.col("id"), F.col("id"))).alias("threads"),
        F.count_distinct("authorChannelId").alias("commenters"),
    )


def video_engagement(videos: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Per distinct video id: audience reach and engagement.

    ``viewCount`` is the largest archived view count (a search stub's -1
    loses to a full record); ``likes`` counts like rows and ``likers`` distinct
    users; ``comments`` and ``commenters`` count distinct comment ids and
    authors; ``engagementRate`` is ``(likes + comments) / viewCount`` when
    views are positive, else NULL.  Likes and comments are pre-aggregated
    per video before the joins, so a very popular video costs one row per
    map task.
    """
    reach = videos.groupBy(F.col("id").alias("videoId")).agg(F.max("viewCount").alias("viewCount"))
    liked = likes.groupBy("videoId").agg(F.count(F.lit(1)).alias("likes"),
                                         F.count_distinct("userId").alias("likers"))
    talked = comments.groupBy("videoId").agg(F.count_distinct("id").alias("comments"),
                                             F.count_distinct("authorChannelId").alias("commenters"))
    joined = reach.join(liked, "videoId", "left").join(talked, "videoId", "left")
    zero = F.lit(0).cast("bigint")
    counts = {c: F.coalesce(F.col(c), zero) for c in ("likes", "likers", "comments", "commenters")}
    rate = F.when(F.col("viewCount") > 0,
                  (counts["likes"] + counts["comments"]).cast("double") / F.col("viewCount"))
    return joined.select("videoId", "viewCount", *[v.alias(k) for k, v in counts.items()],
                         rate.alias("engagementRate"))
