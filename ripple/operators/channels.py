"""Channel features and subscription-graph degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.ids import UNKNOWN_AUTHOR
from ripple.functions.stats import ratio_or_zero
from ripple.functions.text import has_country, word_count
from ripple.session import stored


def followee_counts(subscriptions: DataFrame) -> DataFrame:
    """Out-degree per subscriber, repeated rows included: ``subscriberId, followeeCount``."""
    return subscriptions.groupBy("subscriberId").agg(F.count(F.lit(1)).alias("followeeCount"))


def follower_counts(subscriptions: DataFrame) -> DataFrame:
    """In-degree per channel: rows, distinct subscribers, first and last time."""
    return subscriptions.groupBy("channelId").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_distinct("subscriberId").alias("followers"),
        F.min("publishedAt").alias("firstAt"),
        F.max("publishedAt").alias("lastAt"),
    )


def channel_features(channels: DataFrame) -> DataFrame:
    """What a channel row tells by itself: ``title`` and ``description`` become word counts, ``country`` a not-NULL flag."""
    return channels.select(
        "id",
        word_count("title").alias("title"),
        word_count("description").alias("description"),
        has_country("country").alias("country"),
        "verified", "likedVideosPlaylistId", "viewCount", "subscriberCount",
        "hiddensubscribercount", "videoCount", "publishedAt",
    )


def with_followee_counts(features: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``followeeCount`` (0 if none) from ``counts`` (``subscriberId, followeeCount``) and ``sf_ratio``.

    The counts are written first, so that Spark can split the join on a channel with very many rows.
    """
    counts = stored(counts, "followee-counts")
    followees = F.coalesce(F.col("followeeCount"), F.lit(0)).cast("bigint")
    return features.join(counts, features["id"] == counts["subscriberId"], "left").select(
        *features.columns, followees.alias("followeeCount"),
        ratio_or_zero(F.col("subscriberCount"), followees).alias("sf_ratio"))


def channel_view(channels: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One feature row per channel row.

    Besides ``channel_features``, ``followeeCount`` counts the channel's subscription rows
    and ``sf_ratio`` is ``subscriberCount / followeeCount`` when it follows anyone, else 0.0.
    """
    return with_followee_counts(channel_features(channels), followee_counts(subscriptions))


def channel_engagement(channels: DataFrame, subscriptions: DataFrame,
                       comments: DataFrame) -> DataFrame:
    """Per distinct channel: best subscriber count, followees, sf-ratio, comment activity."""
    profiles = channels.groupBy("id").agg(F.max("subscriberCount").alias("subscriberCount"))
    follows = followee_counts(subscriptions).withColumnRenamed("subscriberId", "id")
    activity = comments.groupBy(F.col("authorChannelId").alias("id")).agg(
        F.count_distinct("id").alias("comments"),
        F.count_distinct(F.when(F.col("parentID") == F.col("id"), F.col("id"))).alias("threads"),
        F.count_distinct("videoId").alias("videos"),
    )
    joined = profiles.join(follows, "id", "left").join(activity, "id", "left")
    followees = F.coalesce(F.col("followeeCount"), F.lit(0)).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "id", "subscriberCount", followees.alias("followeeCount"),
        ratio_or_zero(F.col("subscriberCount"), followees).alias("sfRatio"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("comments", "threads", "videos")],
    )


def audience_loyalty(videos: DataFrame, comments: DataFrame, likes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per channel: distinct users who comment on or like its videos, who subscribe, and who do both.

    Unknown authors are no users.  Users are reduced to one row per video before the join, so a video with very many
    comments costs no more than its distinct users.
    """
    owned = videos.select("channelId", F.col("id").alias("videoId")).distinct()
    seen = (comments.select("videoId", F.col("authorChannelId").alias("user"), F.lit(1).alias("comment"), F.lit(0).alias("like"))
            .unionByName(likes.select("videoId", F.col("userId").alias("user"), F.lit(0).alias("comment"), F.lit(1).alias("like")))
            .filter(F.col("user") != UNKNOWN_AUTHOR)
            .groupBy("videoId", "user").agg(F.max("comment").alias("comment"), F.max("like").alias("like")))
    users = seen.join(owned, "videoId").groupBy("channelId", "user").agg(
        F.max("comment").alias("comment"), F.max("like").alias("like"), F.lit(0).alias("follows"))
    follows = subscriptions.filter(F.col("subscriberId") != UNKNOWN_AUTHOR).select(
        "channelId", F.col("subscriberId").alias("user"), F.lit(0).alias("comment"), F.lit(0).alias("like"),
        F.lit(1).alias("follows"))
    both = users.unionByName(follows).groupBy("channelId", "user").agg(
        *(F.max(c).alias(c) for c in ("comment", "like", "follows")))
    present = F.greatest("comment", "like")
    counts = both.groupBy("channelId").agg(
        F.sum("comment").alias("commenters"), F.sum("like").alias("likers"), F.sum(present).alias("audience"),
        F.sum("follows").alias("subscribers"), F.sum(present * F.col("follows")).alias("loyal"))
    return videos.select("channelId").distinct().join(counts, "channelId", "left").na.fill(0)
