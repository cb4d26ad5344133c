"""The five feature views, each written as a Parquet table.

* ``video_view``        - one feature row per video row.
* ``channel_view``      - one feature row per channel row.
* ``comment_view``      - scored English and Italian comments with word counts.
* ``thread_view``       - thread statistics repeated on each comment of the thread.
* ``interaction_graph`` - who replied to whom, with the reply's sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.functions.sentiment import TextScorer
from ripple.operators import channels as channel_ops
from ripple.operators import comments as comment_ops
from ripple.operators import graph as graph_ops
from ripple.operators import threads as thread_ops
from ripple.operators import videos as video_ops
from ripple.plans.scoring_sql import language_sql, scored_comments_cte, sentiment_sql, utc_day_sql, word_count_sql
from ripple.session import scratch_path
from ripple.sources.sinks import write_table
from ripple.sources.tables import load


def _written(spark: SparkSession, df: DataFrame, name: str, output: str | None) -> DataFrame:
    path = output or scratch_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def video_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Video features from ``videos`` and ``comments``, written to ``output``."""
    df = video_ops.video_view(load(spark, folder, "videos"), load(spark, folder, "comments"))
    return _written(spark, df, "video_view", output)


VIDEO_VIEW_SQL = f"""
WITH counts AS (
  SELECT videoId, count(*) AS threadCount FROM comments WHERE parentID = id GROUP BY videoId)
SELECT v.id, v.channelId, {word_count_sql('v.title')} AS title,
       {word_count_sql('v.description')} AS description, v.duration,
       len(v.tags)::INTEGER AS tags, v.viewCount, v.likeCount, v.dislikeCount, v.commentCount,
       v.disabledComments, v.defaultAudioLanguage, v.defaultLanguage, v.publishedAt,
       contains(v.description, 'https') AS link,
       coalesce(c.threadCount, 0)::BIGINT AS threadCount,
       CASE WHEN coalesce(c.threadCount, 0) > 0
            THEN c.threadCount::DOUBLE / nullif(v.commentCount, 0) ELSE 0.0 END AS ct_ratio
FROM videos v LEFT JOIN counts c ON v.id = c.videoId
"""


def channel_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Channel features from ``channels`` and ``subscriptions``, written to ``output``."""
    df = channel_ops.channel_view(load(spark, folder, "channels"), load(spark, folder, "subscriptions"))
    return _written(spark, df, "channel_view", output)


CHANNEL_VIEW_SQL = f"""
WITH f AS (SELECT subscriberId, count(*) AS n FROM subscriptions GROUP BY subscriberId)
SELECT c.id, {word_count_sql('c.title')} AS title, {word_count_sql('c.description')} AS description,
       c.country IS NOT NULL AS country, c.verified, c.likedVideosPlaylistId, c.viewCount,
       c.subscriberCount, c.hiddensubscribercount, c.videoCount, c.publishedAt,
       coalesce(f.n, 0)::BIGINT AS followeeCount,
       CASE WHEN coalesce(f.n, 0) > 0 THEN c.subscriberCount::DOUBLE / f.n ELSE 0.0 END AS sf_ratio
FROM channels c LEFT JOIN f ON c.id = f.subscriberId
"""


def comment_view(spark: SparkSession, folder: str, output: str | None = None,
                 scorer: TextScorer | None = None) -> DataFrame:
    """Scored comments (English and Italian) with word counts, written to ``output``."""
    comments = load(spark, folder, "comments")
    return _written(spark, comment_ops.comment_view(comments, scorer), "comment_view", output)


COMMENT_VIEW_SQL = f"""
WITH {scored_comments_cte()}
SELECT id, text, videoId, authorChannelId, authorChannelUrl, authorDisplayName, likeCount,
       publishedAt, parentID, sentiment, textLength
FROM scored_comments WHERE sentiment IS NOT NULL
"""


def thread_view(spark: SparkSession, folder: str, output: str | None = None,
                scorer: TextScorer | None = None) -> DataFrame:
    """Thread statistics on every comment row of each scored thread, written to ``output``."""
    comments = load(spark, folder, "comments")
    return _written(spark, thread_ops.thread_view(comments, scorer), "thread_view", output)


def _thread_stats_sql(include_subtotal: bool) -> str:
    extra = """
  UNION ALL
  SELECT parentID, count(DISTINCT id) AS replies FROM comments WHERE parentID IS NOT NULL GROUP BY parentID""" \
        if include_subtotal else ""
    return f"""
{scored_comments_cte('parentID, id, text, likeCount, publishedAt')},
content AS (
  SELECT parentID, min(publishedAt) AS firstAt, max(publishedAt) AS lastAt,
         min(textLength) AS mintext, max(textLength) AS maxtext, avg(textLength) AS avgtext,
         stddev_samp(textLength) AS stdtext,
         min(likeCount) AS minLikeCount, max(likeCount) AS maxLikeCount,
         avg(likeCount) AS avgLikeCount, stddev_samp(likeCount) AS stdLikeCount,
         sum(CASE WHEN sentiment >= 3 THEN 1 ELSE 0 END)::BIGINT AS positiveCount,
         sum(CASE WHEN sentiment = 2 THEN 1 ELSE 0 END)::BIGINT AS neutralCount,
         sum(CASE WHEN sentiment <= 1 THEN 1 ELSE 0 END)::BIGINT AS negativeCount,
         min(sentiment) AS minSentiment, max(sentiment) AS maxSentiment,
         avg(sentiment) AS avgSentiment, stddev_samp(sentiment) AS stdSentiment,
         max(publishedAt) - min(publishedAt) AS duration
  FROM scored_comments WHERE parentID IS NOT NULL AND sentiment IS NOT NULL GROUP BY parentID),
vals AS (
  SELECT parentID, count(DISTINCT id) AS replies FROM comments WHERE parentID IS NOT NULL
  GROUP BY parentID, {utc_day_sql('publishedAt')}{extra}),
daily AS (
  SELECT parentID, sum(replies)::BIGINT AS totalReplies, avg(replies) AS avgRepliesPerDay,
         min(replies)::BIGINT AS minRepliesPerDay, max(replies)::BIGINT AS maxRepliesPerDay,
         stddev_samp(replies) AS stdRepliesPerDay
  FROM vals GROUP BY parentID),
stats AS (
  SELECT c.*, d.totalReplies, d.avgRepliesPerDay, d.minRepliesPerDay, d.maxRepliesPerDay,
         d.stdRepliesPerDay,
         (d.stdRepliesPerDay - d.avgRepliesPerDay) / nullif(d.stdRepliesPerDay + d.avgRepliesPerDay, 0)
           AS burstiness
  FROM content c JOIN daily d USING (parentID))
"""


THREAD_VIEW_SQL = f"""
WITH {_thread_stats_sql(True)}
SELECT s.*, m.videoId, m.authorChannelId
FROM stats s JOIN comments m ON m.parentID = s.parentID
"""

THREAD_SUMMARY_SQL = f"""
WITH {_thread_stats_sql(False)}
SELECT * FROM stats
"""


def thread_summary(spark: SparkSession, folder: str, scorer: TextScorer | None = None) -> DataFrame:
    """One statistics row per thread, with true daily figures."""
    return thread_ops.thread_summary(load(spark, folder, "comments"), scorer)


def interaction_graph(spark: SparkSession, folder: str, output: str | None = None,
                      scorer: TextScorer | None = None) -> DataFrame:
    """Who-replied-to-whom edges with sentiment, written to ``output``."""
    comments = load(spark, folder, "comments")
    return _written(spark, graph_ops.interaction_graph(comments, scorer), "interaction_graph", output)


def _edges_sql(condition: str) -> str:
    return f"""
WITH child AS (SELECT parentID, authorChannelId AS child, text, {language_sql('text')} AS language
               FROM comments WHERE parentID IS NOT NULL {condition})
SELECT p.authorChannelId AS parent, c.child, c.text, {sentiment_sql('c.text', 'c.language')} AS textScore
FROM child c JOIN comments p ON c.parentID = p.id
"""


INTERACTION_GRAPH_SQL = _edges_sql("")
REPLY_GRAPH_SQL = _edges_sql("AND id <> parentID")


def reply_graph(spark: SparkSession, folder: str, scorer: TextScorer | None = None) -> DataFrame:
    """Interaction graph without the self-edge of each thread root."""
    return graph_ops.reply_graph(load(spark, folder, "comments"), scorer)
