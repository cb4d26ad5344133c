"""Aggregate, graph and compaction jobs over the entity tables.

Thread and activity statistics, language and sentence scoring, per-video
sentiment, subscription and like graphs with PageRank and communities, and
snapshot compaction of the append-only archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.sentiment import TextScorer
from ripple.operators import activity as activity_ops
from ripple.operators import channels as channel_ops
from ripple.operators import comments as comment_ops
from ripple.operators import graph as graph_ops
from ripple.operators import snapshots as snapshot_ops
from ripple.operators import threads as thread_ops
from ripple.operators import trained
from ripple.operators import videos as video_ops
from ripple.plans.scoring_sql import (
    class_sql,
    language_sql,
    scored_comments_cte,
    sentences_sql,
    sentiment_sql,
    utc_day_sql,
)
from ripple.schemas import VIDEO_DDL, columns
from ripple.session import scratch_path
from ripple.sources.sinks import export_csv as write_csv
from ripple.sources.sinks import VersionedTable, read_csv
from ripple.sources.tables import load

# Number of largest threads kept per video by ``top_threads_per_video``.
TOP_THREADS = 3


def thread_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Root comment rows per video."""
    return video_ops.thread_counts(load(spark, folder, "comments"))


THREAD_COUNTS_SQL = """
SELECT videoId, count(*) AS threadCount FROM comments WHERE parentID = id GROUP BY videoId
"""


def followee_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rows per subscriber."""
    return channel_ops.followee_counts(load(spark, folder, "subscriptions"))


FOLLOWEE_COUNTS_SQL = """
SELECT subscriberId, count(*) AS followeeCount FROM subscriptions GROUP BY subscriberId
"""


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rows, distinct subscribers and time span per target channel."""
    return channel_ops.follower_counts(load(spark, folder, "subscriptions"))


FOLLOWER_COUNTS_SQL = """
SELECT channelId, count(*) AS edges, count(DISTINCT subscriberId) AS followers,
       min(publishedAt) AS firstAt, max(publishedAt) AS lastAt
FROM subscriptions GROUP BY channelId
"""


def daily_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comments per thread and UTC day, with thread and overall subtotals."""
    return thread_ops.daily_replies(load(spark, folder, "comments"))


DAILY_REPLIES_SQL = f"""
SELECT parentID, day, (grouping(parentID) + grouping(day))::INTEGER AS level,
       count(DISTINCT id) AS replies
FROM (SELECT parentID, {utc_day_sql('publishedAt')} AS day, id FROM comments)
GROUP BY ROLLUP (parentID, day)
"""


def daily_reply_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-count statistics per thread, with the thread total as an extra value."""
    return thread_ops.daily_reply_stats(load(spark, folder, "comments"))


DAILY_REPLY_STATS_SQL = f"""
WITH vals AS (
  SELECT parentID, count(DISTINCT id) AS replies FROM comments WHERE parentID IS NOT NULL
  GROUP BY parentID, {utc_day_sql('publishedAt')}
  UNION ALL
  SELECT parentID, count(DISTINCT id) FROM comments WHERE parentID IS NOT NULL GROUP BY parentID),
s AS (
  SELECT parentID, sum(replies)::BIGINT AS totalReplies, avg(replies) AS avgRepliesPerDay,
         min(replies)::BIGINT AS minRepliesPerDay, max(replies)::BIGINT AS maxRepliesPerDay,
         stddev_samp(replies) AS stdRepliesPerDay
  FROM vals GROUP BY parentID)
SELECT *, (stdRepliesPerDay - avgRepliesPerDay) / nullif(stdRepliesPerDay + avgRepliesPerDay, 0)
          AS burstiness
FROM s
"""


def thread_content_stats(spark: SparkSession, folder: str,
                         scorer: TextScorer | None = None) -> DataFrame:
    """Span, length, like and sentiment statistics over scored rows per thread."""
    stats = thread_ops.thread_content_stats(load(spark, folder, "comments"), scorer)
    return thread_content_stats_columns(stats)


THREAD_CONTENT_STATS_SQL = f"""
WITH {scored_comments_cte('parentID, id, text, likeCount, publishedAt')}
SELECT parentID, min(publishedAt) AS firstAt, max(publishedAt) AS lastAt,
       max(publishedAt) - min(publishedAt) AS duration,
       min(textLength) AS mintext, max(textLength) AS maxtext, avg(textLength) AS avgtext,
       stddev_samp(textLength) AS stdtext,
       min(likeCount) AS minLikeCount, max(likeCount) AS maxLikeCount,
       avg(likeCount) AS avgLikeCount, stddev_samp(likeCount) AS stdLikeCount,
       sum(CASE WHEN sentiment >= 3 THEN 1 ELSE 0 END)::BIGINT AS positiveCount,
       sum(CASE WHEN sentiment = 2 THEN 1 ELSE 0 END)::BIGINT AS neutralCount,
       sum(CASE WHEN sentiment <= 1 THEN 1 ELSE 0 END)::BIGINT AS negativeCount,
       min(sentiment) AS minSentiment, max(sentiment) AS maxSentiment,
       avg(sentiment) AS avgSentiment, stddev_samp(sentiment) AS stdSentiment
FROM scored_comments WHERE parentID IS NOT NULL AND sentiment IS NOT NULL GROUP BY parentID
"""


def thread_content_stats_columns(df: DataFrame) -> DataFrame:
    """Order of the content statistics as published."""
    order = ["parentID", "firstAt", "lastAt", "duration"] + [
        c for c in thread_ops.CONTENT_COLUMNS if c not in ("parentID", "firstAt", "lastAt", "duration")]
    return df.select(*order)


def comment_language(spark: SparkSession, folder: str, scorer: TextScorer | None = None) -> DataFrame:
    """Stop-word language label of every comment row."""
    return comment_ops.comment_language(load(spark, folder, "comments"), scorer)


COMMENT_LANGUAGE_SQL = f"SELECT id, {language_sql('text')} AS language FROM comments"


def sentence_scores(spark: SparkSession, folder: str, scorer: TextScorer | None = None) -> DataFrame:
    """Sentences of English and Italian comments with their 0-4 class."""
    return comment_ops.sentence_scores(load(spark, folder, "comments"), scorer)


SENTENCE_SCORES_SQL = f"""
WITH l AS (SELECT id, text, {language_sql('text')} AS language FROM comments),
s AS (SELECT id, unnest(list_zip(range(len({sentences_sql('text')})), {sentences_sql('text')})) AS p
      FROM l WHERE language IN ('en', 'it'))
SELECT id, p[1]::INTEGER AS sentenceNo, p[2] AS sentence, {class_sql('p[2]')} AS class FROM s
"""


def sentiment_class(spark: SparkSession, folder: str, scorer: TextScorer | None = None) -> DataFrame:
    """Three-way sentiment class of each scored comment row."""
    return comment_ops.comment_sentiment_class(load(spark, folder, "comments"), scorer)


SENTIMENT_CLASS_SQL = f"""
WITH {scored_comments_cte('id, text')}
SELECT id, sentiment,
       (CASE WHEN sentiment <= 1 THEN 0 WHEN sentiment = 2 THEN 1 ELSE 3 END)::INTEGER AS sentimentClass
FROM scored_comments WHERE sentiment IS NOT NULL
"""


def video_sentiment(spark: SparkSession, folder: str, scorer: TextScorer | None = None) -> DataFrame:
    """Comment, scored and polarity counts and mean sentiment per video."""
    return video_ops.video_sentiment(load(spark, folder, "videos"),
                                     load(spark, folder, "comments"), scorer)


VIDEO_SENTIMENT_SQL = f"""
WITH {scored_comments_cte('videoId, text')},
per AS (
  SELECT videoId, count(*) AS comments, count(sentiment) AS scored,
         sum(CASE WHEN sentiment >= 3 THEN 1 ELSE 0 END) AS positive,
         sum(CASE WHEN sentiment = 2 THEN 1 ELSE 0 END) AS neutral,
         sum(CASE WHEN sentiment <= 1 THEN 1 ELSE 0 END) AS negative,
         avg(sentiment) AS avgSentiment
  FROM scored_comments GROUP BY videoId)
SELECT v.videoId, coalesce(comments, 0)::BIGINT AS comments, coalesce(scored, 0)::BIGINT AS scored,
       coalesce(positive, 0)::BIGINT AS positive, coalesce(neutral, 0)::BIGINT AS neutral,
       coalesce(negative, 0)::BIGINT AS negative, avgSentiment
FROM (SELECT DISTINCT id AS videoId FROM videos) v LEFT JOIN per USING (videoId)
"""


def video_daily_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Daily comments, new threads and commenters per video."""
    return video_ops.video_daily_comments(load(spark, folder, "comments"))


VIDEO_DAILY_COMMENTS_SQL = """
SELECT videoId, CAST(make_timestamp(publishedAt * 1000) AS DATE) AS day,
       count(DISTINCT id) AS comments,
       count(DISTINCT CASE WHEN parentID = id THEN id END) AS threads,
       count(DISTINCT authorChannelId) AS commenters
FROM comments GROUP BY ALL
"""


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per commenter: comments, threads, replies, videos and replies received."""
    return activity_ops.author_activity(load(spark, folder, "comments"))


AUTHOR_ACTIVITY_SQL = """
WITH own AS (
  SELECT authorChannelId, count(DISTINCT id) AS comments,
         count(DISTINCT CASE WHEN parentID = id THEN id END) AS threads,
         count(DISTINCT CASE WHEN parentID IS NOT NULL AND parentID <> id THEN id END) AS replies,
         count(DISTINCT videoId) AS videos
  FROM comments GROUP BY authorChannelId),
started AS (SELECT DISTINCT id AS rootId, authorChannelId AS owner FROM comments WHERE parentID = id),
rec AS (
  SELECT s.owner, count(DISTINCT c.id) AS received
  FROM comments c JOIN started s ON c.parentID = s.rootId
  WHERE c.authorChannelId <> s.owner GROUP BY s.owner)
SELECT o.authorChannelId, o.comments, o.threads, o.replies, o.videos,
       coalesce(r.received, 0)::BIGINT AS received
FROM own o LEFT JOIN rec r ON o.authorChannelId = r.owner
"""


def orphan_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Replies whose root is absent from the comment table."""
    return activity_ops.orphan_replies(load(spark, folder, "comments"))


ORPHAN_REPLIES_SQL = """
SELECT id, min(parentID) AS parentID, count(*) AS rows
FROM comments c
WHERE parentID IS NOT NULL AND parentID <> id
  AND NOT EXISTS (SELECT 1 FROM comments p WHERE p.id = c.parentID)
GROUP BY id
"""


def top_threads_per_video(spark: SparkSession, folder: str, k: int = TOP_THREADS) -> DataFrame:
    """The ``k`` largest threads of each video."""
    return thread_ops.top_threads_per_video(load(spark, folder, "comments"), k)


TOP_THREADS_PER_VIDEO_SQL = f"""
WITH t AS (
  SELECT parentID, count(DISTINCT id) AS size,
         coalesce(min(CASE WHEN id = parentID THEN videoId END), min(videoId)) AS videoId
  FROM comments WHERE parentID IS NOT NULL GROUP BY parentID),
r AS (SELECT *, row_number() OVER (PARTITION BY videoId ORDER BY size DESC, parentID ASC) AS rank FROM t)
SELECT videoId, rank::INTEGER AS rank, parentID, size FROM r WHERE rank <= {TOP_THREADS}
"""


def approx_commenters_per_video(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct commenters per video."""
    return activity_ops.approx_commenters_per_video(load(spark, folder, "comments"))


def approx_thread_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate thread-size quantiles with exact maximum and thread count."""
    return thread_ops.approx_thread_size_quantiles(load(spark, folder, "comments"))


def channel_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Channel profile, followee count, sf-ratio and comment activity per channel id."""
    return channel_ops.channel_engagement(load(spark, folder, "channels"),
                                          load(spark, folder, "subscriptions"),
                                          load(spark, folder, "comments"))


CHANNEL_ENGAGEMENT_SQL = """
WITH p AS (SELECT id, max(subscriberCount) AS subscriberCount FROM channels GROUP BY id),
f AS (SELECT subscriberId AS id, count(*) AS n FROM subscriptions GROUP BY subscriberId),
a AS (SELECT authorChannelId AS id, count(DISTINCT id) AS comments,
             count(DISTINCT CASE WHEN parentID = id THEN id END) AS threads,
             count(DISTINCT videoId) AS videos
      FROM comments GROUP BY authorChannelId)
SELECT p.id, p.subscriberCount, coalesce(f.n, 0)::BIGINT AS followeeCount,
       CASE WHEN coalesce(f.n, 0) > 0 THEN p.subscriberCount::DOUBLE / f.n ELSE 0.0 END AS sfRatio,
       coalesce(a.comments, 0)::BIGINT AS comments, coalesce(a.threads, 0)::BIGINT AS threads,
       coalesce(a.videos, 0)::BIGINT AS videos
FROM p LEFT JOIN f USING (id) LEFT JOIN a USING (id)
"""


def interaction_edge_weights(spark: SparkSession, folder: str,
                             scorer: TextScorer | None = None) -> DataFrame:
    """Reply counts and mean sentiment per (parent, child) author pair."""
    return graph_ops.interaction_edge_weights(load(spark, folder, "comments"), scorer)


INTERACTION_EDGE_WEIGHTS_SQL = f"""
WITH child AS (SELECT parentID, authorChannelId AS child, text, {language_sql('text')} AS language
               FROM comments WHERE parentID IS NOT NULL AND id <> parentID),
e AS (SELECT p.authorChannelId AS parent, c.child, {sentiment_sql('c.text', 'c.language')} AS textScore
      FROM child c JOIN comments p ON c.parentID = p.id)
SELECT parent, child, count(*) AS replies, count(textScore) AS scored, avg(textScore) AS avgScore
FROM e GROUP BY parent, child
"""

_KNOWN_PAIRS_SQL = """
pairs AS (
  SELECT DISTINCT p.authorChannelId AS parent, c.authorChannelId AS child
  FROM comments c JOIN comments p ON c.parentID = p.id
  WHERE c.parentID IS NOT NULL AND c.id <> c.parentID
    AND p.authorChannelId <> 'unk' AND c.authorChannelId <> 'unk'
    AND p.authorChannelId <> c.authorChannelId)
"""


def reply_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: distinct users replied to, replied by, and both."""
    return graph_ops.reply_reciprocity(load(spark, folder, "comments"))


REPLY_RECIPROCITY_SQL = f"""
WITH {_KNOWN_PAIRS_SQL},
users AS (SELECT child AS u FROM pairs UNION SELECT parent FROM pairs)
SELECT u AS user,
       (SELECT count(*) FROM pairs WHERE child = u)::BIGINT AS repliedTo,
       (SELECT count(*) FROM pairs WHERE parent = u)::BIGINT AS repliedBy,
       (SELECT count(*) FROM pairs a JOIN pairs b ON a.parent = b.child AND a.child = b.parent
        WHERE a.child = u)::BIGINT AS mutual
FROM users
"""


def interaction_pagerank(spark: SparkSession, folder: str, scorer: TextScorer | None = None) -> DataFrame:
    """PageRank of users on the reply graph."""
    return graph_ops.interaction_pagerank(load(spark, folder, "comments"), scorer)


def interaction_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of users who replied to one another."""
    return graph_ops.interaction_components(load(spark, folder, "comments"))


def subscription_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of channels on the subscription graph."""
    return graph_ops.subscription_pagerank(load(spark, folder, "subscriptions"))


def mutual_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Channel pairs that subscribe to each other."""
    return graph_ops.mutual_subscriptions(load(spark, folder, "subscriptions"))


MUTUAL_SUBSCRIPTIONS_SQL = """
WITH f AS (SELECT subscriberId AS s, channelId AS c, min(publishedAt) AS t
           FROM subscriptions WHERE subscriberId <> channelId GROUP BY ALL)
SELECT x.s AS a, x.c AS b, greatest(x.t, y.t) AS since
FROM f x JOIN f y ON x.s = y.c AND x.c = y.s
WHERE x.s < x.c
"""


def like_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user-to-video like edges with count and time span."""
    return graph_ops.like_graph(load(spark, folder, "likes"))


LIKE_GRAPH_SQL = """
SELECT userId, videoId, count(*) AS likes, min(publishedAt) AS firstAt, max(publishedAt) AS lastAt
FROM likes GROUP BY userId, videoId
"""


def subscription_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subscription edges with multiplicity, first time and profile flags."""
    return graph_ops.subscription_graph(load(spark, folder, "subscriptions"), load(spark, folder, "channels"))


SUBSCRIPTION_GRAPH_SQL = """
SELECT subscriberId, channelId, count(*) AS edges, min(publishedAt) AS firstAt,
       subscriberId IN (SELECT id FROM channels) AS subscriberKnown,
       channelId IN (SELECT id FROM channels) AS channelKnown
FROM subscriptions GROUP BY subscriberId, channelId
"""


def _snapshot_job(spark: SparkSession, folder: str, table: str, entity: str,
                  output: str | None) -> DataFrame:
    """Merge a folder's archived rows into the snapshot at ``output``, which begins empty.

    A file of the archive is merged once: a run after new files arrived reads only those, and a run repeated after a
    failure changes nothing.  A file that was written again counts as a new one.
    """
    path = output or scratch_path(spark, f"{entity}_snapshot")
    rows = load(spark, folder, table).select(
        *columns(entity), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_written"))
    files = rows.select("_path", "_written").distinct()
    table = VersionedTable(spark, path)
    snapshot = table.read()
    if snapshot is None:
        return table.write(snapshot_ops.compact(rows, entity), files)
    merged = table.read_merged_files()
    new = files.join(merged, ["_path", "_written"], "left_anti")
    if new.isEmpty():
        return snapshot
    batch = rows.join(merged, ["_path", "_written"], "left_anti")
    return table.write(snapshot_ops.upsert(snapshot, batch, entity), merged.unionByName(new))


def comment_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One current row per comment id (highest like count), written to ``output``."""
    return _snapshot_job(spark, folder, "comments", "comment", output)


def video_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One current row per video id (full records over stubs), written to ``output``."""
    return _snapshot_job(spark, folder, "videos", "video", output)


def channel_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One current row per channel id, written to ``output``."""
    return _snapshot_job(spark, folder, "channels", "channel", output)


def _snapshot_sql(table: str, entity: str) -> str:
    cols = columns(entity)
    order = snapshot_ops.SNAPSHOT_ORDER[entity]
    rest = [c for c in cols if c != "id" and c not in order]
    keys = ", ".join(f"{c} DESC NULLS LAST" for c in order + rest)
    return f"""
SELECT {", ".join(cols)}, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {keys}) AS _rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM {table}) WHERE _rn = 1
"""


COMMENT_SNAPSHOT_SQL = _snapshot_sql("comments", "comment")
VIDEO_SNAPSHOT_SQL = _snapshot_sql("videos", "video")
CHANNEL_SNAPSHOT_SQL = _snapshot_sql("channels", "channel")


def export_csv(spark: SparkSession, folder: str, output: str | None = None,
               single_file: bool = False) -> DataFrame:
    """Write ``videos`` as CSV with a header (tags as JSON) and read it back."""
    path = output or scratch_path(spark, "videos_csv")
    write_csv(load(spark, folder, "videos"), path, single_file=single_file)
    schema = VIDEO_DDL.replace("tags array<string>", "tags string")
    return read_csv(spark, path, schema)


EXPORT_CSV_SQL = """
SELECT id, channelId, title, description, duration, to_json(tags)::VARCHAR AS tags, viewCount,
       likeCount, dislikeCount, commentCount, disabledComments, defaultAudioLanguage,
       defaultLanguage, publishedAt
FROM videos
"""


def video_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Likes, likers, comments, commenters and engagement rate per video."""
    return video_ops.video_engagement(load(spark, folder, "videos"), load(spark, folder, "comments"),
                                      load(spark, folder, "likes"))


VIDEO_ENGAGEMENT_SQL = """
WITH r AS (SELECT id AS videoId, max(viewCount) AS viewCount FROM videos GROUP BY id),
l AS (SELECT videoId, count(*) AS likes, count(DISTINCT userId) AS likers FROM likes GROUP BY videoId),
c AS (SELECT videoId, count(DISTINCT id) AS comments, count(DISTINCT authorChannelId) AS commenters
      FROM comments GROUP BY videoId)
SELECT r.videoId, r.viewCount, coalesce(l.likes, 0)::BIGINT AS likes, coalesce(l.likers, 0)::BIGINT AS likers,
       coalesce(c.comments, 0)::BIGINT AS comments, coalesce(c.commenters, 0)::BIGINT AS commenters,
       CASE WHEN r.viewCount > 0
            THEN (coalesce(l.likes, 0) + coalesce(c.comments, 0))::DOUBLE / r.viewCount END AS engagementRate
FROM r LEFT JOIN l USING (videoId) LEFT JOIN c USING (videoId)
"""


def audience_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Commenters, likers, audience, subscribers and subscribed audience per channel."""
    return channel_ops.audience_loyalty(*(load(spark, folder, x) for x in ("videos", "comments", "likes", "subscriptions")))


AUDIENCE_LOYALTY_SQL = """
WITH owned AS (SELECT DISTINCT channelId, id FROM videos),
users AS (
  SELECT DISTINCT o.channelId, u.usr, u.kind FROM owned o JOIN (
    SELECT videoId, authorChannelId AS usr, 'comment' AS kind FROM comments
    UNION ALL SELECT videoId, userId, 'like' FROM likes) u ON u.videoId = o.id WHERE u.usr <> 'unk'),
subs AS (SELECT DISTINCT channelId, subscriberId AS usr FROM subscriptions WHERE subscriberId <> 'unk')
SELECT c.channelId,
       (SELECT count(*) FROM users u WHERE u.channelId = c.channelId AND kind = 'comment') AS commenters,
       (SELECT count(*) FROM users u WHERE u.channelId = c.channelId AND kind = 'like') AS likers,
       (SELECT count(DISTINCT usr) FROM users u WHERE u.channelId = c.channelId) AS audience,
       (SELECT count(*) FROM subs s WHERE s.channelId = c.channelId) AS subscribers,
       (SELECT count(DISTINCT u.usr) FROM users u JOIN subs s ON s.channelId = u.channelId AND s.usr = u.usr
        WHERE u.channelId = c.channelId) AS loyal
FROM (SELECT DISTINCT channelId FROM videos) c
"""


def learned_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every comment by a detector fitted on ``labelled_texts``: ``id, language``."""
    model = trained.fit_language(load(spark, folder, "labelled_texts"))
    return trained.detect_language(load(spark, folder, "comments").select("id", "text"), model).drop("text")


def learned_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentence class of each comment by models fitted on ``labelled_texts``.

    The fitted detector decides which comments are in a scored language.
    """
    labelled = load(spark, folder, "labelled_texts")
    comments = trained.detect_language(load(spark, folder, "comments").select("id", "text"),
                                       trained.fit_language(labelled))
    return trained.mean_sentiment(comments, trained.fit_sentiment(labelled))
