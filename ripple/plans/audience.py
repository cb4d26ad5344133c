"""Jobs that describe audiences for campaigns: overlaps, retention, segments, talking points and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.functions.language import TOKEN_PATTERN
from ripple.operators import audience
from ripple.sources.tables import load

# Parameters of the registered jobs.
LEAST_SHARED = 10
WORDS_PER_VIDEO = 10


def channel_audience_overlap(spark: SparkSession, folder: str, least: int = LEAST_SHARED) -> DataFrame:
    """Pairs of channels whose videos draw the same commenters, at least ``least`` of them."""
    return audience.channel_audience_overlap(load(spark, folder, "comments"), load(spark, folder, "videos"), least)


_MEMBERS = """
owned AS (SELECT DISTINCT channelId, id AS videoId FROM videos),
members AS (SELECT DISTINCT o.channelId, c.authorChannelId AS usr FROM comments c JOIN owned o USING (videoId)
            WHERE c.authorChannelId <> 'unk')"""


def overlap_sql(least: int) -> str:
    """What ``channel_audience_overlap`` returns, by pairing all channels of each commenter."""
    return f"""
WITH {_MEMBERS}, sizes AS (SELECT channelId, count(*) AS n FROM members GROUP BY 1)
SELECT x.channelId AS a, y.channelId AS b, count(*) AS shared, any_value(s.n) AS commentersA, any_value(t.n) AS commentersB
FROM members x JOIN members y ON x.usr = y.usr AND x.channelId < y.channelId
JOIN sizes s ON s.channelId = x.channelId JOIN sizes t ON t.channelId = y.channelId
GROUP BY 1, 2 HAVING count(*) >= {least}
"""


CHANNEL_AUDIENCE_OVERLAP_SQL = overlap_sql(LEAST_SHARED)


def commenter_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and month of first comment: commenters who came back in later months."""
    return audience.commenter_retention(load(spark, folder, "comments"), load(spark, folder, "videos"))


COMMENTER_RETENTION_SQL = """
WITH owned AS (SELECT DISTINCT channelId, id AS videoId FROM videos),
active AS (SELECT DISTINCT o.channelId, c.authorChannelId AS usr,
                  date_trunc('month', make_timestamp(c.publishedAt * 1000))::DATE AS month
           FROM comments c JOIN owned o USING (videoId) WHERE c.authorChannelId <> 'unk'),
firsts AS (SELECT channelId, usr, min(month) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT channelId, cohort, count(*) AS n FROM firsts GROUP BY ALL)
SELECT a.channelId, f.cohort, datediff('month', f.cohort, a.month)::INTEGER AS monthsLater, count(*) AS commenters,
       any_value(s.n) AS cohortSize
FROM active a JOIN firsts f USING (channelId, usr) JOIN sizes s USING (channelId, cohort)
GROUP BY a.channelId, f.cohort, monthsLater
"""


def talking_points(spark: SparkSession, folder: str, k: int = WORDS_PER_VIDEO) -> DataFrame:
    """The words that set each video's discussion apart from that of other videos."""
    return audience.talking_points(load(spark, folder, "comments"), k)


TALKING_POINTS_SQL = f"""
WITH said AS (SELECT DISTINCT videoId, authorChannelId, unnest(regexp_extract_all(lower(text), '{TOKEN_PATTERN}')) AS word
              FROM comments WHERE authorChannelId <> 'unk'),
users AS (SELECT videoId, word, count(*) AS users FROM said GROUP BY ALL),
scored AS (SELECT *, users * ln((SELECT count(DISTINCT videoId) FROM comments)
                                / (count(*) OVER (PARTITION BY word))::DOUBLE) AS score FROM users)
SELECT videoId, row_number() OVER (PARTITION BY videoId ORDER BY round(score, 9) DESC, word)::INTEGER AS rank, word, users,
       score
FROM scored QUALIFY rank <= {WORDS_PER_VIDEO}
"""


def audience_segments(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """All users in at most ``k`` groups by how they engage."""
    return audience.audience_segments(*(load(spark, folder, x) for x in ("comments", "likes", "subscriptions")), k)


def video_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Videos that each user is likely to like, learned from everyone's likes."""
    return audience.video_recommendations(load(spark, folder, "likes"), k)
