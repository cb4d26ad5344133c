"""Ingestion jobs over landed API pages (``response_pages``) and the seen ledger.

Each job maps one kind of page to entity rows, or runs a step of the crawl:
capping, resolving subscription sources, expanding to commenters, skipping
already-published ids and recording newly published ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators import crawl as crawl_ops
from ripple.operators import ingest
from ripple.plans.scoring_sql import scored_comments_cte
from ripple.session import scratch_path, stored
from ripple.sources.messages import Registry
from ripple.sources.pages import page_items as flatten_pages
from ripple.sources.sinks import VersionedTable, write_table
from ripple.sources.tables import load

# Parameters of the registered crawl jobs.
DATASET = "alpha"
FIRST_HITS = 5
FIRST_THREADS = 12
FIRST_LIKES = 3


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "response_pages")


# Shared DuckDB building blocks: latest fetch per page, items with positions,
# and the comment, channel and activity mappings.
_ITEMS = """
latest AS (
  SELECT * FROM response_pages
  QUALIFY row_number() OVER (PARTITION BY kind, requestKey, pageNo ORDER BY fetchedAt DESC, fetch_id DESC) = 1),
items AS (
  SELECT kind, requestKey, pageNo, fetch_id, fetchedAt,
         unnest(range(coalesce(json_array_length(body, '$.items'), 0)::BIGINT))::INTEGER AS pos,
         unnest(json_extract(body, '$.items[*]')) AS item
  FROM latest WHERE body IS NOT NULL)"""


def _ms(expr: str) -> str:
    return f"(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ)) // 1000)"


PUBLISHED = "->>'$.snippet.publishedAt'"


def _comment_cols(item: str, video: str, parent: str) -> str:
    author = f"{item}->>'$.snippet.authorChannelId.value'"
    return (f"{item}->>'$.id' AS id, {item}->>'$.snippet.textOriginal' AS text, {video} AS videoId, "
            f"CASE WHEN regexp_full_match({author}, '[A-Za-z0-9_-]+') THEN {author} ELSE 'unk' END "
            f"AS authorChannelId, {item}->>'$.snippet.authorChannelUrl' AS authorChannelUrl, "
            f"{item}->>'$.snippet.authorDisplayName' AS authorDisplayName, "
            f"TRY_CAST({item}->>'$.snippet.likeCount' AS BIGINT) AS likeCount, "
            f"{_ms(item + PUBLISHED)} AS publishedAt, "
            f"{parent} AS parentID")


def _thread_comments_cte(cap: int | None) -> str:
    capped = "" if cap is None else \
        f" QUALIFY row_number() OVER (PARTITION BY requestKey ORDER BY pageNo, pos) <= {cap}"
    return f"""
threads AS (
  SELECT item->'$.snippet.topLevelComment' AS top,
         coalesce(item->>'$.snippet.topLevelComment.snippet.videoId', item->>'$.snippet.videoId') AS vid,
         coalesce(TRY_CAST(item->>'$.snippet.totalReplyCount' AS BIGINT), 0) AS total,
         coalesce(json_array_length(item, '$.replies.comments'), 0) AS n_inline,
         item FROM items WHERE kind = 'commentThreads'{capped}),
roots AS (SELECT {_comment_cols('top', 'vid', "top->>'$.id'")} FROM threads),
inline_r AS (
  SELECT {_comment_cols('r', 'vid', 'root')} FROM (
    SELECT vid, top->>'$.id' AS root, unnest(json_extract(item, '$.replies.comments[*]')) AS r
    FROM threads WHERE total > 0 AND n_inline = total)),
fetched_r AS (
  SELECT {_comment_cols('i.item', 't.vid', "t.top->>'$.id'")}
  FROM threads t JOIN items i ON i.kind = 'comments' AND i.requestKey = t.top->>'$.id'
  WHERE t.total > 0 AND t.n_inline <> t.total),
thread_comments AS (SELECT * FROM roots UNION ALL SELECT * FROM inline_r UNION ALL SELECT * FROM fetched_r)"""


_CHANNELS = f"""
channel_rows AS (
  SELECT requestKey, fetchedAt, fetch_id, pos, item->>'$.id' AS id,
         item->>'$.snippet.title' AS title, item->>'$.snippet.description' AS description,
         item->>'$.snippet.country' AS country,
         coalesce(item->>'$.status.longUploadsStatus' = 'allowed', false) AS verified,
         item->>'$.contentDetails.relatedPlaylists.favorites' AS likedVideosPlaylistId,
         coalesce(TRY_CAST(item->>'$.statistics.viewCount' AS BIGINT), 0) AS viewCount,
         CASE WHEN coalesce(lower(item->>'$.statistics.hiddenSubscriberCount') = 'true', false) THEN -1
              ELSE coalesce(TRY_CAST(item->>'$.statistics.subscriberCount' AS BIGINT), 0) END AS subscriberCount,
         coalesce(lower(item->>'$.statistics.hiddenSubscriberCount') = 'true', false) AS hiddensubscribercount,
         coalesce(TRY_CAST(item->>'$.statistics.videoCount' AS BIGINT), 0) AS videoCount,
         {_ms("item->>'$.snippet.publishedAt'")} AS publishedAt
  FROM items WHERE kind = 'channels')"""

_CHANNEL_COLS = ("id, title, description, country, verified, likedVideosPlaylistId, viewCount, "
                 "subscriberCount, hiddensubscribercount, videoCount, publishedAt")

_ACTIVITIES = f"""
acts AS (SELECT *, lower(item->>'$.snippet.type') AS t FROM items WHERE kind = 'activities'),
activity_subscriptions AS (
  SELECT requestKey AS subscriberId, item->>'$.contentDetails.subscription.resourceId.channelId' AS channelId,
         {_ms("item->>'$.snippet.publishedAt'")} AS publishedAt
  FROM acts WHERE t = 'subscription'),
like_rows AS (
  SELECT pageNo, pos, requestKey AS userId,
         CASE t WHEN 'like' THEN item->>'$.contentDetails.like.resourceId.videoId'
                WHEN 'favorite' THEN item->>'$.contentDetails.favorite.resourceId.videoId'
                WHEN 'playlistitem' THEN item->>'$.contentDetails.playlistItem.resourceId.videoId'
                WHEN 'recommendation' THEN item->>'$.contentDetails.recommendation.resourceId.videoId' END
           AS videoId,
         {_ms("item->>'$.snippet.publishedAt'")} AS publishedAt
  FROM acts WHERE t IN ('like', 'favorite', 'playlistitem', 'recommendation')),
subscription_edges AS (
  SELECT requestKey AS subscriberId, item->>'$.snippet.resourceId.channelId' AS channelId,
         {_ms("item->>'$.snippet.publishedAt'")} AS publishedAt
  FROM items WHERE kind = 'subscriptions'),
sources AS (
  SELECT requestKey AS subscriberId, body IS NOT NULL AS ok, coalesce(contains(error, 'quota'), false) AS quota
  FROM latest WHERE kind = 'subscriptions' AND pageNo = 0),
resolved AS (
  SELECT * FROM subscription_edges WHERE subscriberId IN (SELECT subscriberId FROM sources WHERE ok)
  UNION ALL
  SELECT * FROM activity_subscriptions
  WHERE subscriberId IN (SELECT subscriberId FROM sources WHERE NOT ok AND NOT quota))"""

_AUTHORS = """
authors AS (SELECT DISTINCT authorChannelId AS id FROM thread_comments WHERE authorChannelId <> 'unk')"""


def page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the latest fetch of each page, as JSON text, in response order."""
    items = flatten_pages(_pages(spark, folder))
    return items.select("kind", "requestKey", "pageNo", "pos", "item")


# Items as DuckDB renders them.  Spark's JSON writer escapes characters
# outside the Basic Multilingual Plane as surrogate pairs, so the two texts
# are equal in value, not always in spelling; the tests compare parsed JSON.
PAGE_ITEMS_VALUES_SQL = f"WITH {_ITEMS} SELECT kind, requestKey, pageNo, pos, item::VARCHAR AS item FROM items"


def search_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Video stubs from search hits."""
    return ingest.search_videos(_pages(spark, folder))


SEARCH_VIDEOS_SQL = f"""
WITH {_ITEMS}
SELECT item->>'$.id.videoId' AS id, item->>'$.snippet.channelId' AS channelId,
       item->>'$.snippet.title' AS title, item->>'$.snippet.description' AS description,
       -1::BIGINT AS duration, []::VARCHAR[] AS tags, -1::BIGINT AS viewCount, -1::BIGINT AS likeCount,
       -1::BIGINT AS dislikeCount, -1::BIGINT AS commentCount, false AS disabledComments,
       'unk' AS defaultAudioLanguage, 'unk' AS defaultLanguage,
       {_ms("item->>'$.snippet.publishedAt'")} AS publishedAt
FROM items WHERE kind = 'search' AND item->>'$.id.videoId' IS NOT NULL
"""


def first_search_hits(spark: SparkSession, folder: str, n: int = FIRST_HITS) -> DataFrame:
    """First ``n`` video hits of each search query."""
    return ingest.first_search_hits(_pages(spark, folder), n)


FIRST_SEARCH_HITS_SQL = f"""
WITH {_ITEMS}
SELECT requestKey, rank::INTEGER AS rank, id FROM (
  SELECT requestKey, item->>'$.id.videoId' AS id,
         row_number() OVER (PARTITION BY requestKey ORDER BY pageNo, pos) AS rank
  FROM items WHERE kind = 'search' AND item->>'$.id.videoId' IS NOT NULL)
WHERE rank <= {FIRST_HITS}
"""


def video_details(spark: SparkSession, folder: str) -> DataFrame:
    """Full video records from video detail pages."""
    return ingest.video_details(_pages(spark, folder))


def _dur(part: str) -> str:
    return f"coalesce(TRY_CAST(regexp_extract(coalesce(item->>'$.contentDetails.duration', ''), '{part}', 1) AS BIGINT), 0)"


VIDEO_DETAILS_SQL = f"""
WITH {_ITEMS}
SELECT item->>'$.id' AS id, item->>'$.snippet.channelId' AS channelId,
       item->>'$.snippet.title' AS title, item->>'$.snippet.description' AS description,
       ({_dur('^P(?:[^T]*?)(\\d+)D')} * 86400 + {_dur('T(?:.*?)(\\d+)H')} * 3600
        + {_dur('T(?:.*?)(\\d+)M')} * 60 + {_dur('T(?:.*?)(\\d+)(?:[.,]\\d+)?S')})::BIGINT AS duration,
       coalesce(CAST(item->'$.snippet.tags' AS VARCHAR[]), []::VARCHAR[]) AS tags,
       coalesce(TRY_CAST(item->>'$.statistics.viewCount' AS BIGINT), 0) AS viewCount,
       coalesce(TRY_CAST(item->>'$.statistics.likeCount' AS BIGINT), 0) AS likeCount,
       coalesce(TRY_CAST(item->>'$.statistics.dislikeCount' AS BIGINT), 0) AS dislikeCount,
       coalesce(TRY_CAST(item->>'$.statistics.commentCount' AS BIGINT), 0) AS commentCount,
       false AS disabledComments,
       coalesce(item->>'$.snippet.defaultAudioLanguage', 'unk') AS defaultAudioLanguage,
       coalesce(item->>'$.snippet.defaultLanguage', 'unk') AS defaultLanguage,
       {_ms("item->>'$.snippet.publishedAt'")} AS publishedAt
FROM items WHERE kind = 'videos'
"""


def thread_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Roots and replies from comment-thread pages, completed from reply pages."""
    return ingest.thread_comments(_pages(spark, folder))


THREAD_COMMENTS_SQL = f"WITH {_ITEMS}, {_thread_comments_cte(None)} SELECT * FROM thread_comments"


def first_threads(spark: SparkSession, folder: str, n: int = FIRST_THREADS) -> DataFrame:
    """Comments of the first ``n`` threads of each video, replies uncapped."""
    return ingest.thread_comments(_pages(spark, folder), max_threads=n)


FIRST_THREADS_SQL = f"WITH {_ITEMS}, {_thread_comments_cte(FIRST_THREADS)} SELECT * FROM thread_comments"


def fetched_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Comment records of separately fetched reply pages."""
    return ingest.fetched_replies(_pages(spark, folder))


FETCHED_REPLIES_SQL = f"""
WITH {_ITEMS}
SELECT {_comment_cols('item', "item->>'$.snippet.videoId'", "item->>'$.snippet.parentId'")}
FROM items WHERE kind = 'comments'
"""


def channel_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Channel records from channel detail pages."""
    return ingest.channel_profiles(_pages(spark, folder))


CHANNEL_PROFILES_SQL = f"WITH {_ITEMS}, {_CHANNELS} SELECT {_CHANNEL_COLS} FROM channel_rows"


def subscription_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription edges from direct subscription-list pages."""
    return ingest.subscription_edges(_pages(spark, folder))


SUBSCRIPTION_EDGES_SQL = f"WITH {_ITEMS}, {_ACTIVITIES} SELECT * FROM subscription_edges"


def activity_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription edges derived from activity logs."""
    return ingest.activity_subscriptions(_pages(spark, folder))


ACTIVITY_SUBSCRIPTIONS_SQL = f"WITH {_ITEMS}, {_ACTIVITIES} SELECT * FROM activity_subscriptions"


def like_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Like edges derived from activity logs."""
    return ingest.like_activities(_pages(spark, folder))


LIKE_ACTIVITIES_SQL = f"WITH {_ITEMS}, {_ACTIVITIES} SELECT userId, videoId, publishedAt FROM like_rows"


def first_likes_per_user(spark: SparkSession, folder: str, n: int = FIRST_LIKES) -> DataFrame:
    """First ``n`` like activities of each user."""
    return ingest.first_likes_per_user(_pages(spark, folder), n)


FIRST_LIKES_PER_USER_SQL = f"""
WITH {_ITEMS}, {_ACTIVITIES}
SELECT userId, rank::INTEGER AS rank, videoId, publishedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY pageNo, pos) AS rank FROM like_rows)
WHERE rank <= {FIRST_LIKES}
"""


def resolve_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's subscriptions from the direct list or, failing that, activities."""
    return ingest.resolve_subscriptions(_pages(spark, folder))


RESOLVE_SUBSCRIPTIONS_SQL = f"WITH {_ITEMS}, {_ACTIVITIES} SELECT * FROM resolved"


def commenter_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One channel profile per distinct commenter of the crawl."""
    return ingest.commenter_profiles(_pages(spark, folder))


COMMENTER_PROFILES_SQL = f"""
WITH {_ITEMS}, {_thread_comments_cte(None)}, {_CHANNELS}, {_AUTHORS}
SELECT {_CHANNEL_COLS} FROM channel_rows WHERE id IN (SELECT id FROM authors)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetchedAt DESC, fetch_id DESC, pos DESC) = 1
"""


def commenter_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions and likes of every distinct commenter."""
    return ingest.commenter_edges(_pages(spark, folder))


COMMENTER_EDGES_SQL = f"""
WITH {_ITEMS}, {_thread_comments_cte(None)}, {_ACTIVITIES}, {_AUTHORS}
SELECT 'subscription' AS kind, subscriberId AS source, channelId AS target, publishedAt
FROM resolved WHERE subscriberId IN (SELECT id FROM authors)
UNION ALL
SELECT 'like', userId, videoId, publishedAt FROM like_rows WHERE userId IN (SELECT id FROM authors)
"""


def unseen_videos(spark: SparkSession, folder: str, dataset: str = DATASET) -> DataFrame:
    """Search-hit videos not yet published for the dataset."""
    return crawl_ops.unseen_videos(_pages(spark, folder), load(spark, folder, "seen_ledger"), dataset)


UNSEEN_VIDEOS_SQL = f"""
WITH {_ITEMS}
SELECT item->>'$.id.videoId' AS id, arg_min(requestKey, (requestKey, pageNo, pos)) AS firstQuery
FROM items
WHERE kind = 'search' AND item->>'$.id.videoId' IS NOT NULL
  AND item->>'$.id.videoId' NOT IN (SELECT id FROM seen_ledger WHERE namespace = 'video-{DATASET}')
GROUP BY 1
"""


def unseen_commenters(spark: SparkSession, folder: str, dataset: str = DATASET) -> DataFrame:
    """Commenters whose channel is not yet published for the dataset."""
    return crawl_ops.unseen_commenters(_pages(spark, folder), load(spark, folder, "seen_ledger"), dataset)


UNSEEN_COMMENTERS_SQL = f"""
WITH {_ITEMS}, {_thread_comments_cte(None)}
SELECT authorChannelId, count(*) AS comments FROM thread_comments
WHERE authorChannelId <> 'unk'
  AND authorChannelId NOT IN (SELECT id FROM seen_ledger WHERE namespace = 'channel-{DATASET}')
GROUP BY authorChannelId
"""


def record_seen(spark: SparkSession, folder: str, dataset: str = DATASET,
                output: str | None = None) -> DataFrame:
    """The seen ledger with this crawl's videos, comments and channels added.

    The entity tables are written first, to ``<output>/_tables-...``, so a failed run can be repeated.  The ledger at
    ``output`` then moves to its next version in one step; the first version starts from the table ``seen_ledger``.  If
    another run changed the ledger meanwhile, RuntimeError is raised and nothing is lost.
    """
    pages = _pages(spark, folder)
    path = output or scratch_path(spark, "seen_ledger")
    ledger = VersionedTable(spark, path)
    old = ledger.read()
    tables = f"{path}/_tables-{uuid.uuid4().hex}"
    entities = {"video": ingest.video_details(pages), "comment": ingest.thread_comments(pages),
                "channel": ingest.channel_profiles(pages)}
    for entity, rows in entities.items():
        write_table(rows, f"{tables}/{entity}")
    return ledger.write(crawl_ops.record_seen(
        load(spark, folder, "seen_ledger") if old is None else old, dataset,
        *(spark.read.parquet(f"{tables}/{entity}") for entity in entities)))


RECORD_SEEN_SQL = f"""
WITH {_ITEMS}, {_thread_comments_cte(None)}, {_CHANNELS}
SELECT namespace, id FROM seen_ledger
UNION
SELECT 'video-{DATASET}', item->>'$.id' FROM items WHERE kind = 'videos'
UNION
SELECT 'comment-{DATASET}', id FROM thread_comments
UNION
SELECT 'channel-{DATASET}', id FROM channel_rows
"""


def extract_entity(spark: SparkSession, folder: str, entity: str = "channel",
                   keys: DataFrame | None = None, dataset: str = DATASET,
                   topic_output: str | None = None, limit: int | None = None) -> DataFrame:
    """One entity for the given request keys, published to its dataset topic.

    By default the keys are the crawl's commenters and the entity is their
    channel.  The framed messages are written to ``topic_output`` (a
    Parquet landing of the topic); the entity rows are returned.  ``limit``
    keeps the first threads per video, or subscriptions or likes per user.
    """
    pages = _pages(spark, folder)
    if keys is None:
        keys = ingest.commenters(ingest.thread_comments(pages)).select(F.col("id").alias("requestKey"))
    rows = crawl_ops.extract_entity(pages, entity, keys, limit)
    registry = Registry.from_table(load(spark, folder, "schema_versions"))
    path = topic_output or scratch_path(spark, f"{entity}-{dataset}-messages")
    write_table(crawl_ops.route({entity: rows}, dataset, registry), path)
    return rows


EXTRACT_ENTITY_SQL = f"""
WITH {_ITEMS}, {_thread_comments_cte(None)}, {_CHANNELS}, {_AUTHORS}
SELECT {_CHANNEL_COLS} FROM channel_rows WHERE requestKey IN (SELECT id FROM authors)
"""


def route_tables(spark: SparkSession, folder: str, dataset: str = DATASET,
                 output: str | None = None) -> DataFrame:
    """Land the crawl's entity tables as Parquet and as framed topic messages.

    Returns the number of messages per topic.
    """
    pages = _pages(spark, folder)
    comments = stored(ingest.thread_comments(pages), "thread-comments")
    edges = ingest.commenter_edges(pages, comments)
    tables = {
        "video": ingest.video_details(pages),
        "comment": comments,
        "channel": ingest.commenter_profiles(pages, comments),
        "subscription": edges.filter(F.col("kind") == "subscription").select(
            F.col("source").alias("subscriberId"), F.col("target").alias("channelId"), "publishedAt"),
        "like": edges.filter(F.col("kind") == "like").select(
            F.col("source").alias("userId"), F.col("target").alias("videoId"), "publishedAt"),
    }
    root = output or scratch_path(spark, f"crawl-{dataset}")
    for entity, df in tables.items():
        write_table(df, f"{root}/{entity}")
    registry = Registry.from_table(load(spark, folder, "schema_versions"))
    landed = {entity: spark.read.parquet(f"{root}/{entity}") for entity in tables}
    write_table(crawl_ops.route(landed, dataset, registry), f"{root}/messages")
    messages = spark.read.parquet(f"{root}/messages")
    return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


ROUTE_TABLES_SQL = f"""
WITH {_ITEMS}, {_thread_comments_cte(None)}, {_CHANNELS}, {_ACTIVITIES}, {_AUTHORS},
profiles AS (
  SELECT id FROM channel_rows WHERE id IN (SELECT id FROM authors)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetchedAt DESC, fetch_id DESC, pos DESC) = 1),
counts AS (
  SELECT 'video-{DATASET}' AS topic, count(*) AS messages FROM items WHERE kind = 'videos'
  UNION ALL SELECT 'comment-{DATASET}', count(*) FROM thread_comments
  UNION ALL SELECT 'channel-{DATASET}', count(*) FROM profiles
  UNION ALL SELECT 'subscription-{DATASET}', count(*) FROM resolved WHERE subscriberId IN (SELECT id FROM authors)
  UNION ALL SELECT 'like-{DATASET}', count(*) FROM like_rows WHERE userId IN (SELECT id FROM authors))
SELECT topic, messages FROM counts WHERE messages > 0
"""


def crawl_gaps(spark: SparkSession, folder: str, table: str = "partial_crawl") -> DataFrame:
    """The requests of an interrupted crawl, landed in ``table``, that failed or were never made."""
    return crawl_ops.crawl_gaps(load(spark, folder, table))


CRAWL_GAPS_SQL = f"""
WITH response_pages AS (SELECT * FROM partial_crawl), {_ITEMS}, {_thread_comments_cte(None)}, {_AUTHORS},
called AS (
  SELECT kind, requestKey, (pageNo + 1)::INTEGER AS pageNo FROM latest WHERE body->>'$.nextPageToken' IS NOT NULL
  UNION SELECT unnest(['videos', 'commentThreads']), item->>'$.id.videoId', 0 FROM items
        WHERE kind = 'search' AND item->>'$.id.videoId' IS NOT NULL
  UNION SELECT 'comments', top->>'$.id', 0 FROM threads WHERE total > 0 AND n_inline <> total
  UNION SELECT unnest(['channels', 'subscriptions', 'activities']), id, 0 FROM authors)
SELECT kind, requestKey, pageNo, 'failed' AS reason, error FROM latest WHERE body IS NULL
UNION ALL
SELECT kind, requestKey, pageNo, 'missing', NULL FROM called
WHERE (kind, requestKey, pageNo) NOT IN (SELECT kind, requestKey, pageNo FROM latest)
"""


def query_response(spark: SparkSession, folder: str) -> DataFrame:
    """Daily comments, commenters and mood under all videos that each search query found."""
    return ingest.query_response(_pages(spark, folder))


QUERY_RESPONSE_SQL = f"""
WITH {_ITEMS}, {_thread_comments_cte(None)}, comments AS (SELECT * FROM thread_comments), {scored_comments_cte()},
found AS (SELECT DISTINCT requestKey AS query, item->>'$.id.videoId' AS videoId FROM items
          WHERE kind = 'search' AND item->>'$.id.videoId' IS NOT NULL)
SELECT query, CAST(make_timestamp(publishedAt * 1000) AS DATE) AS day, count(*) AS comments,
       count(DISTINCT CASE WHEN authorChannelId <> 'unk' THEN authorChannelId END) AS commenters,
       count(sentiment) AS scored, avg(sentiment) AS avgSentiment
FROM found JOIN scored_comments USING (videoId) GROUP BY ALL
"""


def extract_dataset(spark: SparkSession, folder: str, dataset: str = DATASET, query: str | None = None,
                    max_videos: int | None = None, max_threads: int | None = None,
                    max_subscriptions: int | None = None, max_likes: int | None = None,
                    output: str | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """Full crawl: search hits to the five entity tables, skipping what is published.

    The limits hold per query, video and user.  Comments are written first and read back, as all user tables
    follow from them.  The updated ledger is written last, under ``<output>/seen_ledger``, so a failed run can be
    repeated; the next run takes it as ``ledger`` (by default the table ``seen_ledger``).  It holds all commenters, also
    those without a profile.  Returns rows per table.
    """
    pages = _pages(spark, folder)
    ledger = load(spark, folder, "seen_ledger") if ledger is None else ledger
    root = output or scratch_path(spark, f"dataset-{dataset}")
    videos = stored(crawl_ops.wanted_videos(pages, ledger, dataset, query, max_videos), "wanted-videos")
    write_table(crawl_ops.wanted_comments(pages, videos, ledger, dataset, max_threads), f"{root}/comment")
    landed = {"comment": spark.read.parquet(f"{root}/comment")}
    tables = crawl_ops.crawl_tables(pages, videos, landed["comment"], ledger, dataset, max_subscriptions, max_likes)
    for entity, df in tables.items():
        write_table(df, f"{root}/{entity}")
        landed[entity] = spark.read.parquet(f"{root}/{entity}")
    new_ledger = crawl_ops.record_seen(ledger, dataset, landed["video"], landed["comment"],
                                       ingest.commenters(landed["comment"]))
    write_table(new_ledger, f"{root}/seen_ledger")
    counts = None
    for entity, df in landed.items():
        c = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(entity).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
