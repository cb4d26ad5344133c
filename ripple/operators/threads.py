"""Discussion-thread statistics.

A thread is keyed by ``parentID``: a root is its own parent and every reply
points at the root, so threads are two-level trees grouped without recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions.sentiment import TextScorer, polarity_flags
from ripple.functions.stats import burstiness
from ripple.functions.text import word_count
from ripple.functions.times import utc_day
from ripple.operators.comments import with_scores
from ripple.session import stored

CONTENT_COLUMNS = [
    "parentID", "firstAt", "lastAt", "mintext", "maxtext", "avgtext", "stdtext",
    "minLikeCount", "maxLikeCount", "avgLikeCount", "stdLikeCount",
    "positiveCount", "neutralCount", "negativeCount",
    "minSentiment", "maxSentiment", "avgSentiment", "stdSentiment", "duration",
]
DAILY_COLUMNS = [
    "totalReplies", "avgRepliesPerDay", "minRepliesPerDay", "maxRepliesPerDay",
    "stdRepliesPerDay", "burstiness",
]


def daily_replies(comments: DataFrame) -> DataFrame:
    """Distinct comment ids per (thread, UTC day), per thread, and overall.

    ``level`` is 0 for a (thread, day) row, 1 for a thread subtotal (day
    NULL) and 2 for the grand total.  A NULL parentID is a group like any
    other.
    """
    c = comments.select("parentID", utc_day("publishedAt").alias("day"), "id")
    rolled = c.rollup("parentID", "day").agg(
        F.count_distinct("id").alias("replies"),
        (F.grouping("parentID") + F.grouping("day")).cast("int").alias("level"))
    return rolled.select("parentID", "day", "level", "replies")


def _daily_values(comments: DataFrame, include_subtotal: bool) -> DataFrame:
    """Per thread: one value per active UTC day (distinct ids that day).

    With ``include_subtotal`` one more value per thread holds the thread's
    distinct ids, as a rollup's subtotal row would.
    """
    c = (comments.filter(F.col("parentID").isNotNull())
         .select("parentID", utc_day("publishedAt").alias("day"), "id"))
    if include_subtotal:
        grouped = c.groupingSets([["parentID", "day"], ["parentID"]], "parentID", "day")
    else:
        grouped = c.groupBy("parentID", "day")
    return grouped.agg(F.count_distinct("id").alias("replies"))


def daily_reply_stats(comments: DataFrame, include_subtotal: bool = True) -> DataFrame:
    """Sum, mean, extremes, sample deviation and burstiness of daily counts.

    By default the thread's total is one extra value (so ``totalReplies`` is
    twice the distinct ids and ``maxRepliesPerDay`` the distinct ids);
    ``include_subtotal=False`` describes the real days only.  Idle days are
    absent; NULL parentIDs are left out.
    """
    values = _daily_values(comments, include_subtotal)
    r = F.col("replies")
    stats = values.groupBy("parentID").agg(
        F.sum(r).cast("bigint").alias("totalReplies"),
        F.avg(r).alias("avgRepliesPerDay"),
        F.min(r).cast("bigint").alias("minRepliesPerDay"),
        F.max(r).cast("bigint").alias("maxRepliesPerDay"),
        F.stddev_samp(r).alias("stdRepliesPerDay"),
    )
    return stats.withColumn("burstiness", burstiness("stdRepliesPerDay", "avgRepliesPerDay"))


def thread_content_stats(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """Span, word-count, like and sentiment statistics over scored rows per thread.

    Every row is scored and its statistics pre-aggregated before the shuffle;
    threads without a scored row are dropped.
    """
    base = comments.filter(F.col("parentID").isNotNull()).select(
        "parentID", "text", "likeCount", "publishedAt")
    scored = with_scores(base, scorer=scorer).withColumn("_wc", word_count("text"))
    s = F.col("sentiment")

    def on_scored(c):
        return F.when(s.isNotNull(), F.col(c) if isinstance(c, str) else c)

    flags = polarity_flags(s)
    stats = scored.groupBy("parentID").agg(
        F.count(s).alias("_scored"),
        F.min(on_scored("publishedAt")).alias("firstAt"),
        F.max(on_scored("publishedAt")).alias("lastAt"),
        F.min(on_scored("_wc")).alias("mintext"),
        F.max(on_scored("_wc")).alias("maxtext"),
        F.avg(on_scored("_wc")).alias("avgtext"),
        F.stddev_samp(on_scored("_wc")).alias("stdtext"),
        F.min(on_scored("likeCount")).alias("minLikeCount"),
        F.max(on_scored("likeCount")).alias("maxLikeCount"),
        F.avg(on_scored("likeCount")).alias("avgLikeCount"),
        F.stddev_samp(on_scored("likeCount")).alias("stdLikeCount"),
        F.sum(on_scored(flags["positive"])).cast("bigint").alias("positiveCount"),
        F.sum(on_scored(flags["neutral"])).cast("bigint").alias("neutralCount"),
        F.sum(on_scored(flags["negative"])).cast("bigint").alias("negativeCount"),
        F.min(s).alias("minSentiment"),
        F.max(s).alias("maxSentiment"),
        F.avg(s).alias("avgSentiment"),
        F.stddev_samp(s).alias("stdSentiment"),
    )
    stats = stats.filter(F.col("_scored") > 0)
    return stats.withColumn("duration", F.col("lastAt") - F.col("firstAt")).select(*CONTENT_COLUMNS)


#: Measures of a comment by the ending of their statistics' names, and the type in which their sums are exact.
MEASURES = {"text": "decimal(38,0)", "LikeCount": "decimal(38,0)", "Sentiment": "double"}
#: Columns of ``thread_sums`` and how those of several make one.
SUMS = {"_scored": F.sum, "firstAt": F.min, "lastAt": F.max, "positiveCount": F.sum, "neutralCount": F.sum,
        "negativeCount": F.sum} | {f"{start}{measure}": how for measure in MEASURES for start, how in
                                   (("min", F.min), ("max", F.max), ("sum", F.sum), ("squares", F.sum))}


def thread_sums(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """Per thread with a scored comment: counts, extremes, sums and sums of squares behind ``thread_content_stats``.

    Sums of different comments are joined by ``merged_sums``.
    """
    scored = with_scores(comments.filter(F.col("parentID").isNotNull()).select(
        "parentID", "text", "likeCount", "publishedAt"), scorer=scorer)
    rows = scored.select("parentID", "publishedAt", word_count("text").alias("text"), F.col("likeCount").alias("LikeCount"),
                         F.col("sentiment").alias("Sentiment"))
    rows = rows.select(F.inline(F.array(F.struct(*rows.columns)))).filter(F.col("Sentiment").isNotNull())
    out = [F.count(F.lit(1)).alias("_scored"), F.min("publishedAt").alias("firstAt"), F.max("publishedAt").alias("lastAt")]
    out += [F.sum(flag).cast("bigint").alias(f"{name}Count") for name, flag in polarity_flags("Sentiment").items()]
    for name, kind in MEASURES.items():
        value = F.col(name).cast("decimal(19,0)" if kind != "double" else kind)
        out += [F.min(name).alias(f"min{name}"), F.max(name).alias(f"max{name}"), F.sum(value).cast(kind).alias(f"sum{name}"),
                F.sum(value * value).cast(kind).alias(f"squares{name}")]
    return rows.groupBy("parentID").agg(*out)


def merged_sums(sums: DataFrame) -> DataFrame:
    """One row per thread from several of ``thread_sums``."""
    return sums.groupBy("parentID").agg(*(how(name).cast(sums.schema[name].dataType).alias(name)
                                          for name, how in SUMS.items()))


def content_stats_of(sums: DataFrame) -> DataFrame:
    """``thread_content_stats`` from merged sums."""
    n = F.col("_scored")
    for name in MEASURES:
        total, squares = F.col(f"sum{name}"), F.col(f"squares{name}")
        spread = F.greatest((n * squares - total * total).cast("double"), F.lit(0.0))
        sums = sums.withColumns({f"avg{name}": total.cast("double") / n,
                                 f"std{name}": F.sqrt(F.try_divide(spread, n.cast("double") * (n - 1)))})
    return sums.withColumn("duration", F.col("lastAt") - F.col("firstAt")).select(*CONTENT_COLUMNS)


def thread_view(comments: DataFrame, scorer: TextScorer | None = None,
                include_subtotal: bool = True, per_comment: bool = True) -> DataFrame:
    """Per-thread text, like, sentiment, span and daily-activity statistics.

    By default each statistics row is repeated on every comment row of its
    thread, with that row's ``videoId`` and ``authorChannelId``; threads with
    no scored comment vanish.  ``per_comment=False`` gives one row per thread
    and ``include_subtotal=False`` true daily figures.

    The statistics are written once, one row per thread, before they are joined
    to the comment rows; so adaptive execution can split a very large thread's
    partition, or broadcast the statistics when they are measured small.
    """
    content = thread_content_stats(comments, scorer)
    if per_comment:
        return on_each_comment(content, comments, include_subtotal)
    return _with_daily_stats(content, comments, include_subtotal)


def _with_daily_stats(content: DataFrame, comments: DataFrame, include_subtotal: bool) -> DataFrame:
    return content.join(daily_reply_stats(comments, include_subtotal), "parentID").select(*CONTENT_COLUMNS, *DAILY_COLUMNS)


def on_each_comment(content: DataFrame, comments: DataFrame, include_subtotal: bool = True) -> DataFrame:
    """Add daily statistics to each thread's content statistics and repeat them on its comment rows."""
    members = comments.filter(F.col("parentID").isNotNull()).select(
        "parentID", "videoId", "authorChannelId")
    return stored(_with_daily_stats(content, comments, include_subtotal), "thread-statistics").join(members, "parentID")


def thread_summary(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """One row per thread with true daily figures (no extra subtotal value)."""
    return thread_view(comments, scorer, include_subtotal=False, per_comment=False)


def thread_sizes(comments: DataFrame) -> DataFrame:
    """Distinct ids per non-NULL parentID, with the thread's video.

    The video is the root row's, or the smallest among the rows when the
    root is absent.
    """
    c = comments.filter(F.col("parentID").isNotNull())
    return c.groupBy("parentID").agg(
        F.count_distinct("id").alias("size"),
        F.coalesce(F.min(F.when(F.col("id") == F.col("parentID"), F.col("videoId"))),
                   F.min("videoId")).alias("videoId"),
    )


def top_threads_per_video(comments: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest threads of each video: ``videoId, rank, parentID, size``.

    Ordered by size descending, then parentID; the rank filter is planned as
    a per-partition limit before the window's shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sizes = thread_sizes(comments)
    w = Window.partitionBy("videoId").orderBy(F.col("size").desc(), F.col("parentID").asc())
    ranked = sizes.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "videoId", F.col("rank").cast("int").alias("rank"), "parentID", "size")


def approx_thread_size_quantiles(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of thread sizes, exact max and count.

    ``percentile_approx`` returns sizes that occur, with rank error at most
    ``1 / accuracy`` of the thread count.
    """
    sizes = comments.filter(F.col("parentID").isNotNull()).groupBy("parentID").agg(
        F.count_distinct("id").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    out = sizes.agg(F.count(F.lit(1)).alias("threads"), q.alias("_q"), F.max("size").alias("max"))
    return out.select(
        "threads",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint").alias("max"),
    )
