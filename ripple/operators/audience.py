"""Who a channel's audience is: overlaps between channels, returning commenters, segments, talking points, taste."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions.ids import UNKNOWN_AUTHOR
from ripple.functions.language import tokens
from ripple.functions.times import utc_date
from ripple.session import stored

#: Channels whose overlaps are counted together: a task's table has the square of this many numbers.
CHANNELS_PER_BLOCK = 1024
#: Blocks of few channels, so that several tasks share the work.
LEAST_BLOCKS = 8
PAIRS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 50_000
#: Comments whose words one task counts, which bounds the memory that it needs for them.
COMMENTS_PER_TASK = 25_000


def _owners(videos: DataFrame) -> DataFrame:
    """Distinct pairs of ``channelId`` and ``videoId``; a video whose rows name several channels counts for each."""
    return videos.select("channelId", F.col("id").alias("videoId")).distinct()


def channel_commenters(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct known commenters of each channel's videos: ``channelId, user``."""
    seen = comments.select("videoId", F.col("authorChannelId").alias("user")).filter(F.col("user") != UNKNOWN_AUTHOR)
    return seen.join(_owners(videos), "videoId").select("channelId", "user").distinct()


def _shared_in_blocks(side: int, least: int) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count, for two blocks of at most ``side`` channels, the users that each channel of one shares with each of the other.

    Rows have one user's ``places`` in either block, those in the second raised by ``side``.
    """
    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x_block, y_block = (k.as_py() for k in key)
        counts = np.zeros(side * side, np.int64)
        for batch in batches:
            places = batch.column("places")
            place, row = (c.to_numpy(zero_copy_only=False) for c in (places.flatten(), pc.list_parent_indices(places)))
            first = place < side
            x, y, sizes = place[first], place[~first] - side, np.bincount(row[~first], minlength=batch.num_rows)
            times, begins = sizes[row[first]], (np.cumsum(sizes) - sizes)[row[first]]
            ends = np.cumsum(times)
            cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE)) if len(ends) else []
            for part in np.split(np.arange(len(x)), cuts):
                n = times[part]
                at = np.arange(n.sum()) + np.repeat(begins[part] - (np.cumsum(n) - n), n)
                counts += np.bincount(np.repeat(x[part].astype(np.int64) * side, n) + y[at], minlength=side * side)
        found = np.flatnonzero(counts >= least)
        x, y = np.divmod(found, side)
        if x_block == y_block:
            found, x, y = (values[x < y] for values in (found, x, y))
        for at in range(0, len(found), ROWS_AT_ONCE):
            part = slice(at, at + ROWS_AT_ONCE)
            n = len(found[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, x_block, np.int32)), pa.array(x[part].astype(np.int32)),
                 pa.array(np.full(n, y_block, np.int32)), pa.array(y[part].astype(np.int32)), pa.array(counts[found[part]])],
                names=["xBlock", "x", "yBlock", "y", "shared"])

    return count


def channel_audience_overlap(comments: DataFrame, videos: DataFrame, least: int = 10) -> DataFrame:
    """Pairs of channels that share at least ``least`` commenters.

    Returns ``a, b`` (a < b), ``shared``, ``commentersA`` and ``commentersB``.

    Busy commenters make far more pairs of channels than there are results, so pairs are never written or shuffled.  The
    channels are dealt into blocks, and each user's channels are sent, block by block, to the tasks of two blocks each,
    which add up all their pairs in one table of fixed size and return those with enough users.
    """
    if least < 1:
        raise ValueError("at least one shared commenter is needed")
    members = stored(channel_commenters(comments, videos), "channel-commenters")
    sizes = stored(members.groupBy("channelId").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= least),
                   "channel-sizes")
    blocks = max(LEAST_BLOCKS, math.ceil(sizes.count() / CHANNELS_PER_BLOCK))
    block = F.pmod(F.xxhash64("channelId"), F.lit(blocks)).cast("int")
    place = F.row_number().over(Window.partitionBy("block").orderBy("channelId")) - 1
    channels = stored(sizes.withColumn("block", block).withColumn("place", place), "channel-places")
    side = (channels.agg(F.max("place")).first()[0] or 0) + 1
    lists = stored(members.join(channels, "channelId").groupBy("user", "block").agg(F.collect_list("place").alias("places")),
                   "commenter-channels")
    xs, ys = (lists.select("user", F.col("block").alias(f"{c}Block"), F.col("places").alias(f"{c}s")) for c in "xy")
    met = xs.join(ys, "user").filter((F.col("xBlock") < F.col("yBlock"))
                                     | (F.col("xBlock") == F.col("yBlock")) & (F.size("xs") > 1)).select(
        "xBlock", "yBlock", F.concat("xs", F.transform("ys", lambda place: place + side)).alias("places"))
    shared = met.groupBy("xBlock", "yBlock").applyInArrow(
        _shared_in_blocks(side, least), "xBlock int, x int, yBlock int, y int, shared long")
    for c in "xy":
        named = channels.select(F.col("block").alias(f"{c}Block"), F.col("place").alias(c),
                                F.struct("channelId", "size").alias(f"{c}Channel"))
        shared = shared.join(named, [f"{c}Block", c])
    a, b = F.least("xChannel", "yChannel"), F.greatest("xChannel", "yChannel")
    return shared.select(a["channelId"].alias("a"), b["channelId"].alias("b"), "shared",
                         a["size"].alias("commentersA"), b["size"].alias("commentersB"))


def commenter_retention(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and month of a user's first comment: how many commented again that many months later.

    Returns ``channelId, cohort`` (first day of the month), ``monthsLater`` (from 0), ``commenters`` and ``cohortSize``.
    Comments are reduced to one row per video, user and month before they meet the channels.
    """
    month = F.trunc(utc_date("publishedAt"), "month")
    active = comments.filter(F.col("authorChannelId") != UNKNOWN_AUTHOR).select(
        "videoId", F.col("authorChannelId").alias("user"), month.alias("month")).distinct()
    active = active.join(_owners(videos), "videoId").select("channelId", "user", "month").distinct()
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("channelId", "user")))
    later = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).alias("monthsLater")
    counts = first.groupBy("channelId", "cohort", later).agg(F.count(F.lit(1)).alias("commenters"))
    whole = F.max(F.when(F.col("monthsLater") == 0, F.col("commenters"))).over(Window.partitionBy("channelId", "cohort"))
    return counts.withColumn("cohortSize", whole)


def talking_points(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each video's discussion apart: ``videoId, rank, word, users, score``.

    A word counts once per known commenter of a video (``users``); its score is ``users * ln(V / v)``, with V videos in
    all and v that have the word.  Equal scores are ordered by word.

    Comments are sorted into ranges of videos and users before they are split into words.  A user's comments under a video
    are then in one task, which drops repeated words itself, and a video's comments are in few tasks, even if it has a large
    share of them all, so few counts per word are left to add up.
    """
    videos, rows = comments.agg(F.count_distinct("videoId"), F.count(F.lit(1))).first()
    tasks = math.ceil(rows / COMMENTS_PER_TASK) or 1
    user = ["videoId", "authorChannelId"]
    texts = comments.filter(F.col("authorChannelId") != UNKNOWN_AUTHOR).select(*user, "text").repartitionByRange(tasks, *user)
    said = texts.select(*user, F.explode(F.array_distinct(tokens("text"))).alias("word")).distinct()
    users = stored(said.groupBy("videoId", "word").agg(F.count(F.lit(1)).alias("users")), "video-words")
    spread = stored(users.groupBy("word").agg(F.count(F.lit(1)).alias("v")), "word-videos")
    scored = users.join(spread, "word").withColumn("score", F.col("users") * F.log(F.lit(float(videos)) / F.col("v")))
    order = Window.partitionBy("videoId").orderBy(F.round("score", 9).desc(), "word")
    ranked = scored.repartition(tasks, "videoId").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("videoId", "rank", "word", "users", "score")


SEGMENT_FEATURES = ["threads", "replies", "likes", "subscriptions"]


def user_activity(comments: DataFrame, likes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every known user with the distinct ``threads`` and ``replies`` written, videos liked and channels subscribed to."""
    kinds = [
        (comments.filter("parentID = id"), "authorChannelId", "id"),
        (comments.filter("parentID != id"), "authorChannelId", "id"), (likes, "userId", "videoId"),
        (subscriptions, "subscriberId", "channelId"), (comments, "authorChannelId", None)]
    rows = None
    for kind, (df, user, what) in enumerate(kinds):
        part = df.select(F.col(user).alias("userId"), F.lit(kind).alias("kind"),
                         (F.lit(None).cast("string") if what is None else F.col(what)).alias("what")).distinct()
        rows = part if rows is None else rows.union(part)
    return rows.filter(F.col("userId") != UNKNOWN_AUTHOR).groupBy("userId").agg(
        *(F.count(F.when(F.col("kind") == kind, F.col("what"))).alias(name) for kind, name in enumerate(SEGMENT_FEATURES)))


def audience_segments(comments: DataFrame, likes: DataFrame, subscriptions: DataFrame, k: int = 8,
                      attempts: int = 5) -> DataFrame:
    """Group users into at most ``k`` segments by how they engage: ``user_activity`` and ``segment``.

    The four figures are taken as ``ln(1 + x)`` and scaled to mean 0 and deviation 1.  Users with the same figures are one
    weighted point, so clustering works on the few distinct points; the best of several starts is kept.  Segments are
    numbered from 1 by falling number of users.
    """
    users = stored(user_activity(comments, likes, subscriptions), "user-activity")
    logs = [F.log1p(c) for c in SEGMENT_FEATURES]
    scale = users.agg(*(F.avg(x) for x in logs), *(F.stddev_pop(x) for x in logs)).first()
    points = users.groupBy(*SEGMENT_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("users"))

    def scaled(i: int) -> Column:
        mean, deviation = scale[i], scale[i + len(logs)]
        return (logs[i] - mean) / deviation if deviation else F.lit(0.0)

    named = points.select("*", *(scaled(i).alias(f"_{c}") for i, c in enumerate(SEGMENT_FEATURES)))
    points = VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES], outputCol="features").transform(named)
    # Distinct figures are few; each round of each start passes over them.
    points = points.select(*SEGMENT_FEATURES, "users", "features").coalesce(
        users.sparkSession.sparkContext.defaultParallelism).persist()
    if points.isEmpty():
        return users.withColumn("segment", F.lit(None).cast("int"))

    def fitted(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="users", seed=seed, maxIter=40, tol=1e-4).fit(points)

    best = min(map(fitted, range(attempts)), key=lambda model: model.summary.trainingCost)
    placed = stored(best.transform(points).drop("features"), "activity-segments")
    points.unpersist()
    sizes = placed.groupBy("prediction").agg(F.sum("users").alias("n")).orderBy(F.desc("n"), "prediction").collect()
    number = F.create_map(*(F.lit(x) for i, r in enumerate(sizes) for x in (r.prediction, i + 1)))
    return users.join(placed.select(*SEGMENT_FEATURES, number[F.col("prediction")].alias("segment")), SEGMENT_FEATURES) \
        .select("userId", *SEGMENT_FEATURES, "segment")


def video_recommendations(likes: DataFrame, k: int = 10, tastes: int = 12, factors: int = 8) -> DataFrame:
    """The ``k`` videos that each user is likely to like next: ``userId, rank, videoId``.

    Factors learned from all likes (alternating least squares) place users by taste, and users are grouped into
    ``tastes``.  A video's score is its share of the likes of the user's group plus its share of all likes.  It is ranked
    once in a list per group, and once in a list for all.  The best k new videos of a user with n likes are within the
    first n + k of these two lists, so no user is scored against every video: the work grows with the likes.  A user has
    fewer than ``k`` rows only if fewer new videos exist.
    """
    pairs = stored(likes.select("userId", "videoId").dropna().distinct(), "liked-videos")
    if pairs.isEmpty():
        return pairs.select("userId", F.lit(None).cast("int").alias("rank"), "videoId")

    def number(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(2**31 - 1)).cast("int")

    # Ids that share a number share their factors, which changes a taste a little and no result's validity.
    ratings = pairs.select(number("userId").alias("user"), number("videoId").alias("item"), F.lit(1.0).alias("rating"))
    model = ALS(rank=factors, maxIter=8, implicitPrefs=True, alpha=20.0, seed=1).fit(ratings)
    places = model.userFactors.filter(F.exists("features", lambda x: x != 0)).select(
        "id", array_to_vector("features").alias("features"))
    groups = KMeans(k=tastes, seed=1, distanceMeasure="cosine").fit(places).transform(places)
    placed = stored(groups.select(F.col("id").alias("user"), F.col("prediction").alias("taste")), "user-tastes")

    users = pairs.groupBy("userId").agg(F.count(F.lit(1)).alias("n")).withColumn("user", number("userId"))
    users = users.join(placed, "user", "left").select("userId", "n", F.coalesce("taste", F.lit(0)).alias("taste"))
    by_taste = pairs.join(users.select("userId", "taste"), "userId").groupBy("taste", "videoId").agg(
        F.count(F.lit(1)).alias("likes"))
    by_taste = stored(by_taste, "taste-videos")
    totals = by_taste.groupBy("taste").agg(F.sum("likes").alias("total"))
    overall = by_taste.groupBy("videoId").agg((F.sum("likes") / pairs.count()).alias("share"))
    own = by_taste.join(totals, "taste").join(overall, "videoId").select(
        "taste", "videoId", (F.col("likes") / F.col("total") + F.col("share")).alias("score"))
    general = overall.select(F.lit(-1).alias("taste"), "videoId", F.col("share").alias("score"))
    order = Window.partitionBy("taste").orderBy(F.desc("score"), "videoId")
    longest = users.agg(F.max("n")).first()[0] + k
    lists = stored(own.unionByName(general).withColumn("place", F.row_number().over(order))
                   .filter(F.col("place") <= longest), "video-lists")

    both = users.select("userId", "n", F.explode(F.array("taste", F.lit(-1))).alias("taste"))
    wanted = both.select("userId", "taste", F.explode(F.expr(f"sequence(1, int(n + {k}))")).alias("place"))
    found = wanted.join(lists, ["taste", "place"]).join(pairs, ["userId", "videoId"], "left_anti")
    best = found.groupBy("userId", "videoId").agg(F.max("score").alias("score"))
    ranks = F.row_number().over(Window.partitionBy("userId").orderBy(F.desc("score"), "videoId"))
    return best.withColumn("rank", ranks).filter(F.col("rank") <= k).select("userId", "rank", "videoId")
