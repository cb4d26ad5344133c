"""Audience jobs on made-up users, and what learned results must keep to."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ripple.operators import audience
from ripple.plans.audience import overlap_sql
from tests.compare import assert_same


@pytest.mark.parametrize("least", [1, 2, 3])
def test_overlap_at_any_threshold(spark, sf_small, least):
    got = audience.channel_audience_overlap(*(spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("comments", "videos")), least)
    assert_same(got, sf_small, overlap_sql(least))


def test_overlap_with_users_who_comment_everywhere(spark):
    rng = random.Random(6)
    seen = {c: {f"busy{i}" for i in range(6)} | {f"u{rng.randrange(40)}" for _ in range(rng.randrange(25))} for c in range(30)}
    comments = spark.createDataFrame([(f"v{c}", u) for c, users in seen.items() for u in [*users, "unk"]] * 2,
                                     "videoId string, authorChannelId string")
    videos = spark.createDataFrame([(f"v{c}", f"c{c:02}") for c in seen], "id string, channelId string")
    want = sorted((f"c{a:02}", f"c{b:02}", len(seen[a] & seen[b]), len(seen[a]), len(seen[b]))
                  for a in seen for b in seen if a < b and len(seen[a] & seen[b]) >= 10)
    assert sorted(map(tuple, audience.channel_audience_overlap(comments, videos, 10).collect())) == want != []


def _shuffled(plan, metric: str) -> int:
    """What a finished physical plan wrote to its shuffles."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled(plan.executedPlan(), metric)
    if kind.endswith("QueryStageExec"):
        return _shuffled(plan.plan(), metric)
    written = plan.metrics().get(metric)
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(
        _shuffled(children.apply(i), metric) for i in range(children.size()))


def _shuffled_rows(plan) -> int:
    return _shuffled(plan, "shuffleRecordsWritten")


def test_channel_commenters_shuffle_each_comment_once(spark):
    seen = [(f"v{v}", f"u{u}") for v in range(20) for u in range(10)]
    comments = spark.createDataFrame([*seen, ("v0", "u0"), ("v0", "unk"), ("v0", None), (None, "u99"), ("gone", "u98")],
                                     "videoId string, authorChannelId string")
    videos = spark.createDataFrame([*((f"v{v}", "a") for v in range(20)), ("v0", "a"), ("v3", "b"), ("v4", None), (None, "c")],
                                   "id string, channelId string")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = audience.channel_commenters(comments, videos)
        found = rows.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert Counter(map(tuple, found)) == Counter((c, f"u{u}") for c in ("a", "b", None) for u in range(10))
    assert _shuffled_rows(rows._jdf.queryExecution().executedPlan()) < 350


def test_overlap_shuffles_no_pairs(spark, monkeypatch):
    """Three users who comment everywhere make 19,900 pairs of channels each."""
    monkeypatch.setattr(audience, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(audience, "ROWS_AT_ONCE", 70)
    comments = spark.createDataFrame([(f"v{c}", f"busy{u}") for c in range(200) for u in range(3)],
                                     "videoId string, authorChannelId string")
    videos = spark.createDataFrame([(f"v{c}", f"c{c:03}") for c in range(200)], "id string, channelId string")
    pairs = audience.channel_audience_overlap(comments, videos, 3)
    assert sorted(map(tuple, pairs.collect())) == [(f"c{a:03}", f"c{b:03}", 3, 3, 3) for a in range(200) for b in range(a + 1, 200)]
    assert _shuffled_rows(pairs._jdf.queryExecution().executedPlan()) < 5000


def test_talking_points_shuffle_comments_instead_of_their_words(spark, monkeypatch):
    """Made-up comments of 25 words, some repeated, without text or without ids, dealt over many tasks."""
    rng = random.Random(3)
    rows = [(rng.choice(["v0", "v0", "v1", "v2", None]), rng.choice(["a", "b", "c", "d", "e", "f", "unk", None]),
             " ".join(rng.choice("bcdfghjk") + rng.choice("aeiou") for _ in range(25))) for _ in range(300)]
    rows += [*rows[:50], ("v3", "a", None), ("v4", "unk", "ba"), ("v1", "a", "")]
    comments = spark.createDataFrame(rows, "videoId string, authorChannelId string, text string")
    monkeypatch.setattr(audience, "COMMENTS_PER_TASK", 40)
    kept = []
    monkeypatch.setattr(audience, "stored", lambda df, name: kept.append(df) or df)
    got = audience.talking_points(comments, 7).collect()

    users = defaultdict(set)
    for video, user, text in rows:
        for word in (text or "").split() if user not in ("unk", None) else ():
            users[video, word].add(user)
    spread = Counter(word for _, word in users)
    scored = defaultdict(list)
    for (video, word), who in users.items():
        scored[video].append((-round(len(who) * math.log(5 / spread[word]), 9), word, len(who)))
    want = {(video, rank, word, n) for video, words in scored.items() for rank, (_, word, n) in enumerate(sorted(words)[:7], 1)}
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want) == 28

    words = kept[0]
    words.collect()
    assert _shuffled_rows(words._jdf.queryExecution().executedPlan()) < 1500
    assert audience.talking_points(comments.limit(0)).collect() == []


def test_overlap_shuffles_few_bytes_for_users_of_few_channels(spark):
    rng = random.Random(5)
    seen = {u: rng.sample(range(60), 5) for u in range(3000)}
    comments = spark.createDataFrame([(f"v{c}", f"u{u}") for u, some in seen.items() for c in some],
                                     "videoId string, authorChannelId string")
    videos = spark.createDataFrame([(f"v{c}", f"c{c:02}") for c in range(60)], "id string, channelId string")
    pairs = audience.channel_audience_overlap(comments, videos, 10)
    want = Counter((f"c{a:02}", f"c{b:02}") for some in seen.values() for a in some for b in some if a < b)
    assert {(r.a, r.b): r.shared for r in pairs.collect()} == {pair: n for pair, n in want.items() if n >= 10}
    plan = pairs._jdf.queryExecution().executedPlan()
    assert _shuffled(plan, "shuffleBytesWritten") < 26 * _shuffled_rows(plan)


def test_recommendations(spark):
    """Two circles of users with videos of their own; a tenth of their likes is held back."""
    rng = random.Random(8)
    liked = {(f"u{u}", f"v{u % 2}-{int(300 * rng.random() ** 2)}") for u in range(300) for _ in range(rng.randrange(1, 25))}
    held = set(rng.sample(sorted(liked), len(liked) // 10))
    rest = liked - held
    table = spark.createDataFrame([*rest, *list(rest)[:50], (None, "v"), ("u1", None)], "userId string, videoId string")
    got = defaultdict(list)
    for r in audience.video_recommendations(table, tastes=4).orderBy("userId", "rank").collect():
        got[r.userId].append((r.rank, r.videoId))
    users, videos = {u for u, _ in rest}, {v for _, v in rest}
    assert got.keys() == users
    for user, rows in got.items():
        assert [rank for rank, _ in rows] == list(range(1, 11))
        assert len({v for _, v in rows}) == 10 and all(v in videos and (user, v) not in rest for _, v in rows)
    possible = [(u, v) for u, v in held if u in users and v in videos]
    hits = sum(v in {x for _, x in got[u]} for u, v in possible)
    assert hits / len(possible) >= 5 * 10 / len(videos)
    few = audience.video_recommendations(spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y")], "userId string, videoId string"), tastes=2)
    assert [tuple(r) for r in few.collect()] == [("a", 1, "y")]


def test_segments(spark, sf_small):
    tables = [spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("comments", "likes", "subscriptions")]
    rows = audience.audience_segments(*tables, k=5).collect()
    figures = np.array([r[1:5] for r in rows], float)
    ids = {u for t, c in zip(tables, ("authorChannelId", "userId", "subscriberId")) for (u,) in t.select(c).distinct().collect()}
    assert sorted(r.userId for r in rows) == sorted(ids - {"unk"})
    sizes = Counter(r.segment for r in rows)
    assert list(sizes) and [sizes[i] for i in sorted(sizes)] == sorted(sizes.values(), reverse=True) and max(sizes) <= 5
    assert len({tuple(r[1:]) for r in rows}) == len({tuple(r[1:5]) for r in rows})
    logs = np.log1p(figures)
    points = (logs - logs.mean(0)) / np.where(logs.std(0) == 0, 1, logs.std(0))

    def cost(of):
        return sum(np.square(points[of == s] - points[of == s].mean(0)).sum() for s in set(of))

    best, rng = math.inf, np.random.default_rng(0)
    for _ in range(60):
        middles = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            near = np.square(points[:, None] - middles).sum(2).argmin(1)
            middles = np.array([points[near == i].mean(0) if (near == i).any() else middles[i] for i in range(5)])
        best = min(best, cost(near))
    assert cost(np.array([r.segment for r in rows])) <= 1.1 * best
