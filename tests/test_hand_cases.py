"""Hand-computed cases for the views and scalar functions.

All rows are made up for these tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from ripple.functions import (
    TextScorer,
    default_stop_words,
    duration_seconds,
    epoch_millis,
    sentiment_class,
    word_count,
)
from ripple.operators import channels as channel_ops
from ripple.operators import comments as comment_ops
from ripple.operators import graph as graph_ops
from ripple.operators import threads as thread_ops
from ripple.operators import videos as video_ops
from ripple.schemas import CHANNEL_DDL, COMMENT_DDL, SUBSCRIPTION_DDL, VIDEO_DDL

T0 = 1704067200000
HOUR = 3600 * 1000
LEXICON = {"love": 2, "good": 1, "bad": -1, "hate": -2, "pessimo": -2}

# (id, parentID, videoId, author, likeCount, hour, text)
COMMENTS = [
    ("c1", "c1", "v1", "A", 4, 0, "I love this"),
    ("c2", "c1", "v1", "B", 2, 1, "This is bad. It is a phone."),
    ("c3", "c1", "v1", "C", 0, 24, "questo è un telefono"),
    ("c4", "c1", "v1", "B", 9, 25, "je ne sais pas"),
    ("c5", "c5", "v1", "B", 1, 2, "I hate it"),
    ("c6", "c6", "v2", "C", 0, 3, "das ist nicht neu"),
    ("c7", "c9", "v2", "A", 0, 4, "It is good"),
]


@pytest.fixture(scope="module")
def scorer():
    return TextScorer(stop_words=default_stop_words(), lexicon=LEXICON)


@pytest.fixture(scope="module")
def comments(spark):
    rows = [(i, t, v, a, f"https://x/{a}", a, lk, T0 + h * HOUR, p) for i, p, v, a, lk, h, t in COMMENTS]
    return spark.createDataFrame(rows, COMMENT_DDL)


def test_comment_view_keeps_scored_languages(comments, scorer):
    got = {r.id: (r.sentiment, r.textLength) for r in comment_ops.comment_view(comments, scorer).collect()}
    assert got == {"c1": (4.0, 3), "c2": (1.5, 7), "c3": (2.0, 4), "c5": (0.0, 3), "c7": (3.0, 3)}


def test_interaction_graph_edges(comments, scorer):
    edges = sorted((r.parent, r.child, r.textScore if r.textScore is not None else -9)
                   for r in graph_ops.interaction_graph(comments, scorer).collect())
    assert edges == sorted([("A", "A", 4.0), ("A", "B", 1.5), ("A", "C", 2.0), ("A", "B", -9),
                            ("B", "B", 0.0), ("C", "C", -9)])
    replies = graph_ops.interaction_graph(comments, scorer, include_roots=False).count()
    assert replies == 3


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-6)


def test_thread_view(comments, scorer):
    rows = thread_ops.thread_view(comments, scorer).collect()
    assert sorted(r.parentID for r in rows) == ["c1", "c1", "c1", "c1", "c5", "c9"]
    t1 = next(r for r in rows if r.parentID == "c1")
    expect = dict(mintext=3, maxtext=7, avgtext=4.666667, stdtext=2.081666, minLikeCount=0, maxLikeCount=4,
                  avgLikeCount=2.0, stdLikeCount=2.0, positiveCount=1, neutralCount=1, negativeCount=0,
                  minSentiment=1.5, maxSentiment=4.0, avgSentiment=2.5, stdSentiment=1.322876,
                  duration=86400000, totalReplies=8, avgRepliesPerDay=2.666667, minRepliesPerDay=2,
                  maxRepliesPerDay=4, stdRepliesPerDay=1.154701, burstiness=-0.395661)
    for k, v in expect.items():
        assert _close(t1[k], v), k
    t5 = next(r for r in rows if r.parentID == "c5")
    for k, v in dict(stdtext=None, totalReplies=2, avgRepliesPerDay=1.0, stdRepliesPerDay=0.0,
                     burstiness=-1.0, negativeCount=1).items():
        assert _close(t5[k], v), k


def test_thread_summary_true_daily_figures(comments, scorer):
    rows = {r.parentID: r for r in thread_ops.thread_summary(comments, scorer).collect()}
    assert set(rows) == {"c1", "c5", "c9"}
    for k, v in dict(totalReplies=4, avgRepliesPerDay=2.0, minRepliesPerDay=2, maxRepliesPerDay=2,
                     stdRepliesPerDay=0.0, burstiness=-1.0).items():
        assert _close(rows["c1"][k], v), k
    for k, v in dict(totalReplies=1, stdRepliesPerDay=None, burstiness=None).items():
        assert _close(rows["c5"][k], v), k


def test_video_view(spark, comments):
    base = ("ch", "t", "", 1, [], 1, 1, 1, 0, False, "unk", "unk", 0)

    def video(vid, desc, count):
        return (vid, base[0], base[1], desc, 10, [], 1, 1, 1, count, False, "unk", "unk", 0)

    videos = spark.createDataFrame([video("v1", "see https://example.org", 5),
                                    video("v2", "see http://example.org", 0),
                                    video("v3", "", -1)], VIDEO_DDL)
    got = {r.id: (r.description, r.link, r.threadCount, r.ct_ratio)
           for r in video_ops.video_view(videos, comments).collect()}
    assert got == {"v1": (2, True, 2, 0.4), "v2": (2, False, 1, None), "v3": (1, False, 0, 0.0)}


def test_channel_view(spark):
    def channel(cid, country, subs):
        return (cid, "t", "d", country, False, "", 1, subs, subs < 0, 1, 0)

    channels = spark.createDataFrame([channel("A", "IT", 12), channel("B", None, -1), channel("C", "", 7)],
                                     CHANNEL_DDL)
    subs = spark.createDataFrame([("A", "B", 1), ("A", "C", 2), ("A", "C", 3), ("B", "A", 4)], SUBSCRIPTION_DDL)
    got = {r.id: (r.country, r.followeeCount, r.sf_ratio)
           for r in channel_ops.channel_view(channels, subs).collect()}
    assert got == {"A": (True, 3, 4.0), "B": (False, 1, -1.0), "C": (True, 0, 0.0)}


def test_scalars(spark):
    texts = ["", " ", "a b", "a  b", " a", "a b  ", "a\nb"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [1, 0, 2, 3, 2, 2, 1]
    durs = spark.createDataFrame([(d,) for d in ["PT4M13S", "PT1H", "P1DT2H3M4S", "P0D", "PT1.9S", None]], "d string")
    assert [r[0] for r in durs.select(duration_seconds("d")).collect()] == [253, 3600, 93784, 0, 1, 0]
    t = spark.createDataFrame([("2024-01-01T11:00:00.250+01:00",)], "t string")
    assert t.select(epoch_millis("t")).first()[0] == 1704103200250
    s = spark.createDataFrame([(x,) for x in [0.0, 1.0, 1.5, 2.0, 2.5, 4.0]], "s double")
    assert [r[0] for r in s.select(sentiment_class("s")).collect()] == [0, 0, 3, 1, 3, 3]


def test_scoring_runs_in_the_jvm(comments, scorer):
    plan = comment_ops.comment_view(comments, scorer)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    optimized = comment_ops.comment_view(comments, scorer)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_extract_all(lower(text") == 1


def test_sentence_scores(comments, scorer):
    rows = sorted((r.id, r.sentenceNo, r.sentence, r["class"])
                  for r in comment_ops.sentence_scores(comments, scorer).collect())
    assert ("c2", 0, "This is bad", 1.0) in rows
    assert ("c2", 1, " It is a phone", 2.0) in rows
    assert not any(r[0] in ("c4", "c6") for r in rows)


def test_language_labels(spark, scorer):
    df = spark.createDataFrame([("a", "12345"), ("b", "🙂🙂"), ("c", "THE CAT IS ON THE TABLE"), ("d", "")],
                               "id string, text string")
    got = {r.id: r.language for r in comment_ops.comment_language(df, scorer).collect()}
    assert got == {"a": "unk", "b": "unk", "c": "en", "d": "unk"}
    assert df.select(F.lit(1)).count() == 4
