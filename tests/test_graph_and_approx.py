"""Iterative and approximate jobs against brute-force versions on the same tables."""

import collections
import re

import numpy as np
import pytest

from ripple.operators import graph
from ripple.plans import analytics


def _pagerank(nodes, edges, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = collections.defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in idx if out[v] == 0)
        new += d * dangling / n
        for s, t, w in edges:
            new[idx[t]] += d * r[idx[s]] * w / out[s]
        r = new
    return {v: r[i] for v, i in idx.items()}


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_subscription_pagerank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    subs = spark.read.parquet(f"{folder}/subscriptions.parquet").collect()
    nodes = {r.subscriberId for r in subs} | {r.channelId for r in subs}
    edges = {(r.subscriberId, r.channelId) for r in subs if r.subscriberId != r.channelId}
    want = _pagerank(nodes, [(s, t, 1.0) for s, t in edges])
    got = {r.channelId: r.rank for r in analytics.subscription_pagerank(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v, k
    assert abs(sum(got.values()) - 1.0) < 1e-6


def _reply_pairs(rows):
    by_id = collections.defaultdict(list)
    for r in rows:
        by_id[r.id].append(r.authorChannelId)
    pairs = []
    for r in rows:
        if r.parentID is not None and r.parentID != r.id:
            for parent in by_id.get(r.parentID, []):
                pairs.append((parent, r.authorChannelId))
    return pairs


def test_interaction_components(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/comments.parquet").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, c in _reply_pairs(rows):
        if p != "unk" and c != "unk" and p != c:
            a, b = find(p), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.user: (r.component, r.size) for r in analytics.interaction_components(spark, sf_small).collect()}
    assert got == want


def test_interaction_pagerank(spark, sf_small):
    weights = analytics.interaction_edge_weights(spark, sf_small).collect()
    known = [(w.parent, w.child, w.replies) for w in weights if w.parent != "unk" and w.child != "unk"]
    nodes = {p for p, _, _ in known} | {c for _, c, _ in known}
    edges = [(c, p, float(n)) for p, c, n in known if p != c]
    want = _pagerank(nodes, edges)
    got = {r.user: r.rank for r in analytics.interaction_pagerank(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v, k


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_approx_commenters_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{folder}/comments.parquet").collect()
    exact = collections.defaultdict(set)
    for r in rows:
        exact[r.videoId].add(r.authorChannelId)
    got = {r.videoId: r.commenters for r in analytics.approx_commenters_per_video(spark, folder).collect()}
    assert set(got) == set(exact)
    for v, authors in exact.items():
        assert abs(got[v] - len(authors)) <= 0.05 * len(authors), v


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_approx_thread_size_quantiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{folder}/comments.parquet").collect()
    threads = collections.defaultdict(set)
    for r in rows:
        if r.parentID is not None:
            threads[r.parentID].add(r.id)
    sizes = sorted(len(s) for s in threads.values())
    t = len(sizes)
    got = analytics.approx_thread_size_quantiles(spark, folder).first()
    assert got.threads == t and got.max == sizes[-1]
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert ranks and min(abs(rk - q * t) for rk in ranks) <= 0.01 * t + 1, q


def test_pagerank_shuffles_numbers_not_ids(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("c", "b", 1.0), ("d", "a", 1.0)],
                                  "src string, dst string, weight double")
    ranks = graph.pagerank(edges, damping=0.1)
    assert abs(sum(r.rank for r in ranks.collect()) - 1) < 1e-9
    keys = re.findall(r"hashpartitioning\(\w+#\d+(L?)", ranks._jdf.queryExecution().executedPlan().toString())
    assert keys and all(keys)
