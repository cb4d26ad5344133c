"""Clusters against a plain version in numpy.  All vectors are made up."""

import hashlib

import numpy as np
import pytest

from ripple.llm.centroid_clusters import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, tile int"


def expected(rows, size, k, rounds):
    rows = [(i, np.floor(np.float32(v).astype(np.float64) * 64).astype(np.int64)) for i, v in rows
            if v is not None and len(v) == size and None not in v and np.isfinite(v).all()]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids, cells = np.array([v for _, v in first]), np.array([v for _, v in rows])

    def away():
        return np.square(cells[:, None] - centroids[None]).sum(2)

    for _ in range(rounds):
        near = away().argmin(1)
        for c in set(near):
            centroids[c] = cells[near == c].sum(0) // (near == c).sum()
    near, distance = away().argmin(1), away().min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, distance[near == c].sum(), distance.sum(), digests[c])
                  for (i, _), c, d in zip(rows, near.tolist(), distance.tolist()))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 20))
    rows = [(i, (middles[i % 5] + rng.normal(size=20) * 0.3).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)] + [(2000, [0.0] * 20), (2001, [-0.0] * 20)]
    return rows + [(3000, None), (3001, []), (3002, [1.0] * 19), (3003, [None] + [1.0] * 19),
                   (3004, [float("nan")] * 20), (3005, [float("inf")] * 20)]


@pytest.mark.parametrize(("k", "height", "width"), [(7, 1024, 16), (7, 30, 3), (500, 64, 20)])
def test_clusters(spark, vectors, k, height, width):
    table = spark.createDataFrame([(*r, "extra", 1) for r in vectors], SCHEMA).repartition(4)
    got = sorted(map(tuple, clusters(table, size=20, k=k, height=height, width=width).collect()))
    assert got == expected(vectors, 20, k, 3)


def test_no_vectors_and_huge_components(spark):
    assert clusters(spark.createDataFrame([(1, None, "", 1)], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(i, [3e38 * (-1) ** i] * 64, "", 1) for i in range(4)], SCHEMA)
    assert {r.distance for r in clusters(rows, k=2).collect()} >= {0}
