"""Nearest vectors by inner product with vantage-point trees, one for each shard of the vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.sources.tables import load

#: Vectors in a tree, queries that meet it at once, and vectors in a leaf.
SHARD, BLOCK, LEAF = 16_384, 4_096, 128


class _Node(NamedTuple):
    """A vantage point with the vectors nearer to it (up to ``inner`` away) and farther (from ``outer`` on)."""

    point: np.ndarray
    inner: float
    outer: float
    near: _Node | np.ndarray
    far: _Node | np.ndarray


class VantageTree:
    """Finds the largest inner products with given vectors.

    Each vector gets one more component that brings all to the same length.  The nearest of these by Euclidean distance
    has the largest inner product, and the triangle inequality holds.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        norms = np.einsum("nd,nd->n", self.vectors, self.vectors)
        self.length = norms.max()
        self.raised = np.column_stack([self.vectors, np.sqrt(np.maximum(self.length - norms, 0))])
        self.root = self._built(np.arange(len(ids)), np.random.default_rng(len(ids)))

    def _built(self, rows: np.ndarray, rng: np.random.Generator) -> _Node | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        point = self.raised[rng.choice(rows)]
        away = np.linalg.norm(self.raised[rows] - point, axis=1)
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        return _Node(point, away[order[half - 1]], away[order[half]],
                     self._built(rows[order[:half]], rng), self._built(rows[order[half:]], rng))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors of each query but its own, equal scores by id.

        A part of the tree is left out if the triangle inequality puts it, times ``factor``, beyond the k-th best so
        far.  A factor of 1 gives the exact result, a larger one is faster and may miss some.  Missing places have a
        score of minus infinity.
        """
        queries = queries.astype(np.float64)
        self.own, self.queries, self.factor = ids, queries, factor
        self.square = np.einsum("nd,nd->n", queries, queries) + self.length
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(ids)))
        return self.found, self.score

    def _visit(self, node: _Node | np.ndarray, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            # einsum adds up each pair in the same order, so equal vectors get equal scores.
            score = np.einsum("qd,nd->qn", self.queries[rows], self.vectors[node])
            score[self.own[rows, None] == self.ids[node]] = -np.inf
            better = score.max(1) >= self.score[rows, -1]
            rows, score = rows[better], score[better]
            score = np.concatenate([self.score[rows], score], 1)
            ids = np.concatenate([self.found[rows], np.broadcast_to(self.ids[node], (len(rows), len(node)))], 1)
            order = np.lexsort((ids, -score), axis=1)[:, :self.score.shape[1]]
            self.score[rows] = np.take_along_axis(score, order, 1)
            self.found[rows] = np.take_along_axis(ids, order, 1)
            return
        dots = self.queries[rows] @ node.point[:-1]
        away = np.sqrt(np.maximum(self.square[rows] - 2 * dots, 0))
        near = away <= (node.inner + node.outer) / 2
        self._visit(node.near, rows[near])
        self._visit(node.far, rows[~near])
        slack = 1e-6 * np.sqrt(self.square[rows])
        reach = np.sqrt(np.maximum(self.square[rows] - 2 * self.score[rows, -1], 0)) + slack
        self._visit(node.far, rows[near & ((node.outer - away) * self.factor <= reach)])
        self._visit(node.near, rows[~near & ((away - node.inner) * self.factor <= reach)])


def _usable(vector: str) -> Column:
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(value.isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``.  A query never finds its own id; equal scores are ordered by
    ``vec_id``.  Only vectors of the same length are compared.  Vectors that are NULL, all zero, or hold a NULL or a
    value that is not finite take no part.  Vectors are dealt into shards and queries into blocks, both of bounded
    size, and every block meets every shard.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("embedding")).filter(_usable("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    shards = vectors.count() // SHARD + 1
    blocks = queries.count() // BLOCK + 1

    def part(name: str, parts: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)

    def each(name: str, parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    keys = ["size", "shard", "block"]
    there = vectors.select("*", F.size("embedding").alias("size"), part("shard", shards), each("block", blocks))
    asked = queries.select("*", F.size("embedding").alias("size"), part("block", blocks), each("shard", shards))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = score = np.zeros((0, k))
        own = np.zeros(0, np.int64)
        if left.num_rows and right.num_rows:
            own, asked = matrix(right)
            found, score = VantageTree(*matrix(left)).search(own, asked, k, factor)
        real = score > -np.inf
        return pa.table({"query_id": pa.array(np.repeat(own, real.sum(1)), pa.int64()),
                         "vec_id": pa.array(found[real].astype(np.int64)), "score": pa.array(score[real], pa.float64())})

    best = there.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = load(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
