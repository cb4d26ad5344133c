"""Lloyd's clustering with vectors and centroids cut into blocks of columns.

Each task holds a block of columns for some of the vectors and the same columns of the centroids.  It gives exact partial
distances; the sums over the blocks decide on the nearest centroid, and every block then moves its own columns of the
centroids.  All arithmetic is on integers, so results do not depend on how the vectors are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import stored
from ripple.sources.tables import load

#: Vectors handled together, and columns in a block.
TILE, BLOCK = 1_024, 16
#: Components are multiplied by this before they are rounded down.
SCALE = 64
#: Scaled components beyond this are taken as this, so that sums of squares fit into 64 bits.
LARGEST = 2**24
_TILES = "tile long, block int, vec_ids array<long>, cells binary"


def finite_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors with ``size`` components, none of them NULL or not finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding")).filter(
        (F.size("embedding") == size) & finite)


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int32)


def column_blocks(vectors: DataFrame, size: int, height: int = TILE, width: int = BLOCK) -> DataFrame:
    """Scale vectors of ``size`` finite components, round them down and cut them into blocks of ``width`` columns.

    ``vec_ids`` stands with the first block only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            cells = _integers(batch.column("embedding").flatten().to_numpy().reshape(-1, size))
            for at in range(0, len(cells), height):
                ids = batch.column("vec_id").slice(at, height)
                blocks = [cells[at:at + height, i:i + width].tobytes() for i in range(0, size, width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tile] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int32()),
                     pa.array([ids.to_pylist(), *[None] * (len(blocks) - 1)], pa.list_(pa.int64())),
                     pa.array(blocks, pa.binary())], names=["tile", "block", "vec_ids", "cells"])
                tile += 1

    return vectors.mapInArrow(cut, _TILES)


def _columns(centroids: np.ndarray, block: int, width: int) -> np.ndarray:
    return centroids[:, block * width:(block + 1) * width]


def _nearest(tiles: DataFrame, centroids: np.ndarray, width: int, schema: str, give: Callable[..., pa.Table]) -> DataFrame:
    """Sum the blocks' partial distances of each tile and ``give`` its ids, nearest centroids and distances."""
    k = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                part = _columns(centroids, block, width)
                cells = np.frombuffer(cells, np.int32).reshape(-1, part.shape[1]).astype(np.int64)
                out.append(np.stack([np.square(cells - row).sum(1) for row in part], 1).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("tile"), batch.column("vec_ids"), pa.array(out, pa.binary())],
                                             names=["tile", "vec_ids", "distances"])

    def decide(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64).reshape(-1, k) for x in table.column("distances").to_pylist())
        ids = next(filter(None, table.column("vec_ids").to_pylist()))
        return give(key[0].as_py(), ids, total.argmin(1).astype(np.int32), total.min(1))

    parts = tiles.mapInArrow(partial, "tile long, vec_ids array<long>, distances binary")
    return parts.groupBy("tile").applyInArrow(decide, schema)


def _moved(tiles: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of their vectors; one without vectors stays."""
    k = len(centroids)

    def labels(tile: int, ids: list, nearest: np.ndarray, distance: np.ndarray) -> pa.Table:
        return pa.table({"tile": pa.array([tile], pa.int64()), "nearest": pa.array([nearest.tobytes()], pa.binary())})

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for block, cells, nearest in zip(*(batch.column(x).to_pylist() for x in ("block", "cells", "nearest"))):
                own = _columns(total, block, width)
                cells = np.frombuffer(cells, np.int32).reshape(-1, own.shape[1])
                nearest = np.frombuffer(nearest, np.int32)
                np.add.at(own, nearest, cells)
                _columns(count, block, width)[:] += np.bincount(nearest, minlength=k)[:, None]
        cluster, place = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (cluster, place, total[cluster, place], count[cluster, place])],
            names=["cluster", "place", "total", "n"])

    near = _nearest(tiles, centroids, width, "tile long, nearest binary", labels)
    parts = tiles.select("tile", "block", "cells").join(near, "tile").mapInArrow(
        sums, "cluster long, place long, total long, n long")
    means = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).select(
        "cluster", "place", F.expr("(total - pmod(total, n)) div n").alias("mean"))
    centroids = centroids.copy()
    for cluster, place, mean in means.collect():
        centroids[cluster, place] = mean
    return centroids


def clusters(vectors: DataFrame, size: int = 64, k: int = 16, rounds: int = 3, seed: str = "1",
             height: int = TILE, width: int = BLOCK) -> DataFrame:
    """Cluster vectors (``vec_id, embedding``) around ``k`` centroids in ``rounds`` rounds.

    Centroids start as the vectors whose ``seed:vec_id`` has the smallest SHA-256.  Components are multiplied by 64 and
    rounded down; equal distances go to the centroid with the smaller number.  Returns one row per vector of ``size``
    finite components: ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all, at most the largest long) and ``centroid_sha256``, of the centroid's components joined
    by commas.  With fewer than ``k`` vectors there are as many centroids.  Blocks have ``height`` vectors and ``width``
    columns.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    vectors = finite_vectors(vectors, size)
    first = vectors.orderBy(order.asc_nulls_last(), "embedding").limit(k)
    start = [r.embedding for r in first.select("embedding").collect()]
    schema = "vec_id long, cluster int, distance long"
    if not start:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _integers(np.array(start)).astype(np.int64)
    tiles = stored(column_blocks(vectors, size, height, width), "column-blocks")
    for _ in range(rounds):
        centroids = _moved(tiles, centroids, width)

    def rows(tile: int, ids: list, nearest: np.ndarray, distance: np.ndarray) -> pa.Table:
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "cluster": nearest, "distance": distance})

    found = stored(_nearest(tiles, centroids, width, schema, rows), "nearest-centroids")
    sums = {r[0]: int(r[1]) for r in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    most = 2**63 - 1
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    whole = spark.createDataFrame(
        [(i, min(total, most), min(sum(sums.values()), most), digests[i]) for i, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(whole), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the table ``embeddings`` after three rounds."""
    return clusters(load(spark, folder, "embeddings"))
