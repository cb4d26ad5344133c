"""Compaction of append-only entity archives into one current row per id.

A snapshot row carries ``copies``, the number of archived rows behind it.
Compaction picks, per id, the row that is greatest in the entity's ordering
columns (later columns break ties) and sums copies.  Because the choice is a
maximum and copies a sum, compacting a snapshot together with a new batch
gives the same rows as compacting all archived rows at once: that is the
upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.schemas import columns

# Ordering columns per entity: the chosen row is the greatest in this order.
SNAPSHOT_ORDER = {
    "comment": ["likeCount"],
    "video": ["viewCount", "commentCount", "likeCount"],
    "channel": ["subscriberCount", "viewCount", "videoCount"],
}


def compact(rows: DataFrame, entity: str) -> DataFrame:
    """One row per id: the greatest row by the entity's order, plus ``copies``.

    ``rows`` may already carry ``copies`` (a snapshot); otherwise each row
    counts once.  Ties in the order are broken by the remaining columns, so
    the result is deterministic.
    """
    cols = columns(entity)
    order = SNAPSHOT_ORDER[entity]
    rest = [c for c in cols if c != "id" and c not in order]
    copies = F.col("copies") if "copies" in rows.columns else F.lit(1).cast("bigint")
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    grouped = rows.groupBy("id").agg(best, F.sum(copies).cast("bigint").alias("copies"))
    return grouped.select(*[F.col(f"_best.{c}").alias(c) if c != "id" else F.col("id") for c in cols],
                          "copies")


def upsert(snapshot: DataFrame, batch: DataFrame, entity: str) -> DataFrame:
    """Merge a batch of archived rows into a snapshot, by id."""
    cols = columns(entity)
    return compact(snapshot.select(*cols, "copies").unionByName(
        batch.select(*cols).withColumn("copies", F.lit(1).cast("bigint"))), entity)
