"""Landed API response pages.

A page row is ``fetch_id, kind, requestKey, pageNo, body, error, fetchedAt``;
``body`` is JSON ``{"items": [...], "nextPageToken": ...}`` and a failed
request has a NULL body and its message in ``error``.  A page may have been
fetched more than once; only its latest fetch counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["kind", "requestKey", "pageNo"]


def latest_pages(pages: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """The latest fetch of each (kind, requestKey, pageNo): greatest fetchedAt, then fetch_id.

    Filtering on ``kinds`` reaches the Parquet scan.  Outdated fetches are found
    from the narrow columns and taken out by id, so page bodies are not grouped.
    """
    if kinds is not None:
        pages = pages.filter(F.col("kind").isin(list(kinds)))
    fetches = F.sort_array(F.collect_list(F.struct("fetchedAt", "fetch_id")), asc=False)
    outdated = (pages.groupBy(*PAGE_KEY).agg(fetches.alias("_f")).filter(F.size("_f") > 1)
                .select(F.explode(F.slice("_f", F.lit(2), F.size("_f"))).alias("_f")).select("_f.fetch_id"))
    return pages.join(outdated, "fetch_id", "left_anti").select(*PAGE_KEY, "fetch_id", "fetchedAt", "body", "error")


def page_items(pages: DataFrame, kinds: Sequence[str] | None = None,
               item_schema: str | None = None) -> DataFrame:
    """One row per item of the latest fetch of each page, in response order.

    Columns ``kind, requestKey, pageNo, pos`` (0-based position in the page),
    ``fetch_id``, ``fetchedAt`` and ``item``.  Without ``item_schema`` the item
    is its JSON text; with it (a DDL struct body) the item is parsed.  Failed
    pages and empty item lists give no rows.
    """
    latest = latest_pages(pages, kinds).filter(F.col("body").isNotNull())
    schema = f"items array<{'string' if item_schema is None else 'struct<' + item_schema + '>'}>"
    parsed = latest.withColumn("_items", F.from_json("body", schema).getField("items"))
    return parsed.select(*PAGE_KEY, "fetch_id", "fetchedAt",
                         F.posexplode("_items").alias("pos", "item")) \
        .withColumn("pos", F.col("pos").cast("int"))
