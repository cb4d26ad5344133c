"""Snapshot upserts, message round trips and the crawl job, on the given tables."""

import pytest
from pyspark.sql import functions as F

from ripple.operators import snapshots
from ripple.plans import crawl
from ripple.schemas import columns


@pytest.mark.parametrize("table,entity", [("comments", "comment"), ("videos", "video"), ("channels", "channel")])
def test_upsert_equals_full_compaction(spark, odd, table, entity):
    rows = spark.read.parquet(f"{odd}/{table}.parquet").select(*columns(entity))
    first = rows.filter(F.xxhash64("id", "publishedAt") % 2 == 0)
    later = rows.filter(F.xxhash64("id", "publishedAt") % 2 != 0)
    step = snapshots.upsert(snapshots.compact(first, entity), later, entity)
    full = snapshots.compact(rows, entity)
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, full.collect()))


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def test_extract_dataset_writes_five_tables_and_ledger(spark, sf_small, tmp_path):
    out = str(tmp_path / "crawl")
    counts = {r.table: r.rows for r in crawl.extract_dataset(spark, sf_small, output=out).collect()}
    assert set(counts) == {"video", "comment", "channel", "subscription", "like"}
    ledger = spark.read.parquet(f"{out}/seen_ledger")
    assert ledger.count() == ledger.distinct().count()
    again = crawl.extract_dataset(spark, sf_small, output=str(tmp_path / "again"))
    assert again.count() == 5
