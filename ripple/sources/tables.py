"""Parquet entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet dataset (local, HDFS or object store).

    Object-store credentials come from the session's ``spark.hadoop.fs.s3a.*``
    settings.  The scan is lazy: later filters and projections reach it.
    """
    return spark.read.parquet(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of a folder of tables."""
    return read_table(spark, table_path(folder, name))
