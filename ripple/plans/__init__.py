"""Runnable jobs: each reads a folder of ``<table>.parquet`` datasets.

Every job is a function ``job(spark, folder, ...) -> DataFrame``.  Jobs whose
duty includes writing a table write it (to ``output``, or a fresh folder
under the session's checkpoint folder) and return the table read back.
Module-level ``*_SQL`` constants state, in DuckDB SQL over the same tables,
what a job returns; the tests compare the two.
"""
