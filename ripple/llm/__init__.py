"""Preparation of text for training language models.

One module per job: language identification, near-duplicate and repeated-passage removal, benchmark
decontamination, resharding, compression-based scoring, token counting and encoding, vector search and main-text
extraction from web pages.  Each module has operators on DataFrames and a job ``(spark, folder)`` over the folder's
``<table>.parquet`` datasets.
"""
