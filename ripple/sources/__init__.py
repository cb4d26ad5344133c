"""Readers and writers: Parquet tables, landed API pages, framed messages."""
