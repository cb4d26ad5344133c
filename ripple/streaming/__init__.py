"""Structured Streaming jobs over entity topics.

Sources are Kafka topics (``read_kafka``) or a Parquet landing of topic
messages (``read_landing``); both give ``topic, partition, offset, timestamp,
value`` rows.  Every job takes a checkpoint folder, so a restart neither
loses nor repeats rows.
"""
