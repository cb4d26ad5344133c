"""ripple: engagement analytics for video-platform data on Apache Spark.

The library turns landed API response pages and entity topics into entity
tables (videos, comments, channels, subscriptions, likes), and computes
video, channel, comment and thread features, comment language and
sentiment, and reply/subscription/like graphs, in batch and with
Structured Streaming.

Layout:

* ``ripple.functions`` - column expressions (word counts, times, sentiment).
* ``ripple.sources``   - table, page and message readers and sinks.
* ``ripple.operators`` - DataFrame-to-DataFrame transforms (the analytics).
* ``ripple.streaming`` - Structured Streaming jobs over entity topics.
* ``ripple.plans``     - runnable jobs that read a folder of tables.
"""

__version__ = "0.1.0"
