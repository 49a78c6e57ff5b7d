"""Structured Streaming jobs.

The ``start_*`` functions take a streaming DataFrame, a target and a :class:`~runner.StreamRunner`,
and return the running query. They never drop late data, and they resume from their checkpoints
without losing or duplicating rows. The accompanying end-to-end jobs take ``(spark, data_dir)``
and replay an input table through the stream.
"""
