"""Continuous loads built on Structured Streaming.

Late data is always accepted, so no stream has a watermark. Spark may replay a micro-batch after
a restart, so every sink is an idempotent merge.
"""
