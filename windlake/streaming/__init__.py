"""Structured Streaming jobs that incrementally update tables as deliveries arrive.

The grid operator resends and revises rows months after their event time, and late data must not be
dropped, so no job sets a watermark; history is stored in tables by day instead. `readings` maintains
cleaned rows, aggregates and joins, `monitors` maintains alerts, sessions and freshness, and `ingest`
loads the raw CSV files.
"""
