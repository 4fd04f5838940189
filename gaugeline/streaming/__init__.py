"""Utilities for running jobs on Structured Streaming.

Windowing, sessionization and deduplication use Spark's watermarks and state store (`event_time`).
Logic that depends on per-key row order uses `foreachBatch` with a state table (`deliveries`), where
the batch operators can distribute a hot key across many tasks.
"""
