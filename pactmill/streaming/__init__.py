"""Structured Streaming jobs that incrementally update warehouse tables.

Each job checkpoints to the warehouse and writes one partition per batch, so restarts resume where
they stopped and replays are idempotent. A batch never scans the accumulated output of earlier ones:
additive metrics are stored per batch and summed on read, and cross-batch state is kept in Spark's
state store. No job uses a watermark, so late-arriving rows are never dropped.
"""
