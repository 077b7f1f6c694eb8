"""Structured Streaming jobs: CSV replay, bronze ingestion and incrementally updated tables.

Each `start_...` function returns a running query. None of them uses an event-time watermark,
because messages can arrive days late and must still be processed.
"""
