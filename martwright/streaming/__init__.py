"""Incremental file ingestion into tables with Structured Streaming."""

from martwright.streaming.feed import (
    MicroBatch,
    append_stream,
    deduplicate_stream,
    feed,
    first_arrivals,
)

__all__ = [
    "MicroBatch",
    "append_stream",
    "deduplicate_stream",
    "feed",
    "first_arrivals",
]
