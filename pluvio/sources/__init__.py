"""Readers and writers for the stored tables and the raw feed."""

from pluvio.sources.tables import (
    READING_COLUMNS,
    events_as_readings,
    read_events,
    read_gauges,
    read_posts,
    read_readings,
    read_requests,
    read_table,
)

__all__ = [
    "READING_COLUMNS",
    "events_as_readings",
    "read_events",
    "read_gauges",
    "read_posts",
    "read_readings",
    "read_requests",
    "read_table",
]
