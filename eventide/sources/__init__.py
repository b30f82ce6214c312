"""Reading topic dumps, lookups and raw frames; writing topic folders."""

from eventide.sources.topics import (
    distinct_records,
    read_feed,
    read_feed_stream,
    read_table,
    table_path,
)
from eventide.sources.sinks import read_route, read_topic, write_routes, write_topic

__all__ = [
    "distinct_records",
    "read_feed",
    "read_feed_stream",
    "read_table",
    "table_path",
    "read_route",
    "read_topic",
    "write_routes",
    "write_topic",
]
