"""Readers and writers for the shop feeds."""

from eventlens.sources.tables import FEED_SCHEMAS, read_feed, read_feed_stream, read_lines

__all__ = ["FEED_SCHEMAS", "read_feed", "read_feed_stream", "read_lines"]
