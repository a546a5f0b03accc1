"""Readers for the landed block feed and the shared label, metadata and price feeds."""

from chainlake.sources.feed import FEED_SCHEMA, read_block_feed, read_feed_files, stream_feed_files
from chainlake.sources.shared import SHARED_SCHEMAS, read_shared

__all__ = ["FEED_SCHEMA", "SHARED_SCHEMAS", "read_block_feed", "read_feed_files", "read_shared", "stream_feed_files"]
