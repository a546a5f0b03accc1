"""Continuous ingest of newly landed feed files with Structured Streaming."""

from chainlake.streaming.feed import (
    read_feed_stream,
    run_landed_heights_stream,
    run_block_stream,
    run_raw_file_stream,
    run_transfer_alert_stream,
    run_tx_metrics_stream,
)

__all__ = [
    "read_feed_stream",
    "run_block_stream",
    "run_landed_heights_stream",
    "run_raw_file_stream",
    "run_transfer_alert_stream",
    "run_tx_metrics_stream",
]
