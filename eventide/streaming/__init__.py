"""The shop's jobs as restartable Structured Streaming queries.

Each ``start_*`` function takes streaming input DataFrames (see
``eventide.sources.read_feed_stream``), output folders and a checkpoint
folder, and returns the started ``StreamingQuery``.  A query stopped at any
point and started again on the same checkpoint continues where it stopped,
without losing or repeating output; ``read_*`` functions read the outputs.
"""

from eventide.streaming.jobs import (
    client_table,
    copied_offsets,
    count_table,
    late_records,
    latest_table,
    merge_counts,
    merge_latest,
    number_records,
    read_batches,
    start_artist_count_changelog,
    start_artist_counts,
    start_batches,
    start_client_table,
    start_discounted_purchases,
    start_frame_router,
    start_sale_enrichment,
    start_topic_mirror,
    start_vip_clients,
    start_vip_status_changes,
)
from eventide.streaming.publisher import read_published, start_publisher
from eventide.streaming.tables import HandledRecords, KeyedTable

__all__ = [
    "HandledRecords",
    "KeyedTable",
    "client_table",
    "copied_offsets",
    "count_table",
    "late_records",
    "latest_table",
    "merge_counts",
    "merge_latest",
    "number_records",
    "read_batches",
    "read_published",
    "start_artist_count_changelog",
    "start_artist_counts",
    "start_batches",
    "start_client_table",
    "start_discounted_purchases",
    "start_frame_router",
    "start_publisher",
    "start_sale_enrichment",
    "start_topic_mirror",
    "start_vip_clients",
    "start_vip_status_changes",
]
