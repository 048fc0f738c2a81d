"""Streaming ingestion into the event store. Run at most one writer of the store at a time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventloom.jobs.load import append_new_events, load_lines
from eventloom.jobs.published import BUYERS
from eventloom.sources.csv_files import watch_inbox
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.runner import start_batches


def start_csv_ingest(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Atomically load each CSV file that is moved into the inbox.

    Each micro-batch reads all available input, so a file is never split across batches.
    """
    lines = watch_inbox(warehouse.spark, inbox)
    checkpoint = warehouse.stream_checkpoint("csv_ingest")
    return start_batches(lines, checkpoint, partial(load_lines, warehouse), every)


def start_feed_ingest(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest an at-least-once feed, writing each event to the store exactly once."""
    checkpoint = warehouse.stream_checkpoint("feed_ingest")
    return start_batches(feed, checkpoint, partial(append_new_events, warehouse), every)


def start_buyer_totals(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Like `start_feed_ingest`, but also add new orders to each buyer's totals after each batch."""

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        append_new_events(warehouse, batch_df, batch_token)
        BUYERS.refresh(warehouse)

    BUYERS.refresh(warehouse)
    return start_batches(
        feed, warehouse.stream_checkpoint("buyer_totals"), process_batch, every
    )
