"""Queries that replay a table as a stream, with restarts, and return the persisted output."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from eventloom.jobs.published import BUYERS
from eventloom.plans.snapshot import AS_OF, create_working_warehouse
from eventloom.schemas import EVENT_COLUMNS
from eventloom.sources.inputs import read_events, read_table
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming import ingest
from eventloom.streaming.checkouts import Conversion, UnconvertedCheckouts
from eventloom.streaming.counts import Activation, HourlyEventMix, ViolationCounts
from eventloom.streaming.replay import replay_csv_lines, replay_rows
from eventloom.streaming.visits import Visits

StreamStarter = Callable[[Warehouse, DataFrame], StreamingQuery]


def _replay_events(
    spark: SparkSession, data_dir: str, start: StreamStarter
) -> Warehouse:
    """Replay all events ordered by event ID hash, so that most arrive late."""
    warehouse = create_working_warehouse(spark, data_dir)
    replay_rows(
        read_events(spark, data_dir), F.hash("event_id"), partial(start, warehouse)
    )
    return warehouse


def _replay_feed(spark: SparkSession, data_dir: str, start: StreamStarter) -> Warehouse:
    """Replay the entire feed in delivery order."""
    warehouse = create_working_warehouse(spark, data_dir)
    feed = read_table(spark, data_dir, "event_feed")
    replay_rows(feed, col("delivery_id"), partial(start, warehouse))
    return warehouse


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the event store and return the inserted events with delivery IDs."""
    warehouse = _replay_feed(spark, data_dir, ingest.start_feed_ingest)
    return warehouse.events.read(after=1).select(*EVENT_COLUMNS, "delivery_id")


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a watched directory and summarize inserts by file and event date."""
    warehouse = create_working_warehouse(spark, data_dir)
    lines = read_table(spark, data_dir, "csv_lines")
    replay_csv_lines(lines, partial(ingest.start_csv_ingest, warehouse))
    return (
        warehouse.events.read(after=1)
        .groupBy("file_id", col("event_date").alias("day"))
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.max("event_ts").alias("max_event_ts"),
        )
    )


def stream_user_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-buyer totals from the streamed feed, deduplicating retries."""
    return BUYERS.read(_replay_feed(spark, data_dir, ingest.start_buyer_totals))


def stream_hourly_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deduplicated hourly counts per event name from the streamed feed."""
    job = HourlyEventMix()
    return job.read(_replay_feed(spark, data_dir, job.start))


def stream_activation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the activation mart from an event stream."""
    job = Activation()
    return job.read(_replay_events(spark, data_dir, job.start))


def stream_tracking_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily violation counts per tracking rule from an event stream."""
    job = ViolationCounts(read_table(spark, data_dir, "tracking_plan"))
    return job.read(_replay_events(spark, data_dir, job.start))


def stream_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the conversion mart from an event stream, restating it as late events arrive."""
    job = Conversion()
    return job.read(_replay_events(spark, data_dir, job.start))


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed events by inactivity gap, merging visits on late arrivals."""
    job = Visits()
    return job.read(_replay_events(spark, data_dir, job.start))


def stream_abandoned_checkouts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find checkouts in an event stream that have no purchase in the following 24 hours."""
    job = UnconvertedCheckouts()
    return job.abandoned(_replay_events(spark, data_dir, job.start), as_of)
