"""Time range filters for event tables that allow partition pruning and data skipping."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventloom.functions.clock import to_utc_date


def filter_since(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events at or after `cutoff`, including those with future timestamps.

    Spark does not derive a partition filter from a timestamp filter, so both are applied to tables
    partitioned by `event_date`, such as the event store.
    """
    recent = events.where(col("event_ts") >= cutoff)
    if "event_date" in events.columns:
        return recent.where(col("event_date") >= to_utc_date(cutoff))
    return recent


def filter_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events strictly before `cutoff`, the complement of `filter_since`."""
    earlier = events.where(col("event_ts") < cutoff)
    if "event_date" in events.columns:
        return earlier.where(col("event_date") <= to_utc_date(cutoff))
    return earlier


def get_max_event_ts(events: DataFrame, expected_since: datetime) -> DataFrame:
    """Return one row with the `max_event_ts` of all events, null if there are none.

    Older data is only scanned if there are no events at or after `expected_since`.
    """
    recent = filter_since(events, expected_since)
    return (events if recent.isEmpty() else recent).agg(
        F.max("event_ts").alias("max_event_ts")
    )
