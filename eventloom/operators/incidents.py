"""Hourly views for detecting when an event type stopped arriving."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    when,
)

from eventloom.frames import create_single_row_df, union_by_name
from eventloom.functions.clock import (
    DAY,
    HOUR,
    elapsed_time,
    truncate_to_hour,
    hourly_sequence,
    add_duration,
    time_bucket,
    utc_hour,
)
from eventloom.functions.labels import has_event_name
from eventloom.operators.monitors import DEFAULT_THRESHOLDS
from eventloom.operators.periods import filter_since
from eventloom.vocabulary import EVENT_NAMES, PURCHASE_COMPLETED


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count events per UTC hour and event name."""
    return events.groupBy(utc_hour("event_ts").alias("hour"), "event_name").agg(
        count("*").alias("events")
    )


def hourly_event_mix(events: DataFrame, as_of: datetime, days: int = 2) -> DataFrame:
    """Return `hourly_counts` starting `days` days before `as_of`. The first hour is partial."""
    return hourly_counts(filter_since(events, as_of - days * DAY))


def zero_filled_hourly_counts(
    events: DataFrame, event_names: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Return `hourly_counts` from `start` up to the hour boundary `end`, filling gaps with 0."""
    first_hour = truncate_to_hour(start)
    hour_spine = create_single_row_df(events.sparkSession).withColumns(
        {
            "event_name": explode(lit(list(event_names))),
            "hour": explode(hourly_sequence(first_hour, (end - first_hour) // HOUR)),
        }
    )
    matching_events = filter_since(events, start).where(
        has_event_name(*event_names) & (col("event_ts") < end)
    )
    return (
        union_by_name(
            matching_events.select(
                utc_hour("event_ts").alias("hour"), "event_name", "event_ts"
            ),
            hour_spine,
        )
        .groupBy("event_name", "hour")
        .agg(count("event_ts").alias("events"))
    )


def hourly_gap_fill(
    events: DataFrame,
    as_of: datetime,
    event_names: Sequence[str] = (PURCHASE_COMPLETED,),
    hours: int = 48,
) -> DataFrame:
    """Return zero-filled counts from `hours` hours before `as_of` through the hour of `as_of`."""
    return zero_filled_hourly_counts(
        events, event_names, as_of - hours * HOUR, truncate_to_hour(as_of) + HOUR
    )


def first_missing_hour(
    filled_counts: DataFrame, as_of: datetime, hours: int = 48
) -> DataFrame:
    """Count the empty hours per event name in `hourly_gap_fill` output and find the earliest.

    Partial hours at both ends of the window are excluded.
    """
    is_complete_hour = col("hour").between(as_of - hours * HOUR, as_of - HOUR)
    is_empty_hour = is_complete_hour & (col("events") == 0)
    return filled_counts.groupBy("event_name").agg(
        count_if(is_empty_hour).alias("empty_hours"),
        F.min(when(is_empty_hour, col("hour"))).alias("first_missing_hour"),
    )


def incident_triage(
    events: DataFrame,
    as_of: datetime,
    event_names: Sequence[str] = EVENT_NAMES,
    late_after_hours: float = DEFAULT_THRESHOLDS.freshness_hours,
) -> DataFrame:
    """Report each event name's freshness, plus its volume and gaps over the last 48 hours.

    Older data is searched only for event names that are absent from that window.
    """
    start = as_of - 48 * HOUR
    recent_events = filter_since(events, start).where(has_event_name(*event_names))
    recent_names = {
        row.event_name
        for row in recent_events.select("event_name").distinct().collect()
    }
    recency = (
        union_by_name(
            recent_events,
            events.where(
                has_event_name(
                    *[name for name in event_names if name not in recent_names]
                )
            ),
        )
        .groupBy("event_name")
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            count_if(col("event_ts") >= start).alias("events_48h"),
        )
    )
    gaps = first_missing_hour(
        hourly_gap_fill(events, as_of, event_names, hours=48), as_of, hours=48
    )
    lag_hours = elapsed_time("last_event_ts", lit(as_of), HOUR)
    return gaps.join(recency, "event_name", "left").select(
        "event_name",
        "last_event_ts",
        lag_hours.alias("lag_hours"),
        coalesce(lag_hours > late_after_hours, lit(True)).alias("is_late"),
        coalesce("events_48h", lit(0)).alias("events_48h"),
        "empty_hours",
        "first_missing_hour",
    )


def _sum_events_between(start_offset: int, end_offset: int) -> Column:
    """Sum event counts between two hour offsets. The unpartitioned window has few rows per hour."""
    hour_window = Window.orderBy(time_bucket("hour", HOUR)).rangeBetween(
        start_offset, end_offset
    )
    return coalesce(F.sum("events").over(hour_window), lit(0))


def event_outages(
    events: DataFrame,
    as_of: datetime,
    event_names: Sequence[str] = EVENT_NAMES,
    min_hours: int = 3,
) -> DataFrame:
    """Find gaps of at least `min_hours` complete hours after each event name's first occurrence.

    `other_events` counts all traffic during the gap. A high count means tracking broke for that
    event name; zero means the shop was idle or down.
    """
    end = truncate_to_hour(as_of)
    labeled_events = events.where(col("event_ts") < end).withColumn(
        "event_name", when(has_event_name(*event_names), col("event_name"))
    )
    running_totals = hourly_counts(labeled_events).withColumns(
        {
            "before": _sum_events_between(Window.unboundedPreceding, -1),
            "through": _sum_events_between(
                Window.unboundedPreceding, Window.currentRow
            ),
            "overall": _sum_events_between(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
    )
    event_window = Window.partitionBy("event_name").orderBy("hour")
    resumed_at = lead("hour").over(event_window)
    total_before_resume = coalesce(lead("before").over(event_window), "overall")
    return (
        running_totals.where(col("event_name").isNotNull())
        .select(
            "event_name",
            add_duration("hour", HOUR).alias("first_hour"),
            (
                time_bucket(coalesce(resumed_at, lit(end)), HOUR)
                - time_bucket("hour", HOUR)
                - 1
            ).alias("hours"),
            resumed_at.isNull().alias("ongoing"),
            (total_before_resume - col("through")).alias("other_events"),
        )
        .where(col("hours") >= min_hours)
    )
