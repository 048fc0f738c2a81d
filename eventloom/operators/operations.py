"""Data platform operations: delivery latency, run history and event name remapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    sequence,
    when,
)

from eventloom.frames import union_by_name
from eventloom.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    elapsed_time,
    to_micros,
    micros_between,
    utc_day,
)
from eventloom.functions.stats import total
from eventloom.operators.joins import lookup_join
from eventloom.operators.monitors import HIGH
from eventloom.operators.percentiles import exact_percentiles
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import SUCCESS


def feed_lateness(feed: DataFrame, percents: Sequence[int] = (50, 99)) -> DataFrame:
    """Compute delivery latency and the number of earlier event days affected, per arrival day."""
    delay = col("delay")
    event_day = col("event_day")
    deliveries = materialize(
        feed.where(col("event_ts").isNotNull())
        .select("delivery_id", "received_at", "event_ts")
        .distinct()
        .select(
            utc_day("received_at").alias("received_day"),
            utc_day("event_ts").alias("event_day"),
            micros_between("event_ts", "received_at").alias("delay"),
        ),
        "delays",
    )
    late_event_day = when(event_day < col("received_day"), event_day)
    counts = deliveries.groupBy("received_day").agg(
        count("*").alias("deliveries"),
        count_if(delay < 0).alias("early"),
        count_if(delay > to_micros(HOUR)).alias("over_1h"),
        count_if(delay > to_micros(DAY)).alias("over_24h"),
        count_distinct(late_event_day).alias("past_days_touched"),
        F.max(delay).alias("max"),
    )
    delay_columns = [*[f"p{percent}" for percent in percents], "max"]
    percentiles = exact_percentiles(deliveries, "received_day", "delay", percents)
    return (
        counts.join(percentiles, "received_day")
        .withColumns(
            {f"{name}_seconds": col(name) / to_micros(SECOND) for name in delay_columns}
        )
        .drop(*delay_columns)
    )


def _covered_periods(runs: DataFrame) -> DataFrame:
    """Return runs that advanced the event-time high-water mark, with its prior value as `after`."""
    successful_runs = runs.where(col("status") == SUCCESS).dropna(
        subset=["ended_at", "max_event_ts"]
    )
    # The unpartitioned window only processes one row per run.
    prior_runs_window = Window.orderBy("ended_at", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return successful_runs.select(
        "run_id",
        "ended_at",
        "max_event_ts",
        F.max("max_event_ts").over(prior_runs_window).alias("after"),
    ).where(col("after").isNull() | (col("max_event_ts") > col("after")))


def run_coverage(events: DataFrame, runs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute each run's newly covered event count, processing latency and alert counts.

    The periods covered by runs do not overlap. Each is exploded into the days it spans so it can
    be equi-joined to the events. The first period has no lower bound and is keyed by its last day.
    """
    periods = _covered_periods(runs)
    last_day = utc_day("max_event_ts")
    periods_by_day = periods.withColumn(
        "day", explode(sequence(coalesce(utc_day("after"), last_day), last_day))
    )
    earliest_day = periods.agg(F.min(last_day)).scalar()
    dated_events = events.select(
        "event_ts", greatest(utc_day("event_ts"), earliest_day).alias("day")
    )
    ts = col("event_ts")
    wait_hours = elapsed_time("event_ts", "ended_at", HOUR)
    run_stats = (
        lookup_join(dated_events, periods_by_day, "day", "inner")
        .where(
            (ts <= col("max_event_ts")) & (col("after").isNull() | (ts > col("after")))
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("events_covered"),
            avg(wait_hours).alias("mean_wait_hours"),
            F.max(wait_hours).alias("max_wait_hours"),
        )
    )
    coverage = runs.select("run_id", "status").join(run_stats, "run_id", "left")
    return with_alert_counts(coverage.fillna({"events_covered": 0}), alerts)


def with_alert_counts(runs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add `alerts` and `high_alerts` counts to each run, including duplicate alerts."""
    alert_counts = alerts.groupBy("run_id").agg(
        count("*").alias("alerts"),
        count_if(col("severity") == HIGH).alias("high_alerts"),
    )
    return runs.join(alert_counts, "run_id", "left").fillna(
        0, ["alerts", "high_alerts"]
    )


def remap_event_names(events: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Correct event names using `name_mapping`. Mappings are applied once and are not chained."""
    name_lookup = name_mapping.select(
        col("seen_name").alias("event_name"), "fixed_name"
    )
    return (
        lookup_join(events, name_lookup, "event_name")
        .withColumn("event_name", coalesce("fixed_name", "event_name"))
        .select(*events.columns)
    )


def summarize_name_remapping(
    original: DataFrame, corrected: DataFrame, name_mapping: DataFrame
) -> DataFrame:
    """Count events per day and name before and after remapping, and those renamed to that name."""
    keys = (utc_day("event_ts").alias("day"), "event_name")
    before_counts = original.groupBy(*keys).agg(count("*").alias("events_before"))
    after_counts = corrected.groupBy(*keys).agg(count("*").alias("events_after"))
    renamed_counts = (
        before_counts.join(name_mapping, col("event_name") == col("seen_name"))
        .where(col("fixed_name") != col("seen_name"))
        .select(
            "day",
            col("fixed_name").alias("event_name"),
            col("events_before").alias("renamed_to"),
        )
    )
    count_columns = ("events_before", "events_after", "renamed_to")
    return (
        union_by_name(before_counts, after_counts, renamed_counts)
        .groupBy("day", "event_name")
        .agg(*[total(column).alias(column) for column in count_columns])
    )
