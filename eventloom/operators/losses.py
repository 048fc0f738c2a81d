"""Estimate daily event loss caused by tracking outages."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    when,
)

from eventloom.frames import create_single_row_df, union_by_name
from eventloom.functions.clock import (
    DAY,
    HOUR,
    to_utc_date,
    truncate_to_hour,
    hourly_sequence,
    to_micros,
    time_bucket,
    start_of_day,
    utc_day,
    utc_hour,
)
from eventloom.functions.labels import matching_labels, has_event_name
from eventloom.functions.payload import with_properties
from eventloom.functions.stats import rounded_abs, rate_or_zero, total
from eventloom.operators.periods import filter_since
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import (
    APP_OPEN,
    CHECKOUT_STARTED,
    PURCHASE_COMPLETED,
    SIGNUP_COMPLETED,
)

# An hour's baseline is the mean traffic in the same hour over this many preceding days.
BASELINE_DAYS = 7
# A gap with at least this many expected events is treated as a tracking outage. About 1 in 150
# such intervals is empty by chance.
MIN_EXPECTED_EVENTS = 5.0
# Events cluster in sessions, so a gap across all event names needs a higher threshold.
MIN_EXPECTED_TRAFFIC = 25.0

# The events that each KPI is computed from.
KPI_EVENTS = {
    "activation": (APP_OPEN, SIGNUP_COMPLETED),
    "retention": (APP_OPEN,),
    "conversion": (CHECKOUT_STARTED, PURCHASE_COMPLETED),
    "revenue": (PURCHASE_COMPLETED,),
}
# In incident reports, consecutive empty hours for an event name are a gap if their baselines sum
# to at least MIN_GAP_VOLUME. A KPI is affected when missing plus unusable events reach both
# MIN_IMPACT_EVENTS and MIN_IMPACT_SHARE of the expected volume.
MIN_GAP_VOLUME = 8
MIN_IMPACT_EVENTS = 5
MIN_IMPACT_SHARE = 0.1


def _with_outage_loss(
    hourly: DataFrame,
    output_col: str,
    observed_col: str,
    expected: Column,
    min_expected: float,
) -> DataFrame:
    """Add `output_col`: `expected` in gaps whose expected total reaches `min_expected`, else 0."""
    gap_columns = {
        "due": when(col(observed_col) == 0, expected),
        "run": F.sum(observed_col).over(Window.orderBy("hour")),
    }
    is_outage = F.sum("due").over(Window.partitionBy("run")) >= min_expected
    estimated_loss = coalesce(when(is_outage, col("due")), lit(0.0))
    return hourly.withColumns(gap_columns).withColumn(output_col, estimated_loss)


def lost_events(
    events: DataFrame, event_names: Sequence[str], first_day: date, as_of: datetime
) -> DataFrame:
    """Compute daily `traffic`, `lost_traffic` and `lost_<name>` from `first_day` to `as_of`'s date.

    A full outage is a run of empty hours that were busy on the preceding days. A single event
    name also has an outage when it is absent for long enough that its usual share of traffic
    predicts several events. The windows operate on one row per hour, including empty hours.
    """
    start = start_of_day(first_day - BASELINE_DAYS * DAY)
    end = start_of_day(to_utc_date(as_of) + DAY)
    hour, traffic = col("hour"), col("traffic")
    hours = explode(hourly_sequence(start, (end - start) // HOUR))
    hour_spine = create_single_row_df(events.sparkSession).select(hours.alias("hour"))
    observed = filter_since(events, start).select(
        utc_hour("event_ts").alias("hour"), "event_name"
    )

    global_window = Window.partitionBy()
    has_tracking_started = utc_day(hour) >= F.min(
        when(traffic > 0, utc_day(hour))
    ).over(global_window)
    hour_of_day_window = Window.partitionBy(
        pmod(time_bucket(hour, HOUR), lit(24))
    ).orderBy(hour)
    baseline = avg(when(col("has_opened"), traffic)).over(
        hour_of_day_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    hourly = (
        union_by_name(observed.where(hour < end), hour_spine)
        .groupBy("hour")
        .agg(
            count("event_name").alias("traffic"),
            *[count_if(has_event_name(n)).alias(n) for n in event_names],
        )
        .withColumn("has_opened", has_tracking_started)
    )
    expected_traffic = when(hour <= as_of - HOUR, baseline)
    hourly = _with_outage_loss(
        hourly, "lost_traffic", "traffic", expected_traffic, MIN_EXPECTED_TRAFFIC
    )
    for name in event_names:
        event_total = F.sum(name).over(global_window)
        traffic_total = F.sum(traffic).over(global_window)
        full_outage_loss = col("lost_traffic") * rate_or_zero(
            event_total, traffic_total
        )
        expected = traffic * rate_or_zero(event_total, traffic_total - event_total)
        hourly = _with_outage_loss(hourly, "alone", name, expected, MIN_EXPECTED_EVENTS)
        hourly = hourly.withColumn(f"lost_{name}", col("alone") + full_outage_loss)
    count_columns = [
        "traffic",
        "lost_traffic",
        *[f"lost_{name}" for name in event_names],
    ]
    daily = hourly.groupBy(utc_day(hour).alias("day")).agg(
        *[total(c).alias(c) for c in count_columns]
    )
    return daily.where(col("day") >= first_day)


def _gap_volumes(
    hourly: DataFrame, event_names: Sequence[str], as_of: datetime
) -> DataFrame:
    """Zero-fill hourly counts per name from the first event's day and estimate `missing` in gaps."""
    hour = col("hour")
    first_day = F.min(utc_day("hour"))
    days = when(
        first_day <= to_utc_date(as_of), sequence(first_day, lit(to_utc_date(as_of)))
    )
    epoch_hour = unix_date("day").cast("long") * 24 + col("hour_of_day")
    hour_spine = (
        hourly.agg(days.alias("days"))
        .select(explode("days").alias("day"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .select(
            timestamp_micros(epoch_hour * to_micros(HOUR)).alias("hour"),
            explode(lit(list(event_names))).alias("event_name"),
        )
    )
    running_window = Window.partitionBy("event_name").orderBy(hour)
    hour_of_day_window = Window.partitionBy(
        "event_name", pmod(time_bucket(hour, HOUR), lit(24))
    ).orderBy(hour)
    baseline = avg("events").over(hour_of_day_window.rowsBetween(-BASELINE_DAYS, -1))
    is_empty_hour = (col("events") == 0) & (hour < truncate_to_hour(as_of))
    gap_volume = F.sum("due").over(Window.partitionBy("event_name", "run"))
    return (
        hour_spine.join(hourly, ["hour", "event_name"], "left")
        .fillna(0)
        .withColumns(
            {
                "due": when(is_empty_hour, baseline),
                "run": F.sum("events").over(running_window),
            }
        )
        .withColumn(
            "missing", when(rounded_abs(gap_volume) >= MIN_GAP_VOLUME, col("due"))
        )
    )


def incident_impact(events: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate event loss per day, KPI and source event name, and flag `affected` KPIs.

    `missing` sums the baseline volumes of the day's gap hours. `unusable` applies only to revenue
    and counts purchases without an order id or amount. The windows operate on one row per hour
    and event name.
    """
    is_unusable = col("order_id").isNull() | col("revenue").isNull()
    purchase_properties = when(has_event_name(PURCHASE_COMPLETED), col("properties"))
    hourly = materialize(
        with_properties(
            events.withColumn("properties", purchase_properties), "order_id", "revenue"
        )
        .groupBy(utc_hour("event_ts").alias("hour"), "event_name")
        .agg(count("*").alias("events"), count_if(is_unusable).alias("unusable")),
        "hourly-counts",
    )
    event_names = sorted(
        {name for required_names in KPI_EVENTS.values() for name in required_names}
    )
    kpis = matching_labels(
        {
            kpi: has_event_name(*required_names)
            for kpi, required_names in KPI_EVENTS.items()
        }
    )
    impacted_count = col("missing") + col("unusable")
    expected = col("events") + col("missing")
    threshold = greatest(
        lit(MIN_IMPACT_EVENTS), rounded_abs(expected * MIN_IMPACT_SHARE)
    )
    return (
        _gap_volumes(hourly, event_names, as_of)
        .withColumn("kpi", explode(kpis))
        .groupBy(utc_day("hour").alias("day"), "kpi", "event_name")
        .agg(
            F.sum("events").alias("events"),
            total("missing").alias("missing"),
            total(when(col("kpi") == "revenue", col("unusable"))).alias("unusable"),
        )
        .withColumn("affected", rounded_abs(impacted_count) >= threshold)
    )
