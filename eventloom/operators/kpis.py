"""Daily KPI snapshot and the diagnostic reports derived from it."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    when,
)

from eventloom.frames import union_by_name
from eventloom.functions.clock import (
    DAY,
    HOUR,
    to_utc_date,
    follows_within,
    start_of_day,
    utc_day,
)
from eventloom.functions.labels import (
    in_arm,
    has_event_name,
    event_time_if_named,
    variant_label,
)
from eventloom.functions.payload import with_properties
from eventloom.functions.stats import rounded_abs, money_total, safe_divide, total
from eventloom.operators.marts import CONVERSION_HOURS
from eventloom.operators.models import is_order
from eventloom.operators.periods import filter_before, get_max_event_ts, filter_since
from eventloom.operators.segments import segment_top_deltas
from eventloom.operators.timeline import on_previous_day
from eventloom.schemas import MONEY_TOTAL_TYPE
from eventloom.vocabulary import VARIANTS, CHECKOUT_STARTED, PURCHASE_COMPLETED

USER_COUNT_COLUMNS = ("users_exposed", "users_started_checkout", "users_purchased")
CONVERSION_WINDOW = CONVERSION_HOURS * HOUR


def _days_before(as_of: datetime, days: int) -> date:
    return to_utc_date(as_of) - days * DAY


def with_earlier_purchases(
    recent_events: DataFrame, events: DataFrame, first_day: date
) -> DataFrame:
    """Append purchases made before `first_day` to `recent_events`, with a null `day`.

    These rows are needed because an earlier first purchase prevents a later checkout from
    converting. Their payloads are not read.
    """
    purchases = filter_before(events, start_of_day(first_day)).where(
        has_event_name(PURCHASE_COMPLETED)
    )
    return union_by_name(
        recent_events, purchases.select("user_id", "event_name", "event_ts")
    )


def kpi_history(events: DataFrame, first_day: date | None = None) -> DataFrame:
    """Compute exposure, checkouts, conversion and order revenue per day and variant with events."""
    recent_events = (
        filter_since(events, start_of_day(first_day)) if first_day else events
    )
    dated_events = with_properties(recent_events, "order_id", "revenue").withColumn(
        "day", utc_day("event_ts")
    )
    if first_day:
        dated_events = with_earlier_purchases(dated_events, events, first_day)
    first_purchase = F.min("purchase_ts").over(Window.partitionBy("user_id"))
    user_days = (
        dated_events.groupBy("user_id", "day", variant_label().alias("variant"))
        .agg(
            F.min(event_time_if_named(CHECKOUT_STARTED)).alias("checkout_ts"),
            F.min(event_time_if_named(PURCHASE_COMPLETED)).alias("purchase_ts"),
            F.sum(when(is_order(), col("revenue"))).alias("revenue"),
        )
        .withColumn(
            "converted",
            follows_within("checkout_ts", first_purchase, CONVERSION_WINDOW),
        )
        .where(col("day").isNotNull())
    )
    checkout_users = count("checkout_ts")
    converted_users = count_if("converted")
    return user_days.groupBy("day", "variant").agg(
        count("*").alias("users_exposed"),
        checkout_users.alias("users_started_checkout"),
        converted_users.alias("users_purchased"),
        safe_divide(converted_users, checkout_users).alias(
            "checkout_to_purchase_rate_24h"
        ),
        money_total("revenue").alias("revenue"),
    )


def daily_kpis(events: DataFrame, as_of: datetime, days: int = 2) -> DataFrame:
    """Return `kpi_history` starting `days` days before the date of `as_of`."""
    return kpi_history(events, _days_before(as_of, days))


def _exposure_to_checkout() -> Column:
    return safe_divide("users_started_checkout", "users_exposed")


def _checkout_to_purchase() -> Column:
    return safe_divide("users_purchased", "users_started_checkout")


def _change_pp(rate_col: str, *keys: str) -> Column:
    return (100 * (col(rate_col) - on_previous_day(rate_col, keys))).alias(
        f"{rate_col}_change_pp"
    )


def funnel_stage_rates(kpis: DataFrame) -> DataFrame:
    """Compute the exposure-to-checkout and checkout-to-purchase rates."""
    return kpis.select(
        "day",
        "variant",
        *USER_COUNT_COLUMNS,
        _exposure_to_checkout().alias("exposure_to_checkout"),
        _checkout_to_purchase().alias("checkout_to_purchase"),
    )


def kpi_day_over_day(kpis: DataFrame) -> DataFrame:
    """Compare funnel rates and revenue with the previous calendar day, per variant and overall."""
    is_overall = grouping("variant") == 1
    totals = kpis.groupingSets([["day", "variant"], ["day"]], "day", "variant").agg(
        when(is_overall, "overall").otherwise("variant").alias("scope"),
        *[F.sum(column).alias(column) for column in USER_COUNT_COLUMNS],
        money_total("revenue").alias("revenue"),
    )
    series_keys = ("scope", "variant")
    revenue_change = col("revenue") - on_previous_day("revenue", series_keys)
    return totals.select(
        "scope",
        "day",
        coalesce("variant", lit("all")).alias("variant"),
        _exposure_to_checkout().alias("exposure_to_checkout"),
        _checkout_to_purchase().alias("conversion"),
        "revenue",
    ).select(
        "*",
        _change_pp("exposure_to_checkout", *series_keys),
        _change_pp("conversion", *series_keys),
        revenue_change.cast(MONEY_TOTAL_TYPE).alias("revenue_change"),
    )


def variant_coverage(
    conversion: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Count variants and flag the arms present for each recent day of the conversion mart."""
    return (
        conversion.where(col("event_day") >= start_of_day(_days_before(as_of, days)))
        .groupBy(utc_day("event_day").alias("day"))
        .agg(
            count("*").alias("variants"),
            *[bool_or(in_arm(arm)).alias(f"has_{arm}") for arm in VARIANTS],
        )
    )


def daily_event_counts(events: DataFrame, as_of: datetime, days: int = 2) -> DataFrame:
    """Count events per day from exactly `days` days before `as_of`; the first day may be partial."""
    return (
        filter_since(events, as_of - days * DAY)
        .groupBy(utc_day("event_ts").alias("day"))
        .agg(count("*").alias("raw_events"))
    )


def daily_exposure(events: DataFrame, as_of: datetime, days: int = 2) -> DataFrame:
    """Compute only the exposed-user count of `daily_kpis`, summed across variants."""
    return (
        filter_since(events, start_of_day(_days_before(as_of, days)))
        .groupBy(utc_day("event_ts").alias("day"))
        .agg(count_distinct("user_id", variant_label()).alias("exposed"))
    )


def raw_vs_exposure(events: DataFrame, as_of: datetime, days: int = 2) -> DataFrame:
    """Combine `daily_event_counts` and `daily_exposure` by day to compare their trends."""
    return (
        union_by_name(
            daily_event_counts(events, as_of, days), daily_exposure(events, as_of, days)
        )
        .groupBy("day")
        .agg(total("raw_events").alias("raw_events"), total("exposed").alias("exposed"))
    )


def _pooled_conversion(condition: Column) -> Column:
    return safe_divide(
        F.sum(when(condition, col("users_purchased"))),
        F.sum(when(condition, col("users_started_checkout"))),
    )


def yesterday_pulse(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with yesterday's KPIs, day-over-day changes and two sanity checks."""
    day = _days_before(as_of, 1)
    is_yesterday = col("day") == day
    is_prior_day = col("day") == day - DAY
    revenue, prior_revenue = (
        money_total(when(condition, col("revenue")))
        for condition in (is_yesterday, is_prior_day)
    )
    conversion = _pooled_conversion(is_yesterday)
    max_event_ts = get_max_event_ts(events, start_of_day(day))
    return union_by_name(daily_kpis(events, as_of, days=2), max_event_ts).agg(
        lit(day).alias("day"),
        total(when(is_yesterday, col("users_exposed"))).alias("users_exposed"),
        revenue.alias("revenue"),
        conversion.alias("conversion"),
        *[
            _pooled_conversion(is_yesterday & in_arm(arm)).alias(f"{arm}_conversion")
            for arm in VARIANTS
        ],
        (100 * (conversion - _pooled_conversion(is_prior_day))).alias(
            "conversion_change_pp"
        ),
        (revenue - prior_revenue).cast(MONEY_TOTAL_TYPE).alias("revenue_change"),
        count_if(is_yesterday & (col("users_started_checkout") > 0)).alias("variants"),
        F.max("max_event_ts").alias("max_event_ts"),
    )


def kpi_change_drilldown(
    events: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Report each recent day's volumes and the funnel stage and segment that changed most."""
    first_day = _days_before(as_of, days)
    stages = ("exposure_to_checkout", "checkout_to_purchase")
    abs_checkout_change, abs_purchase_change = (
        rounded_abs(col(f"{stage}_change_pp")) for stage in stages
    )
    stage_changes = (
        daily_kpis(events, as_of, days + 1)
        .groupBy("day")
        .agg(*[F.sum(column).alias(column) for column in USER_COUNT_COLUMNS])
        .select(
            "day",
            "users_exposed",
            _exposure_to_checkout().alias("exposure_to_checkout"),
            _checkout_to_purchase().alias("checkout_to_purchase"),
        )
        .select("*", *[_change_pp(stage) for stage in stages])
        .withColumn(
            "main_stage",
            when(
                abs_checkout_change >= abs_purchase_change, "exposure_to_checkout"
            ).when(abs_checkout_change < abs_purchase_change, "checkout_to_purchase"),
        )
    )
    top_segments = segment_top_deltas(events, k=1, first_day=first_day).select(
        "day",
        col("dimension").alias("top_dimension"),
        col("segment").alias("top_segment"),
    )
    volumes = daily_event_counts(events, start_of_day(first_day), days=0)
    return volumes.join(stage_changes, "day").join(top_segments, "day", "left")
