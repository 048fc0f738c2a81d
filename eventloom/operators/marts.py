"""Daily marts: activation, checkout conversion and cohort retention.

Each mart first reduces events to the user, day and variant grain. This limits skew from highly
active users, whose downstream row counts are bounded by the number of days and variants.

Functions that accept `by` process each group of those columns as an independent event log.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    lit,
    posexplode,
    unix_date,
    when,
)

from eventloom.functions.clock import (
    HOUR,
    to_utc_date,
    follows_within,
    utc_day,
    utc_midnight,
)
from eventloom.functions.labels import has_event_name, variant_label
from eventloom.functions.payload import may_have_properties, with_properties
from eventloom.functions.stats import safe_divide
from eventloom.vocabulary import (
    APP_OPEN,
    CHECKOUT_STARTED,
    PURCHASE_COMPLETED,
    SIGNUP_COMPLETED,
    UNKNOWN,
)

CONVERSION_HOURS = 24
RETENTION_OFFSETS = (1, 7)


def activation_steps(events: DataFrame) -> DataFrame:
    """Return app opens and completed signups, labelled with their day and variant."""
    return events.where(has_event_name(APP_OPEN, SIGNUP_COMPLETED)).withColumns(
        {"event_day": utc_midnight("event_ts"), "variant": variant_label()}
    )


def with_activation_rate(counts: DataFrame) -> DataFrame:
    """Add `activation_rate`, the ratio of users who signed up to users who opened the app."""
    return counts.withColumn(
        "activation_rate", safe_divide("users_signed_up", "users_opened")
    )


def count_activation(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct users per day, variant and activation step."""
    return with_activation_rate(
        steps.select(*by, "event_day", "variant", "user_id", "event_name")
        .dropDuplicates()
        .groupBy(*by, "event_day", "variant")
        .agg(
            count_if(has_event_name(APP_OPEN)).alias("users_opened"),
            count_if(has_event_name(SIGNUP_COMPLETED)).alias("users_signed_up"),
        )
    )


def activation_daily(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute app-open users, signed-up users and the activation rate per day and variant.

    The counts are independent, so the rate can exceed 1. It is null if no user opened the app.
    """
    return count_activation(activation_steps(events), by)


def checkout_starters(
    events: DataFrame,
    window_hours: float = CONVERSION_HOURS,
    by: Sequence[str] = (),
    segments: Sequence[str] = (),
    scope: Column | None = None,
) -> DataFrame:
    """Return one row per user, variant and day with a checkout, with a `converted` flag.

    The day's first checkout converts if the user's first-ever purchase, under any variant, occurs
    at or after it and within the conversion window. Repeat purchases never count as conversions.

    `scope` filters the checkouts and purchases considered. Each property in `segments` adds a
    column with its maximum value across all of the user's events, regardless of `scope`.
    """
    in_scope = lit(True) if scope is None else scope
    is_checkout = has_event_name(CHECKOUT_STARTED) & in_scope
    is_purchase = has_event_name(PURCHASE_COMPLETED) & in_scope
    is_relevant = is_checkout | is_purchase
    if segments:
        is_relevant |= may_have_properties(events, *segments)

    # A user's purchases and other non-checkout events aggregate into one row with a null day.
    user_days = (
        with_properties(events.where(is_relevant), *segments)
        .groupBy(
            *by,
            "user_id",
            when(is_checkout, utc_midnight("event_ts")).alias("event_day"),
            when(is_checkout, variant_label()).alias("variant"),
        )
        .agg(
            F.min(when(is_checkout, col("event_ts"))).alias("checkout_ts"),
            F.min(when(is_purchase, col("event_ts"))).alias("purchase_ts"),
            *[F.max(name).alias(name) for name in segments],
        )
    )
    user_window = Window.partitionBy(*by, "user_id")
    first_purchase = F.min("purchase_ts").over(user_window)
    return user_days.select(
        *by,
        "user_id",
        "event_day",
        "variant",
        follows_within("checkout_ts", first_purchase, window_hours * HOUR).alias(
            "converted"
        ),
        *[
            coalesce(F.max(name).over(user_window), lit(UNKNOWN)).alias(name)
            for name in segments
        ],
    ).where(col("event_day").isNotNull())


def with_conversion_rate(counts: DataFrame) -> DataFrame:
    """Add the checkout-to-purchase rate to the conversion counts."""
    return counts.withColumn(
        "checkout_to_purchase_rate_24h",
        safe_divide("users_purchased_24h", "users_started_checkout"),
    )


def conversion_daily(
    events: DataFrame, window_hours: float = CONVERSION_HOURS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `checkout_starters` into user counts and a conversion rate per day and variant."""
    return with_conversion_rate(
        checkout_starters(events, window_hours, by)
        .groupBy(*by, "event_day", "variant")
        .agg(
            count("*").alias("users_started_checkout"),
            count_if("converted").alias("users_purchased_24h"),
        )
    )


def cohort_counts(
    events: DataFrame, offsets: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Count each cohort's users and those who opened the app exactly `offset` days later.

    A user belongs to one cohort per variant, based on their first app open under that variant.
    A later open under any variant counts toward retention.
    """
    open_days = (
        events.where(has_event_name(APP_OPEN))
        .select(
            *by,
            "user_id",
            variant_label().alias("variant"),
            unix_date(utc_day("event_ts")).alias("day"),
        )
        .distinct()
    )
    lookahead_window = (
        Window.partitionBy(*by, "user_id").orderBy("day").rangeBetween(1, max(offsets))
    )
    cohort_users = (
        open_days.withColumn("return_days", collect_set("day").over(lookahead_window))
        .withColumn(
            "first_day",
            F.min("day").over(Window.partitionBy(*by, "user_id", "variant")),
        )
        .where(col("day") == col("first_day"))
    )
    retained_counts = [
        count_if(array_contains("return_days", col("day") + offset)).alias(
            f"users_retained_d{offset}"
        )
        for offset in offsets
    ]
    cohort_keys = (*by, date_from_unix_date("day").alias("cohort_day"), "variant")
    return cohort_users.groupBy(*cohort_keys).agg(
        count("*").alias("users_in_cohort"), *retained_counts
    )


def with_retention_rates(
    counts: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS
) -> DataFrame:
    """Add one retention rate column per offset to the output of `cohort_counts`."""
    return counts.withColumns(
        {
            f"retention_d{offset}": safe_divide(
                f"users_retained_d{offset}", "users_in_cohort"
            )
            for offset in offsets
        }
    )


def retention_cohort(
    events: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS
) -> DataFrame:
    """Compute retention per first-open day and variant, at days 1 and 7 by default.

    A cohort that has not yet reached an offset reports 0 for it.
    """
    return with_retention_rates(cohort_counts(events, offsets), offsets)


def retention_curve(events: DataFrame, as_of: datetime, days: int = 28) -> DataFrame:
    """Build the retention triangle: one row per cohort and day offset reached by `as_of`."""
    offsets = range(1, days + 1)
    retained_counts = array(*[f"users_retained_d{offset}" for offset in offsets])
    return (
        cohort_counts(events, offsets)
        .select("*", posexplode(retained_counts).alias("position", "users_retained"))
        .select(
            "cohort_day",
            "variant",
            (col("position") + 1).alias("day_offset"),
            "users_in_cohort",
            "users_retained",
            safe_divide("users_retained", "users_in_cohort").alias("retention"),
        )
        .where(date_add("cohort_day", "day_offset") <= to_utc_date(as_of))
    )
