"""Data quality checks for the models, and quarantine rules for events that would fail them."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from eventloom.functions.labels import in_arm, has_event_name
from eventloom.functions.payload import with_properties
from eventloom.operators.joins import lookup_join
from eventloom.operators.quality import (
    AcceptedValues,
    Check,
    Expression,
    NotNull,
    Relationship,
    Unique,
)
from eventloom.schemas import EVENT_COLUMNS
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import VARIANTS, EVENT_NAMES, PURCHASE_COMPLETED

# How far a device's clock may run ahead.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)


def model_checks(as_of: datetime) -> list[Check]:
    """Return the 21 data quality checks that a build must pass."""
    rate_col = "checkout_to_purchase_rate_24h"
    return [
        NotNull("stg_events", "event_id"),
        NotNull("stg_events", "event_ts"),
        NotNull("stg_events", "user_id"),
        NotNull("stg_events", "session_id"),
        NotNull("stg_events", "event_name"),
        Unique("stg_events", "event_id"),
        AcceptedValues("stg_events", "event_name", EVENT_NAMES),
        AcceptedValues("stg_events", "variant", VARIANTS),
        Expression(
            "stg_events", "event_ts", col("event_ts") <= as_of + CLOCK_SKEW_TOLERANCE
        ),
        NotNull("stg_users", "user_id"),
        NotNull("stg_users", "first_event_ts"),
        Unique("stg_users", "user_id"),
        AcceptedValues("stg_users", "variant", VARIANTS),
        NotNull("fct_orders", "order_id"),
        NotNull("fct_orders", "user_id"),
        NotNull("fct_orders", "revenue"),
        Unique("fct_orders", "order_id"),
        Relationship("fct_orders", "user_id", "stg_users"),
        Expression("fct_orders", "revenue", col("revenue") >= 0),
        Expression("fct_orders", "items", col("items") > 0),
        Expression("conversion_daily", rate_col, col(rate_col).between(0, 1)),
    ]


def _envelope_reason(as_of: datetime) -> Column:
    return (
        when(~has_event_name(*EVENT_NAMES), "unknown_name")
        .when((col("variant") != "") & ~in_arm(), "unknown_variant")
        .when(col("event_ts") > as_of + CLOCK_SKEW_TOLERANCE, "future")
    )


def _validate_purchases(candidates: DataFrame) -> DataFrame:
    """Apply purchase validation to rows that have no quarantine reason yet.

    The earliest valid order for each `order_id` passes; later ones are flagged as duplicates.
    """
    has_order_id = col("order_id").isNotNull()
    order_reason = when(
        has_order_id & (col("revenue").isNull() | (col("revenue") < 0)), "bad_revenue"
    ).when(has_order_id & (col("items") <= 0), "bad_items")
    checked_events = materialize(
        with_properties(candidates, "order_id", "revenue", "items", for_filtering=True)
        .withColumn("reason", coalesce("reason", order_reason))
        .select(*EVENT_COLUMNS, "reason", "order_id"),
        "judged-events",
    )
    is_valid_order = has_order_id & col("reason").isNull()
    valid_orders = checked_events.where(is_valid_order)
    sort_key = struct("event_ts", "event_id")
    duplicate_ids = materialize(
        valid_orders.groupBy("order_id")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .where(col("copies") > 1),
        "repeated-orders",
    )
    return (
        lookup_join(valid_orders, duplicate_ids, "order_id")
        .withColumn("reason", when(sort_key != col("first"), "repeated_order"))
        .select(*checked_events.columns)
        .unionByName(checked_events.where(~is_valid_order))
        .drop("order_id")
    )


def with_quarantine_reason(events: DataFrame, as_of: datetime) -> DataFrame:
    """Add the first matching quarantine `reason` to each event, or null if the event is valid.

    Models built from the valid events pass all `model_checks`. Only orders are shuffled.
    Purchases and other flagged events are materialized in one pass, so filtering for quarantined
    events does not rescan the rest.
    """
    checked_events = events.where(col("event_name").isNotNull()).select(
        *EVENT_COLUMNS, _envelope_reason(as_of).alias("reason")
    )
    is_candidate = has_event_name(PURCHASE_COMPLETED) | col("reason").isNotNull()
    valid_events = checked_events.where(~is_candidate).withColumn(
        "reason", lit(None).cast("string")
    )
    return valid_events.unionByName(
        _validate_purchases(checked_events.where(is_candidate))
    )
