"""Staging and fact models: typed events, users, orders and buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from eventloom.functions.labels import (
    blank_to_null,
    in_experiment,
    has_event_name,
    event_time_if_named,
)
from eventloom.functions.payload import filter_by_property, with_properties
from eventloom.vocabulary import APP_OPEN, PURCHASE_COMPLETED, SIGNUP_COMPLETED

# Payload properties that `stg_events` exposes as columns.
STAGED_PROPERTIES = (
    "platform",
    "referrer",
    "signup_method",
    "country",
    "product_id",
    "category",
    "price",
    "quantity",
    "cart_value",
    "items",
    "order_id",
    "revenue",
    "currency",
)

# User records are merged by taking the min of each timestamp and the max of each attribute.
USER_TIMESTAMP_COLUMNS = ("first_event_ts", "first_app_open_ts", "signup_completed_ts")
USER_ATTRIBUTES = ("country", "experiment_key", "variant")


def stg_events(events: DataFrame) -> DataFrame:
    """Parse each event's payload into 13 typed columns and convert blank variants to null."""
    return with_properties(events, *STAGED_PROPERTIES).select(
        "event_id",
        "event_ts",
        "user_id",
        "session_id",
        "event_name",
        "experiment_key",
        blank_to_null(col("variant")).alias("variant"),
        *STAGED_PROPERTIES,
    )


def stg_users(events: DataFrame) -> DataFrame:
    """Return each user's first event, app open and signup times, country, experiment and variant.

    The three attributes each take the maximum value, not the latest. A user who appears in both
    arms is therefore listed under treatment.
    """
    user_records = with_properties(events, "country").select(
        "user_id",
        col("event_ts").alias("first_event_ts"),
        event_time_if_named(APP_OPEN).alias("first_app_open_ts"),
        event_time_if_named(SIGNUP_COMPLETED).alias("signup_completed_ts"),
        "country",
        "experiment_key",
        blank_to_null(col("variant")).alias("variant"),
    )
    return merge_user_records(user_records)


def merge_user_records(user_records: DataFrame) -> DataFrame:
    """Merge partial records into one row per user. Row order and duplicates have no effect."""
    # Spark uses sort-based aggregation for string max, and a hash sorts faster than ids with a
    # common prefix.
    users = user_records.groupBy(xxhash64("user_id").alias("_hash"), "user_id").agg(
        *[F.min(column).alias(column) for column in USER_TIMESTAMP_COLUMNS],
        *[F.max(column).alias(column) for column in USER_ATTRIBUTES],
    )
    return users.drop("_hash")


def is_order() -> Column:
    """Return a predicate matching orders. The `order_id` property must already be extracted."""
    return has_event_name(PURCHASE_COMPLETED) & col("order_id").isNotNull()


def order_events(events: DataFrame, *properties: str) -> DataFrame:
    """Return purchase events that have an order id, extracting it and the given properties."""
    return filter_by_property(
        events.where(has_event_name(PURCHASE_COMPLETED)), "order_id", *properties
    )


def fct_orders(events: DataFrame) -> DataFrame:
    """Return one row per order event. Duplicates are kept so the quality checks can detect them."""
    return order_events(events, "revenue", "items", "currency").select(
        "order_id",
        "user_id",
        col("event_ts").alias("order_ts"),
        "revenue",
        "items",
        "currency",
        "experiment_key",
        blank_to_null(col("variant")).alias("variant"),
    )


def priced_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have non-null revenue and belong to an experiment arm."""
    return orders.where(in_experiment() & col("revenue").isNotNull())


def fct_user_purchases(orders: DataFrame) -> DataFrame:
    """Compute each buyer's first order time, order count and revenue, without currency conversion."""
    return orders.groupBy("user_id").agg(
        F.min("order_ts").alias("first_purchase_ts"),
        count("*").alias("orders_count"),
        F.sum("revenue").alias("total_revenue"),
    )
