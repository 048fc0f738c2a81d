"""Queries that run data quality checks and report failures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventloom.frames import union_with_labels
from eventloom.jobs.build import check_events, build_model_plans
from eventloom.operators import journeys, quality, sketches, tracking
from eventloom.operators.model_checks import model_checks
from eventloom.plans.models import fct_orders, stg_users
from eventloom.plans.snapshot import AS_OF
from eventloom.schemas import REQUIRED_COLUMNS
from eventloom.sources.inputs import read_events, read_table
from eventloom.vocabulary import PURCHASE_COMPLETED

# The (label, timestamp) columns that identify a failing row in each model.
ROW_ID_COLUMNS = {
    "stg_events": ("event_id", "event_ts"),
    "fct_orders": ("order_id", "order_ts"),
    "conversion_daily": ("variant", "event_day"),
}


def quality_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the 21 model checks and return the failure count for each."""
    return check_events(read_events(spark, data_dir), as_of)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a null in a required column."""
    failures = quality.check_not_null(
        read_table(spark, data_dir, "event_feed"), *REQUIRED_COLUMNS
    )
    return failures.select("delivery_id", "received_at", "column_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order IDs in `fct_orders` and duplicate event IDs in the feed."""
    orders = fct_orders(spark, data_dir)
    feed = read_table(spark, data_dir, "event_feed")
    duplicates = {
        "fct_orders.order_id": quality.check_unique(orders, "order_id"),
        "event_feed.event_id": quality.check_unique(feed, "event_id"),
    }
    return union_with_labels("target", duplicates)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event names and variants that are not among the accepted values."""
    models = build_model_plans(read_events(spark, data_dir))
    invalid_values = {
        check.target: quality.check_accepted_values(
            models[check.model], check.column, check.values
        )
        for check in model_checks(AS_OF)
        if isinstance(check, quality.AcceptedValues)
    }
    return union_with_labels("target", invalid_values)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed purchases with no matching user in `stg_users`."""
    purchases = (
        read_table(spark, data_dir, "event_feed")
        .where(col("event_name") == PURCHASE_COMPLETED)
        .select("delivery_id", "event_id", "event_ts", "user_id")
    )
    return quality.check_relationships(
        purchases, "user_id", stg_users(spark, data_dir), "user_id"
    )


def _failing_rows(rows: DataFrame, check: quality.Expression) -> DataFrame:
    label_col, ts_col = ROW_ID_COLUMNS[check.model]
    value = lit(None) if check.column == ts_col else col(check.column)
    return quality.check_expression(rows, check.condition).select(
        col(label_col).alias("row_label"),
        col(ts_col).alias("row_ts"),
        value.cast("double").alias("value"),
    )


def check_expression(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return model rows that fail any of the four configured expression checks."""
    models = build_model_plans(read_events(spark, data_dir))
    failures = {
        check.target: _failing_rows(models[check.model], check)
        for check in model_checks(as_of)
        if isinstance(check, quality.Expression)
    }
    return union_with_labels("target", failures)


def tracking_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracking plan violations for each event."""
    plan = read_table(spark, data_dir, "tracking_plan")
    return tracking.tracking_violations(read_events(spark, data_dir), plan).drop(
        "event_ts"
    )


def property_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile observed payload keys: coverage, JSON types, and when first and last seen."""
    plan = read_table(spark, data_dir, "tracking_plan")
    return tracking.property_drift(read_events(spark, data_dir), plan)


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events that a device re-fired with a new ID within one second."""
    return journeys.find_double_fired_events(read_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among the event log's users, products and campaigns."""
    return sketches.approx_heavy_keys(read_events(spark, data_dir))
