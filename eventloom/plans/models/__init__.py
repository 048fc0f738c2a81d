"""Queries for staging models, fact tables, marts and user journeys."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs import published
from eventloom.operators import identity, journeys, marts, models, sketches
from eventloom.plans.snapshot import AS_OF
from eventloom.sources.inputs import read_events
from eventloom.sources.warehouse import Warehouse


def _load_or_compute_model(
    spark: SparkSession, data_dir: str, model: published.Model
) -> DataFrame:
    """Read the model's published table if it is up to date; otherwise compute it from events."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.events.version():
        return model.of_events(read_events(spark, data_dir))
    if model.is_stale(warehouse):
        return model.of_events(published.read_repaired_events(warehouse))
    return model.read(warehouse)


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with the payload parsed into 13 typed columns."""
    return models.stg_events(read_events(spark, data_dir))


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with first-event timestamps, country, experiment and variant."""
    return models.stg_users(read_events(spark, data_dir))


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that have an order ID."""
    return _load_or_compute_model(spark, data_dir, published.ORDERS)


def fct_user_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first order, order count and revenue."""
    return _load_or_compute_model(spark, data_dir, published.USER_PURCHASES)


def activation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app-open users, signups and activation rate by day and variant."""
    return _load_or_compute_model(spark, data_dir, published.ACTIVATION)


def conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-hour checkout-to-purchase conversion by day and variant."""
    return _load_or_compute_model(spark, data_dir, published.CONVERSION)


def retention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-1 and day-7 retention by first-open cohort and variant."""
    return _load_or_compute_model(spark, data_dir, published.RETENTION)


def retention_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute daily retention for the 28 days following each cohort date."""
    return marts.retention_curve(read_events(spark, data_dir), as_of)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 28-day active users per variant."""
    return sketches.approx_active_users(read_events(spark, data_dir))


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time span, entry channel, last step, funnel counts and revenue."""
    return journeys.session_facts(read_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the ordered funnel from first app open to purchase."""
    return journeys.ordered_funnel(read_events(spark, data_dir))


def checkout_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each checkout to the same user's next purchase within 24 hours."""
    return journeys.checkout_next_purchase(read_events(spark, data_dir))


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user IDs linked by shared sessions."""
    return identity.linked_user_ids(read_events(spark, data_dir))
