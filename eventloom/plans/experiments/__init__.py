"""Queries for A/B experiment analysis."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.decide import write_decision
from eventloom.operators import (
    bootstrap,
    experiments,
    exposure,
    placebo,
    sketches,
    trimming,
)
from eventloom.plans.models import conversion_daily, fct_orders
from eventloom.plans.snapshot import AS_OF, CHECKOUT_EXPERIMENT
from eventloom.sources.inputs import read_events
from eventloom.sources.scratch import scratch_path
from eventloom.sources.warehouse import Warehouse


def ship_decision(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Decide whether to ship the treatment based on conversion uplift and the AOV guardrail."""
    conversion = conversion_daily(spark, data_dir)
    orders = fct_orders(spark, data_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "decision"))
    return write_decision(warehouse, conversion, orders, str(uuid4()), as_of)


def variant_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time checkout starters, converters and conversion rate per variant."""
    return experiments.variant_conversion(conversion_daily(spark, data_dir))


def uplift_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time conversion uplift with its 95% confidence interval."""
    return experiments.uplift_ci(variant_conversion(spark, data_dir))


def windowed_uplift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute conversion uplift over the last 30 days with its 95% confidence interval."""
    return experiments.windowed_uplift(conversion_daily(spark, data_dir), as_of)


def aov_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value (AOV) and order count per variant."""
    return experiments.aov_by_variant(fct_orders(spark, data_dir))


def aov_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the treatment lowers average order value by more than 2%."""
    return experiments.aov_guardrail(aov_by_variant(spark, data_dir))


def conversion_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily conversion per variant for the last 30 days."""
    return experiments.conversion_trend(conversion_daily(spark, data_dir), as_of)


def conversion_pivot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Pivot the last 30 days of conversion to one column per variant for charting."""
    return experiments.conversion_pivot(conversion_trend(spark, data_dir, as_of))


def experiment_deep_dive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each variant's recent conversion and uplift alongside its order value."""
    conversion = conversion_daily(spark, data_dir)
    orders = fct_orders(spark, data_dir)
    return experiments.experiment_deep_dive(conversion, orders, as_of)


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ship decision for each experiment using only that experiment's events."""
    return experiments.experiment_scorecard(read_events(spark, data_dir))


def cumulative_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative uplift and its confidence interval by day."""
    return experiments.cumulative_uplift(conversion_daily(spark, data_dir))


def segment_uplift(
    spark: SparkSession, data_dir: str, experiment_key: str = CHECKOUT_EXPERIMENT
) -> DataFrame:
    """Break down an experiment's uplift by channel, device and country."""
    return experiments.segment_uplift(read_events(spark, data_dir), experiment_key)


def assign_variant(
    spark: SparkSession, data_dir: str, experiment_key: str = CHECKOUT_EXPERIMENT
) -> DataFrame:
    """Assign each user a deterministic variant by hashing the experiment key and user ID."""
    users = read_events(spark, data_dir).select("user_id").distinct()
    return exposure.assign_variant(users, experiment_key)


def experiment_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first exposure time and variant per user and experiment, flagging crossovers."""
    return exposure.experiment_exposures(read_events(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) against an even split."""
    return exposure.sample_ratio_check(experiment_exposures(spark, data_dir))


def aa_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ship rule's false positive rate over 200 random A/A splits of control users."""
    return placebo.aa_false_alarms(read_events(spark, data_dir))


def user_level_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase uplift per experiment, counting each user once."""
    return exposure.user_level_uplift(read_events(spark, data_dir))


def adjusted_revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's revenue-per-user uplift, adjusted for prior spend."""
    return exposure.adjusted_revenue_uplift(read_events(spark, data_dir))


def bootstrap_aov_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the change in AOV by resampling buyers."""
    return bootstrap.bootstrap_aov_guardrail(fct_orders(spark, data_dir))


def trimmed_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AOV per variant after iteratively removing outliers until none remain."""
    return trimming.trimmed_aov(fct_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per experiment variant."""
    return sketches.approx_order_value_quantiles(fct_orders(spark, data_dir))
