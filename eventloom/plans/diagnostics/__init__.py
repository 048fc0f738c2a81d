"""Diagnostic queries for KPIs, promotions and channel attribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import (
    attribution,
    explanation,
    kpis,
    promotions,
    segments,
    sketches,
)
from eventloom.plans.models import conversion_daily
from eventloom.plans.snapshot import AS_OF
from eventloom.sources.inputs import read_events, read_table


def daily_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute recent exposure, checkouts, conversion and revenue by day and variant."""
    return kpis.daily_kpis(read_events(spark, data_dir), as_of)


def yesterday_pulse(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a single-row summary of the previous day's activity."""
    return kpis.yesterday_pulse(read_events(spark, data_dir), as_of)


def variant_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the variants with checkouts on each day of the last week."""
    return kpis.variant_coverage(conversion_daily(spark, data_dir), as_of)


def daily_event_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count events per day over the last 48 hours."""
    return kpis.daily_event_counts(read_events(spark, data_dir), as_of)


def daily_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count exposed users for each recent day, summed across variants."""
    return kpis.daily_exposure(read_events(spark, data_dir), as_of)


def raw_vs_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare daily event counts with daily exposed user counts."""
    return kpis.raw_vs_exposure(read_events(spark, data_dir), as_of)


def funnel_stage_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute exposure-to-checkout and checkout-to-purchase rates over the last week."""
    return kpis.funnel_stage_rates(
        kpis.daily_kpis(read_events(spark, data_dir), as_of, days=7)
    )


def kpi_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day changes in funnel rates and revenue, per variant and overall."""
    return kpis.kpi_day_over_day(kpis.kpi_history(read_events(spark, data_dir)))


def kpi_change_drilldown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the funnel stage and segment with the largest change on each day of the last week."""
    return kpis.kpi_change_drilldown(read_events(spark, data_dir), as_of)


def kpi_change_explanation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify recent revenue and conversion changes as real, noise or data issues, with causes."""
    events = read_events(spark, data_dir)
    return explanation.kpi_change_explanation(
        events, as_of, kpis=list(explanation.KPIS)
    )


def segment_top_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two segments with the largest conversion change on each day."""
    return segments.segment_top_deltas(read_events(spark, data_dir))


def traffic_mix_shift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Decompose the week-over-week conversion change into traffic mix and segment rate effects."""
    return segments.traffic_mix_shift(read_events(spark, data_dir), as_of)


def promo_performance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    promo_id: str = "PROMO_X",
) -> DataFrame:
    """Summarize a promotion's viewers, starters, purchasers and revenue over the last 30 days."""
    return promotions.promo_performance(read_events(spark, data_dir), promo_id, as_of)


def promo_vs_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each promotion's revenue and conversion with the no-promotion baseline."""
    return promotions.promo_vs_baseline(read_events(spark, data_dir), as_of)


def promo_campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to a promotion by its own tag or the buyer's last-touch campaign."""
    campaign_map = read_table(spark, data_dir, "campaign_map")
    return promotions.promo_campaign_attribution(
        read_events(spark, data_dir), campaign_map
    )


def approx_promo_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of promotions."""
    return sketches.approx_promo_overlap(read_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by number of add-to-cart users."""
    return promotions.top_products(read_events(spark, data_dir))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic channel's removal-effect attribution share of first purchases."""
    return attribution.channel_removal_effect(read_events(spark, data_dir))
