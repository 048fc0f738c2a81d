"""Queries that train on historical events and score the latest period with known outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventloom.functions.clock import DAY, to_utc_date
from eventloom.learning import clustering, forecast, propensity
from eventloom.plans.snapshot import AS_OF, CHECKOUT_EXPERIMENT
from eventloom.sources.inputs import read_events


def checkout_conversion_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict purchase probability for the latest week of checkouts with known outcomes."""
    last_day = to_utc_date(as_of) - 2 * DAY
    events = read_events(spark, data_dir)
    return propensity.checkout_conversion_model(events, last_day - 6 * DAY, last_day)


def return_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict user return probability for the latest week of cohorts with known outcomes."""
    last_day = to_utc_date(as_of) - 8 * DAY
    return propensity.return_model(
        read_events(spark, data_dir), last_day - 6 * DAY, last_day
    )


def treatment_effect_model(
    spark: SparkSession, data_dir: str, experiment_key: str = CHECKOUT_EXPERIMENT
) -> DataFrame:
    """Predict each user's purchase probability under an experiment's control and treatment."""
    return propensity.treatment_effect_model(
        read_events(spark, data_dir), experiment_key
    )


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by funnel activity."""
    return clustering.behaviour_segments(read_events(spark, data_dir))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the last week's hourly volumes with a forecast trained on the preceding weeks."""
    return forecast.hourly_volume_forecast(
        read_events(spark, data_dir), to_utc_date(as_of) - 7 * DAY
    )
