"""Data freshness and conversion anomaly monitors, and their alerts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    from_json,
    lit,
    sort_array,
    struct,
    unix_date,
    upper,
    when,
)

from eventloom.frames import union_by_name
from eventloom.functions.clock import DAY, HOUR, elapsed_time, utc_day
from eventloom.functions.formats import to_json_text
from eventloom.functions.labels import in_arm
from eventloom.functions.stats import rounded_abs, population_stddev, safe_divide
from eventloom.operators.periods import get_max_event_ts
from eventloom.vocabulary import FAIL, PASS

HIGH = "high"
MEDIUM = "medium"

# Alert message templates. Consumers and routing rules match on this exact wording.
NO_EVENTS_MESSAGE = "Freshness FAIL: no events found in raw.events (threshold %sh)"
STALE_MESSAGE = "Freshness FAIL: latest event is %.1fh old (threshold %sh)"
ANOMALY_MESSAGE = "Anomaly %s: %s conversion z=%.2f on %s"

FRESHNESS_FIELDS = ("max_event_ts", "lag_hours", "threshold_hours", "status")
ZSCORE_FIELDS = (
    "variant",
    "day",
    "users_started_checkout",
    "rate",
    "mean_rate",
    "std_rate",
    "z_score",
)


@dataclass(frozen=True)
class Thresholds:
    """Alerting thresholds for the monitors."""

    freshness_hours: float = 24.0
    window_days: int = 45
    min_starters: int = 200
    z_threshold: float = 3.0
    high_z: float = 4.0


DEFAULT_THRESHOLDS = Thresholds()


def freshness(
    events: DataFrame,
    check_times: Sequence[datetime],
    threshold_hours: float = DEFAULT_THRESHOLDS.freshness_hours,
) -> DataFrame:
    """Check the latest event's age against the threshold at each time. An empty table fails."""
    lag_hours = elapsed_time("max_event_ts", "as_of", HOUR)
    return (
        get_max_event_ts(events, min(check_times) - threshold_hours * HOUR)
        .withColumn("as_of", explode(lit(list(check_times))))
        .select(
            "as_of",
            "max_event_ts",
            lag_hours.alias("lag_hours"),
            lit(float(threshold_hours)).alias("threshold_hours"),
            when(lag_hours <= threshold_hours, PASS).otherwise(FAIL).alias("status"),
        )
    )


def _daily_arm_rates(conversion: DataFrame) -> DataFrame:
    return conversion.where(in_arm()).select(
        utc_day("event_day").alias("day"),
        "variant",
        col("users_started_checkout").alias("starters"),
        col("checkout_to_purchase_rate_24h").alias("rate"),
    )


def conversion_zscore(
    conversion: DataFrame, as_of: datetime, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each arm's z-score for the latest day against earlier days in the lookback window.

    The latest day is shared by both arms and may be incomplete. Days with too few checkout users
    are excluded from the baseline. An empty or zero-variance baseline gives a null z-score.
    """
    recent_conversion = conversion.where(
        col("event_day") >= as_of - thresholds.window_days * DAY
    )
    is_latest = col("day") == col("latest_day")
    baseline = when(
        ~is_latest & (col("starters") >= thresholds.min_starters), col("rate")
    )
    # The unpartitioned window only processes two rows per calendar day.
    rates = _daily_arm_rates(recent_conversion).withColumn(
        "latest_day", F.max("day").over(Window.partitionBy())
    )
    return (
        rates.groupBy("variant", "latest_day")
        .agg(
            F.max(when(is_latest, col("starters"))).alias("users_started_checkout"),
            F.max(when(is_latest, col("rate"))).alias("rate"),
            count(baseline).alias("baseline_days"),
            avg(baseline).alias("mean_rate"),
            population_stddev(baseline).alias("std_rate"),
        )
        .where(col("users_started_checkout").isNotNull())
        .withColumnRenamed("latest_day", "day")
        .withColumn("z_score", safe_divide(col("rate") - col("mean_rate"), "std_rate"))
    )


def _severity(sample_size_col: str, thresholds: Thresholds) -> Column:
    abs_zscore = rounded_abs(col("z_score"))
    should_alert = (col(sample_size_col) >= thresholds.min_starters) & (
        abs_zscore >= thresholds.z_threshold
    )
    return when(
        should_alert, when(abs_zscore >= thresholds.high_z, HIGH).otherwise(MEDIUM)
    )


def anomaly_backtest(
    conversion: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Backtest the conversion monitor on every day in the mart."""
    baseline_window = (
        Window.partitionBy("variant")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - thresholds.window_days, -1)
    )
    baseline = when(col("starters") >= thresholds.min_starters, col("rate"))
    deviation = col("rate") - avg(baseline).over(baseline_window)
    return (
        _daily_arm_rates(conversion)
        .withColumns(
            {
                "baseline_days": count(baseline).over(baseline_window),
                "z_score": safe_divide(
                    deviation, population_stddev(baseline, baseline_window)
                ),
            }
        )
        .withColumn("severity", _severity("starters", thresholds))
    )


def freshness_alerts(freshness_results: DataFrame) -> DataFrame:
    """Build a high-severity alert for each failed `freshness` check."""
    message = when(
        col("lag_hours").isNull(), format_string(NO_EVENTS_MESSAGE, "threshold_hours")
    ).otherwise(format_string(STALE_MESSAGE, "lag_hours", "threshold_hours"))
    return freshness_results.where(col("status") == FAIL).select(
        lit("store").alias("subject"),
        lit("freshness").alias("alert_type"),
        lit(HIGH).alias("severity"),
        col("lag_hours").alias("measure"),
        message.alias("message"),
        to_json_text(*FRESHNESS_FIELDS).alias("details"),
    )


def anomaly_alerts(
    zscores: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build an alert for each arm in `conversion_zscore` that meets the alerting thresholds."""
    message = format_string(
        ANOMALY_MESSAGE,
        upper("severity"),
        "variant",
        "z_score",
        col("day").cast("string"),
    )
    z_threshold = lit(float(thresholds.z_threshold)).alias("z_threshold")
    return (
        zscores.withColumn("severity", _severity("users_started_checkout", thresholds))
        .where(col("severity").isNotNull())
        .select(
            col("variant").alias("subject"),
            lit("conversion_anomaly").alias("alert_type"),
            "severity",
            col("z_score").alias("measure"),
            message.alias("message"),
            to_json_text(*ZSCORE_FIELDS, z_threshold).alias("details"),
        )
    )


def with_alert_subject(stored_alerts: DataFrame) -> DataFrame:
    """Parse `subject` and `measure` from the JSON details of stored alerts."""
    details = from_json("details", "variant string, z_score double, lag_hours double")
    return stored_alerts.withColumns(
        {
            "subject": coalesce(details["variant"], lit("store")),
            "measure": coalesce(details["z_score"], details["lag_hours"]),
        }
    )


def monitoring_summary(
    freshness_results: DataFrame, zscores: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Combine a run's freshness result, two z-score rows and up to three alerts into one record."""
    sort_key = struct(col("alert_type") != "freshness", "subject")
    alert = struct("alert_type", "severity", "message")
    combined = union_by_name(
        freshness_results.select(*FRESHNESS_FIELDS),
        zscores.select(struct(*ZSCORE_FIELDS).alias("score")),
        alerts.select(
            struct(sort_key.alias("position"), alert.alias("alert")).alias("entry")
        ),
    )
    return combined.agg(
        *[F.max(field).alias(field) for field in FRESHNESS_FIELDS],
        sort_array(collect_list("score")).alias("anomaly"),
        sort_array(collect_list("entry"))["alert"].alias("alerts"),
    )


@dataclass(frozen=True)
class MonitorResults:
    """Results of the freshness and conversion monitors at a point in time."""

    freshness: DataFrame
    zscores: DataFrame
    thresholds: Thresholds

    def freshness_alerts(self) -> DataFrame:
        """Return the stale-data alert, if any."""
        return freshness_alerts(self.freshness)

    def anomaly_alerts(self) -> DataFrame:
        """Return the per-arm conversion anomaly alerts, if any."""
        return anomaly_alerts(self.zscores, self.thresholds)

    def alerts(self) -> DataFrame:
        """Return the union of the freshness and anomaly alerts."""
        return union_by_name(self.freshness_alerts(), self.anomaly_alerts())

    def summary(self) -> DataFrame:
        """Return the monitor results and alerts as one nested record."""
        return monitoring_summary(self.freshness, self.zscores, self.alerts())


def evaluate_monitors(
    events: DataFrame,
    conversion: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> MonitorResults:
    """Apply both monitors to the events and their conversion mart."""
    freshness_results = freshness(events, [as_of], thresholds.freshness_hours)
    return MonitorResults(
        freshness_results, conversion_zscore(conversion, as_of, thresholds), thresholds
    )
