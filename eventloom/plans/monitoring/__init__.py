"""Monitoring queries for data freshness, conversion and event volumes."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from uuid import UUID, uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventloom.frames import union_with_labels
from eventloom.functions.clock import DAY
from eventloom.jobs.monitor import run_monitors
from eventloom.jobs.published import CONVERSION
from eventloom.operators import incidents, losses, monitors, operations
from eventloom.operators.monitors import DEFAULT_THRESHOLDS
from eventloom.plans.models import conversion_daily
from eventloom.plans.snapshot import AS_OF, create_working_warehouse
from eventloom.sources.inputs import read_events, read_table
from eventloom.sources.scratch import scratch_path
from eventloom.sources.warehouse import Warehouse

SENSITIVE_THRESHOLDS = replace(
    DEFAULT_THRESHOLDS, min_starters=10, z_threshold=0.5, high_z=2.0
)

# Maps each monitoring run name to its (offset from as_of, thresholds).
# The "sensitive" run uses lower thresholds and simulates three days with no new data.
RUN_CONFIGS = {
    "default": (timedelta(0), DEFAULT_THRESHOLDS),
    "sensitive": (3 * DAY, SENSITIVE_THRESHOLDS),
}
ALERT_COLUMNS = (
    "subject",
    "alert_id",
    "run_id",
    "created_at",
    "alert_type",
    "severity",
    "measure",
    "message",
)


def _evaluate_runs(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> dict[str, monitors.MonitorResults]:
    events = read_events(spark, data_dir)
    conversion = conversion_daily(spark, data_dir)
    return {
        name: monitors.evaluate_monitors(events, conversion, as_of + offset, thresholds)
        for name, (offset, thresholds) in RUN_CONFIGS.items()
    }


def freshness(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Check the freshness of the latest event at `as_of` and one and three days later."""
    check_times = [as_of + days * DAY for days in (0, 1, 3)]
    return monitors.freshness(read_events(spark, data_dir), check_times)


def conversion_zscore(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each variant's latest conversion against its baseline, per `min_starters` threshold."""
    conversion = conversion_daily(spark, data_dir)
    scores = {
        thresholds.min_starters: monitors.conversion_zscore(
            conversion, as_of, thresholds
        )
        for _, thresholds in RUN_CONFIGS.values()
    }
    return union_with_labels("min_starters", scores)


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days the conversion monitor would have alerted, per `min_starters` threshold."""
    conversion = conversion_daily(spark, data_dir)
    backtests = {
        size: monitors.anomaly_backtest(
            conversion, replace(DEFAULT_THRESHOLDS, min_starters=size)
        )
        for size in (thresholds.min_starters for _, thresholds in RUN_CONFIGS.values())
    }
    return union_with_labels("min_starters", backtests)


def freshness_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the freshness alerts for each monitoring run without persisting them."""
    runs = _evaluate_runs(spark, data_dir, as_of)
    alerts = {name: results.freshness_alerts() for name, results in runs.items()}
    return union_with_labels("run_name", alerts).drop("details")


def anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the conversion anomaly alerts for each monitoring run without persisting them."""
    runs = _evaluate_runs(spark, data_dir, as_of)
    alerts = {name: results.anomaly_alerts() for name, results in runs.items()}
    return union_with_labels("run_name", alerts).drop("details")


def monitoring_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one nested record per monitoring run with its freshness, z-scores and alerts."""
    runs = _evaluate_runs(spark, data_dir, as_of)
    return union_with_labels(
        "run_name", {name: results.summary() for name, results in runs.items()}
    )


def monitoring_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Execute both monitoring runs, write their reports and return the persisted alerts."""
    warehouse = create_working_warehouse(spark, data_dir)
    CONVERSION.refresh(warehouse)
    run_ids = {name: str(uuid4()) for name in RUN_CONFIGS}
    for name, (offset, thresholds) in RUN_CONFIGS.items():
        run_monitors(warehouse, run_ids[name], as_of + offset, thresholds)
    history = monitors.with_alert_subject(warehouse.alerts.read()).select(
        *ALERT_COLUMNS
    )
    alerts = {
        name: history.where(col("run_id") == run_id) for name, run_id in run_ids.items()
    }
    return union_with_labels("run_name", alerts)


def standalone_monitor_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the run log after both monitoring runs, a rerun and a run on a missing event store."""
    warehouse = create_working_warehouse(spark, data_dir)
    CONVERSION.refresh(warehouse)
    for run_no, name in ((1, "default"), (2, "sensitive"), (2, "sensitive")):
        offset, thresholds = RUN_CONFIGS[name]
        run_monitors(
            warehouse, str(UUID(int=run_no, version=4)), as_of + offset, thresholds
        )
    # Safe to suppress: the failure is recorded in the run log, which is read below.
    with suppress(FileNotFoundError):
        missing_warehouse = Warehouse(spark, scratch_path(spark, "missing"))
        run_monitors(
            warehouse, str(UUID(int=3, version=4)), as_of, watched=missing_warehouse
        )
    runs = warehouse.runs.read().select(
        "run_id", "started_at", "status", "max_event_ts"
    )
    return operations.with_alert_counts(runs, warehouse.alerts.read())


def hourly_event_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count events by hour and event name over the last two days."""
    return incidents.hourly_event_mix(read_events(spark, data_dir), as_of)


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count purchases per hour over the last 48 hours, zero-filling missing hours."""
    hourly_counts = incidents.hourly_gap_fill(read_events(spark, data_dir), as_of)
    return hourly_counts.select("hour", col("events").alias("purchases"))


def first_missing_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the earliest complete hour with no purchases in the last 48 hours."""
    hourly_counts = incidents.hourly_gap_fill(read_events(spark, data_dir), as_of)
    return incidents.first_missing_hour(hourly_counts, as_of)


def incident_triage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report staleness and the first recent hour without events for each event name."""
    return incidents.incident_triage(read_events(spark, data_dir), as_of)


def incident_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report unreliable KPIs by day, with counts of lost or unusable events."""
    return losses.incident_impact(read_events(spark, data_dir), as_of)


def event_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of three or more consecutive hours for each event name."""
    return incidents.event_outages(read_events(spark, data_dir), as_of)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's event arrival delay by arrival date."""
    return operations.feed_lateness(read_table(spark, data_dir, "event_feed"))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize newly covered events, their processing lag and alerts for each past run."""
    runs, alerts = (
        read_table(spark, data_dir, name) for name in ("run_log", "alert_log")
    )
    return operations.run_coverage(read_events(spark, data_dir), runs, alerts)
