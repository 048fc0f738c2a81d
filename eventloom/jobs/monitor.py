"""Run the monitors against a warehouse and persist their alerts."""

from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat_ws, lit, md5, regexp_replace

from eventloom.jobs.published import CONVERSION, read_repaired_events
from eventloom.jobs.reports import render_monitoring_report
from eventloom.jobs.runs import Run, is_logged, logged
from eventloom.operators.monitors import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    evaluate_monitors,
)
from eventloom.sources.scratch import cached
from eventloom.sources.warehouse import Warehouse


def _name_based_uuid(*columns: str) -> Column:
    digest = md5(concat_ws(":", *columns))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def append_alerts(
    warehouse: Warehouse, alerts: DataFrame, run_id: str, as_of: datetime
) -> None:
    """Append alerts with run metadata to the alert log, unless it already has alerts for this run.

    The run must exist in the run log so that every alert is traceable.
    """
    if not is_logged(warehouse, run_id):
        raise ValueError(f"alerts need a logged run, and {run_id} is none")
    if warehouse.alerts.read().where(col("run_id") == run_id).isEmpty():
        run_alerts_df = alerts.withColumns(
            {"run_id": lit(run_id), "created_at": lit(as_of)}
        )
        keyed_alerts_df = run_alerts_df.withColumn(
            "alert_id", _name_based_uuid("run_id", "subject")
        )
        warehouse.alerts.append(keyed_alerts_df, token=run_id)


def run_monitor_step(
    warehouse: Warehouse,
    run: Run,
    thresholds: Thresholds,
    watched: Warehouse | None = None,
) -> Row:
    """Check the events and conversion mart within a logged run, then write alerts and a report."""
    watched = watched or warehouse
    results = evaluate_monitors(
        read_repaired_events(watched), CONVERSION.read(watched), run.as_of, thresholds
    )
    with cached(results.freshness), cached(results.zscores):
        summary = results.summary().first()
        append_alerts(warehouse, results.alerts(), run.run_id, run.as_of)
    run.alerts = len(summary.alerts)
    warehouse.reports(run.run_id).write_text(
        "monitoring.md", render_monitoring_report(summary, run.as_of)
    )
    return summary


def run_monitors(
    warehouse: Warehouse,
    run_id: str,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    watched: Warehouse | None = None,
) -> Row:
    """Execute the monitors as a standalone run starting at `as_of` and return their summary.

    Failures are logged and re-raised. Reusing a logged `run_id` leaves its run log row unchanged
    and does not duplicate alerts. Pass `watched` to monitor a different warehouse; results are
    still written to `warehouse`.
    """
    run = Run(run_id, as_of, started_at=as_of)
    with nullcontext() if is_logged(warehouse, run_id) else logged(warehouse, run):
        summary = run_monitor_step(warehouse, run, thresholds, watched)
        max_event_ts = summary.max_event_ts
        run.max_event_ts = max_event_ts.astimezone(UTC) if max_event_ts else None
    return summary
