"""Daily job that runs the load, build, validation, monitoring and decision steps and logs the run."""

from datetime import UTC, datetime
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import functions as F

from eventloom.jobs.build import BuildResult, ChecksFailed, build_models, failed_checks
from eventloom.jobs.decide import write_decision
from eventloom.jobs.load import load_events_csv
from eventloom.jobs.monitor import run_monitor_step
from eventloom.jobs.published import CONVERSION, ORDERS
from eventloom.jobs.reports import render_json_report
from eventloom.jobs.runs import Run, logged
from eventloom.jobs.threads import run_concurrently
from eventloom.operators.monitors import DEFAULT_THRESHOLDS, Thresholds
from eventloom.sources.warehouse import Warehouse


class Gate(StrEnum):
    """How a run handles a failed data quality check."""

    STOP = "stop"
    WARN = "warn"


def _load_inbox(warehouse: Warehouse, run: Run, inbox: str) -> None:
    load_result = load_events_csv(warehouse, inbox, run.run_id)
    run.refused_files = load_result.refused_files
    run.rows_loaded, run.rows_inserted = (
        load_result.rows_loaded,
        load_result.rows_inserted,
    )
    stored_events = warehouse.events.read()
    run.stored_events = stored_events.count()
    # The load audit already has the latest event timestamp, unless there were no files to audit.
    max_event_ts = (
        load_result.max_event_ts or stored_events.agg(F.max("event_ts")).first()[0]
    )
    run.max_event_ts = max_event_ts.astimezone(UTC) if max_event_ts else None


def _apply_quality_gate(run: Run, build_result: BuildResult, gate_mode: Gate) -> None:
    failed = failed_checks(build_result.checks)
    run.failed_checks = len(failed)
    if failed and gate_mode == Gate.STOP:
        raise ChecksFailed(failed)
    run.notes = f"warning, {ChecksFailed(failed)}" if failed else "all checks passed"


def _monitor_and_decide(
    warehouse: Warehouse, run: Run, build_result: BuildResult, thresholds: Thresholds
) -> None:
    conversion = build_result.models[CONVERSION.name]
    orders = build_result.models[ORDERS.name]
    _, decision_row = run_concurrently(
        warehouse.spark,
        lambda: run_monitor_step(warehouse, run, thresholds),
        lambda: write_decision(
            warehouse, conversion, orders, run.run_id, run.as_of
        ).first(),
    )
    run.uplift, run.decision = decision_row.uplift, decision_row.decision


def run_daily(
    warehouse: Warehouse,
    inbox: str,
    as_of: datetime,
    gate_mode: Gate = Gate.STOP,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    incremental: bool = False,
    run_id: str | None = None,
) -> Run:
    """Run the daily job end to end. Rejected input files do not stop the run.

    Failures are recorded in the run log and re-raised. If the process dies, the run stays RUNNING
    in the log and the next run resumes from the committed state. Only a successful run writes
    `run.json`.
    """
    with logged(warehouse, Run(run_id or str(uuid4()), as_of)) as run:
        _load_inbox(warehouse, run, inbox)
        build_result = build_models(warehouse, as_of, incremental)
        _apply_quality_gate(run, build_result, Gate(gate_mode))
        _monitor_and_decide(warehouse, run, build_result, thresholds)
    warehouse.reports(run.run_id).write_text("run.json", render_json_report(run))
    return run
