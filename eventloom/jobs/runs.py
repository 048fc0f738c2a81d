"""Track the status and metrics of daily job and monitor runs in the run log."""

import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql.functions import col, lit

from eventloom.frames import create_single_row_df
from eventloom.jobs.reports import render_json_report
from eventloom.sources.warehouse import Warehouse
from eventloom.vocabulary import FAILED, RUNNING, SUCCESS


@dataclass
class Run:
    """Run status and metrics. Each metric is None until the step that produces it completes."""

    run_id: str
    as_of: datetime
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    ended_at: datetime | None = None
    status: str = RUNNING
    refused_files: int | None = None
    rows_loaded: int | None = None
    rows_inserted: int | None = None
    stored_events: int | None = None
    max_event_ts: datetime | None = None
    failed_checks: int | None = None
    alerts: int | None = None
    uplift: float | None = None
    decision: str | None = None
    notes: str | None = None


def _record(warehouse: Warehouse, run: Run) -> None:
    """Upsert the run into the run log. `build_state` holds all of its fields as JSON."""
    values = {**vars(run), "build_state": render_json_report(run)}
    columns = {name: lit(values[name]) for name in warehouse.runs.schema.names}
    warehouse.runs.merge(create_single_row_df(warehouse.spark).withColumns(columns))


def is_logged(warehouse: Warehouse, run_id: str) -> bool:
    """Return whether `run_id` exists in the run log."""
    return not warehouse.runs.read().where(col("run_id") == run_id).isEmpty()


@contextmanager
def logged(warehouse: Warehouse, run: Run) -> Iterator[Run]:
    """Log the run as RUNNING on entry and record its final status on exit.

    Exceptions are logged and re-raised. If the process crashes, the status remains RUNNING.
    """
    wall_clock_start = datetime.now(UTC)

    def finish_run(status: str) -> None:
        run.status, run.ended_at = status, run.started_at + (
            datetime.now(UTC) - wall_clock_start
        )
        _record(warehouse, run)

    _record(warehouse, run)
    try:
        yield run
    except Exception:
        run.notes = traceback.format_exc()
        finish_run(FAILED)
        raise
    finish_run(SUCCESS)
