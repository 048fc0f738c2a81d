"""Post-incident repairs, applied on read by later builds. The event store is never modified."""

from datetime import datetime

from pyspark.sql import DataFrame

from eventloom.jobs.build import (
    ChecksFailed,
    check_events,
    failed_checks,
    rebuild_quarantine,
)
from eventloom.jobs.published import read_repaired_events
from eventloom.schemas import EVENTS_SCHEMA
from eventloom.sources.warehouse import RAW, Warehouse


def correct_event_names(warehouse: Warehouse, name_fixes: DataFrame) -> None:
    """Overwrite the warehouse's event name fixes with `name_fixes`."""
    warehouse.name_fixes.replace(name_fixes)


def quarantine_failing_events(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Quarantine and return events that fail the model checks, excluding them from later builds.

    Rerun the checks on the remaining events and raise `ChecksFailed` if any still fail.
    """
    quarantined_df = rebuild_quarantine(warehouse, as_of)
    if failures := failed_checks(check_events(read_repaired_events(warehouse), as_of)):
        raise ChecksFailed(failures)
    return quarantined_df


def write_repaired_events(warehouse: Warehouse) -> DataFrame:
    """Write a snapshot of the repaired events to `raw.repaired_events` for external consumers."""
    return warehouse.state_table(RAW, "repaired_events", EVENTS_SCHEMA).replace(
        read_repaired_events(warehouse)
    )
