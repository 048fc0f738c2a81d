"""Crash recovery drill: inject crashes just before table commits, then restart the daily job."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from eventloom.jobs.daily import Gate, run_daily
from eventloom.jobs.runs import Run
from eventloom.sources.warehouse import Warehouse

# Crash once during the load step and once during the build step.
CRASH_POINTS = ("raw/events", "analytics/conversion_daily")


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses the job's error handling and failure logging."""


def _crash_on_commit(table: str, committing: str) -> None:
    if committing.endswith(f"/{table}"):
        raise SimulatedCrash(table)


def simulate_crash_recovery(
    spark: SparkSession,
    root: str,
    inbox: str,
    as_of: datetime,
    crash_points: Sequence[str] = CRASH_POINTS,
    gate: Gate = Gate.WARN,
) -> Run:
    """Crash the daily job at each crash point, then run it to completion.

    A crash point is a table name. The crash occurs after that table's files are written but before
    they are committed. Each attempt recovers using only the state in the warehouse directory.
    """
    for table in crash_points:
        with suppress(SimulatedCrash):
            run_daily(
                Warehouse(spark, root, partial(_crash_on_commit, table)),
                inbox,
                as_of,
                gate,
            )
            raise ValueError(f"the daily job does not write {table}")
    return run_daily(Warehouse(spark, root), inbox, as_of, gate)
