"""Base classes and helpers for live tables, whose rows late events may update or retract.

Spark's stateful operators cannot retract a row, and without a watermark their executor state grows
without bound. These streams instead pre-aggregate each micro-batch into an append-only ledger
partitioned by day, and then apply the new ledger rows to the table, reading only the affected
partitions. Both steps are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from eventloom.frames import union_by_name
from eventloom.operators.incremental import compute_changeset
from eventloom.schemas import DELETED_COLUMN
from eventloom.sources.tables import DailyTable, StateTable
from eventloom.sources.warehouse import LIVE, STATE, Warehouse
from eventloom.streaming.runner import start_batches


@dataclass(frozen=True)
class LedgerIncrement:
    """The rows appended to a ledger after version `applied`, up to and including `version`."""

    ledger: DailyTable
    applied: int
    version: int

    def rows(self) -> DataFrame:
        """Read the newly appended rows."""
        return self.ledger.read(self.applied, self.version)

    def days(self) -> set[date]:
        """Return the day partitions that contain new rows."""
        return self.ledger.days(self.applied, self.version)

    def history(self, days: Iterable[date]) -> DataFrame:
        """Read the previously applied ledger rows for the given days."""
        return self.ledger.read_days(days, through=self.applied)


def expand_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Return the given dates plus the dates at each day offset from them."""
    ordinals = {day.toordinal() + offset for day in days for offset in (0, *offsets)}
    return {date.fromordinal(n) for n in ordinals if 0 < n <= date.max.toordinal()}


@dataclass(frozen=True)
class ChangeLog:
    """A large live table stored as a change log partitioned by day. Writes skip unaffected days."""

    log: DailyTable
    keys: Sequence[str]

    def source_version(self) -> int:
        """Return the last ledger version applied to the table."""
        return self.log.source_version()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for the given days, or for all days by default."""
        changes = self.log.read() if days is None else self.log.read_days(days)
        values = struct(*changes.drop("day", *self.keys).columns)
        latest = changes.groupBy("day", *self.keys).agg(
            max_by(values, "version").alias("row")
        )
        rows = latest.select("day", *self.keys, "row.*")
        return rows.where(~col(DELETED_COLUMN)).drop("version", DELETED_COLUMN)

    def swap(self, existing_df: DataFrame, updated_df: DataFrame, version: int) -> None:
        """Replace the rows in `existing_df` with `updated_df`, appending only the changes."""
        changes = compute_changeset(existing_df, updated_df, ["day", *self.keys])
        self.log.append(
            changes.withColumn("version", lit(version)), source_version=version
        )


class LiveTable(ABC):
    """A table maintained from a stream. Subclasses define how to aggregate and apply a batch."""

    name: str
    schema: str
    keys: tuple[str, ...]

    @abstractmethod
    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate a micro-batch into ledger rows with a `day` column."""

    def unseen(
        self, warehouse: Warehouse, ledger: DailyTable, rows: DataFrame
    ) -> DataFrame:
        """Select the pre-aggregated rows to append to the ledger. Defaults to all rows."""
        return rows

    @abstractmethod
    def update(self, warehouse: Warehouse, increment: LedgerIncrement) -> None:
        """Apply new ledger rows to the table, recording their version in the same commit."""

    def table(self, warehouse: Warehouse) -> StateTable | ChangeLog:
        """Return the backing table. This default suits tables with few rows per day."""
        return warehouse.state_table(LIVE, self.name, self.schema, self.keys)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current rows."""
        return self.table(warehouse).read()

    def apply(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_token: str
    ) -> None:
        """Process one micro-batch. A retry with the same token only completes unfinished steps."""
        rows = self.condense(batch_df)
        ledger = warehouse.daily_table(STATE, self.name, rows.schema)
        ledger.append(self.unseen(warehouse, ledger, rows), batch_token)
        increment = LedgerIncrement(
            ledger, self.table(warehouse).source_version(), ledger.version()
        )
        if increment.days():
            self.update(warehouse, increment)

    def start(
        self, warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that maintains the table."""
        checkpoint = warehouse.stream_checkpoint(self.name)
        return start_batches(
            stream_df, checkpoint, partial(self.apply, warehouse), every
        )


class PartitionedLiveTable(LiveTable):
    """A live table that is partitioned by day because it grows with event volume."""

    def table(self, warehouse: Warehouse) -> ChangeLog:
        """Return the backing change log."""
        schema = f"{self.schema}, version bigint, {DELETED_COLUMN} boolean, day date"
        return ChangeLog(warehouse.daily_table(LIVE, self.name, schema), self.keys)


def merge_aggregates(
    existing_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    **aggs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each measure over both inputs, returning only the keys present in `new_df`."""
    return (
        union_by_name(existing_df, new_df.withColumn("touched", lit(True)))
        .groupBy(*keys)
        .agg(
            F.max("touched").alias("touched"),
            *[agg(c).alias(c) for c, agg in aggs.items()],
        )
        .where("touched")
    )
