"""The warehouse directory that holds the event store, models, job history and reports."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventloom import schemas
from eventloom.functions.clock import utc_day
from eventloom.sources.files import Folder
from eventloom.sources.known_ids import EventIdIndex
from eventloom.sources.tables import AppendTable, DailyTable, StateTable, Table

# Warehouse layers: raw events, staging views, facts and marts, operational metadata,
# streaming output tables and streaming state.
RAW = "raw"
STAGING = "staging"
ANALYTICS = "analytics"
OPS = "ops"
LIVE = "live"
STATE = "state"
STORED_LAYERS = (RAW, ANALYTICS, OPS, LIVE, STATE)

# Event columns plus the source (CSV file or feed delivery) and the UTC event date.
STORED_EVENTS_SCHEMA = f"{schemas.EVENTS_SCHEMA}, file string, file_id bigint, delivery_id bigint, event_date date"
INVALID_DELIVERIES_SCHEMA = f"{schemas.FEED_SCHEMA}, reason string"
REJECTED_LINES_SCHEMA = "load_id string, file string, file_id bigint, line_no bigint, rule string, event_id string"
LOAD_AUDIT_SCHEMA = (
    "load_id string, file string, file_id bigint, status string, records bigint, "
    "bad_records bigint, rows_loaded bigint, rows_inserted bigint, max_event_ts timestamp"
)


class EventStore(AppendTable):
    """An append-only event table, partitioned by date and sorted by event name within each file."""

    partition_by = ("event_date",)

    def _with_partition_columns(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("event_date", utc_day("event_ts"))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        # Rebalance so each day's file count scales with its volume. Most queries filter on a few
        # event names, so sorting by name lets them skip Parquet pages.
        rebalanced = rows.hint("rebalance", "event_date")
        return rebalanced.sortWithinPartitions("event_date", "event_name")


class Warehouse:
    """Tables addressed by layer and name, each created on its first write.

    All state is stored under the root directory, so a new instance can resume after a crash.
    `before_commit` is passed to every table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        before_commit: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self._before_commit = before_commit

    def append_table(
        self, layer: str, name: str, schema: StructType | str
    ) -> AppendTable:
        """Return an append-only table in this warehouse."""
        return AppendTable(
            self.spark, f"{self.root}/{layer}/{name}", schema, self._before_commit
        )

    def daily_table(
        self, layer: str, name: str, schema: StructType | str
    ) -> DailyTable:
        """Return an append-only table partitioned by day."""
        return DailyTable(
            self.spark, f"{self.root}/{layer}/{name}", schema, self._before_commit
        )

    def known_ids(self, table: AppendTable) -> EventIdIndex:
        """Return the event ID index for a table in this warehouse."""
        layer, name = table.path.split("/")[-2:]
        return EventIdIndex(table, f"{self.root}/ids/{layer}_{name}")

    def state_table(
        self, layer: str, name: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> StateTable:
        """Return a table that supports overwrites and merges."""
        path = f"{self.root}/{layer}/{name}"
        return StateTable(self.spark, path, schema, keys, self._before_commit)

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories, which are safe to delete while no job is running."""
        layers = [Folder(self.spark, f"{self.root}/{layer}") for layer in STORED_LAYERS]
        paths = [layer.path_of(name) for layer in layers for name in layer.names()]
        tables = [Table(self.spark, path, StructType()) for path in paths]
        return [folder for table in tables for folder in table.unused_folders()]

    def reports(self, run_id: str) -> Folder:
        """Return the report directory for a run."""
        return Folder(self.spark, f"{self.root}/reports/{run_id}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query that writes to this warehouse."""
        return f"{self.root}/checkpoints/{name}"

    @cached_property
    def events(self) -> EventStore:
        """The deduplicated event store."""
        path = f"{self.root}/{RAW}/events"
        return EventStore(self.spark, path, STORED_EVENTS_SCHEMA, self._before_commit)

    @cached_property
    def invalid_deliveries(self) -> AppendTable:
        """Rejected feed deliveries, with the rejection reason."""
        return self.append_table(RAW, "invalid_deliveries", INVALID_DELIVERIES_SCHEMA)

    @cached_property
    def name_fixes(self) -> StateTable:
        """Event name corrections applied by every build."""
        return self.state_table(OPS, "name_fixes", schemas.NAME_FIXES_SCHEMA)

    @cached_property
    def quarantine(self) -> StateTable:
        """Events excluded from builds, with the reason. Once created, it is refreshed by each build."""
        return self.state_table(
            RAW, "quarantined_events", f"{schemas.EVENTS_SCHEMA}, reason string"
        )

    @cached_property
    def refused_lines(self) -> AppendTable:
        """Validation errors from rejected CSV files: one row per line and violated rule."""
        return self.append_table(OPS, "refused_lines", REJECTED_LINES_SCHEMA)

    @cached_property
    def load_audit(self) -> AppendTable:
        """The load audit log: one row per load and CSV file."""
        return self.append_table(OPS, "load_audit", LOAD_AUDIT_SCHEMA)

    @cached_property
    def alerts(self) -> AppendTable:
        """The alert history."""
        return self.append_table(OPS, "alert_log", schemas.ALERT_LOG_SCHEMA)

    @cached_property
    def runs(self) -> StateTable:
        """The run history of the daily job and standalone monitoring."""
        return self.state_table(OPS, "run_log", schemas.RUN_LOG_SCHEMA, keys=["run_id"])
