"""Parquet tables with atomic commits.

Spark's built-in append and overwrite modes expose partial writes to readers and leave them behind
after a crash. Here, each write goes to a new directory and becomes visible only once a numbered
commit file references it. Files are never modified or deleted. Concurrent writers are unsupported.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from eventloom.frames import conform_to_schema, create_empty_df, union_by_name
from eventloom.schemas import DELETED_COLUMN
from eventloom.sources.files import Folder

MAX_PENDING_MERGES = 16

# (current table rows, previously processed source rows, new source rows) -> rows to merge.
MergeFunction = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """Metadata for one completed write."""

    # Data directory: relative to the table, or a full path if `attached`.
    folder: str = ""
    attached: bool = False
    # Whether the directory holds a full snapshot instead of incremental changes.
    replaces: bool = False
    # Idempotency token: retrying a write with the same token is a no-op.
    token: str | None = None
    # For a derived table: the number of source commits applied.
    source_version: int = 0
    # Partition directories created by the write.
    partitions: Sequence[str] = ()


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


class Table:
    """Base class that manages the commit log for append and state tables.

    `before_commit` is called with the table's path after data is written and before it is
    committed. If it raises, the table is left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        before_commit: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._log = Folder(spark, f"{path}/_commits")
        self.path = self._log.path.removesuffix("/_commits")
        self._before_commit = before_commit
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Loading n commits reads O(log n) commit files."""
        cached_commits, new_commits = self._known, []
        version = self._last_version(len(cached_commits))
        while (unread_version := version - len(new_commits)) > len(cached_commits):
            payload = json.loads(self._log.read_text(_commit_filename(unread_version)))
            entries = [*payload.pop("earlier", []), payload]
            new_commits[:0] = [
                Commit(**entry)
                for entry in entries[len(cached_commits) - unread_version :]
            ]
        self._known = cached_commits = cached_commits + new_commits
        return cached_commits

    def _last_version(self, version: int) -> int:
        """Find the latest version by exponential search, starting from an existing version."""
        stride = 1
        while stride:
            if self._log.has(_commit_filename(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def version(self) -> int:
        """Return the number of commits, or 0 if the table was never written."""
        return len(self.commits())

    def source_version(self) -> int:
        """Return the last applied source version, or 0 if the table was never written."""
        commits = self.commits()
        return commits[-1].source_version if commits else 0

    def current_commits(self) -> list[Commit]:
        """Return the latest snapshot commit, if any, and all subsequent commits."""
        commits = self.commits()
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.replaces
        ]
        return commits[max(snapshot_indices, default=0) :]

    def unused_folders(self) -> list[str]:
        """List directories of superseded versions and uncommitted writes, including running ones."""
        referenced = {commit.folder for commit in self.current_commits()}
        folder = Folder(self.spark, self.path)
        return [
            folder.path_of(name) for name in folder.names() if name not in referenced
        ]

    def attach(self, path: str) -> None:
        """Initialize a new table from existing Parquet data without copying or modifying it."""
        if self.version():
            raise ValueError(
                f"only a new table can take over existing data: {self.path}"
            )
        self._record(
            0, Commit(Folder(self.spark, path).path, attached=True, replaces=True)
        )

    def _record(self, version: int, commit: Commit) -> None:
        """Write the commit file for `version + 1`.

        File n holds the last k commits, where k is the largest power of two that divides n.
        """
        prior_entries = [
            asdict(prior) for prior in self.commits()[version & (version + 1) : version]
        ]
        payload = asdict(commit) | {"earlier": prior_entries}
        self._log.publish_text(_commit_filename(version + 1), json.dumps(payload))

    def _write(
        self,
        rows: DataFrame,
        commit: Commit,
        version: int,
        partition_by: Sequence[str] = (),
    ) -> Commit:
        """Write rows and commit them on top of `version`. Fail if a newer version already exists."""
        commit = replace(commit, folder=f"batch={version + 1:06d}-{uuid4().hex[:8]}")
        folder = Folder(self.spark, f"{self.path}/{commit.folder}")
        rows.write.partitionBy(*partition_by).parquet(folder.path)
        if partition_by:
            commit = replace(commit, partitions=folder.names())
        if self._before_commit:
            self._before_commit(self.path)
        self._record(version, commit)
        return commit


class AppendTable(Table):
    """An append-only table. Subclasses may customize partitioning and file layout."""

    partition_by: Sequence[str] = ()

    def _with_partition_columns(self, rows: DataFrame) -> DataFrame:
        return rows

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.schema)
        attached_paths = [commit.folder for commit in commits if commit.attached]
        managed_paths = [
            f"{self.path}/{commit.folder}" for commit in commits if not commit.attached
        ]
        dfs = [
            self._with_partition_columns(
                self.spark.read.schema(self.schema).parquet(path)
            )
            for path in attached_paths
        ]
        if managed_paths:
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            dfs.append(reader.parquet(*managed_paths))
        return union_by_name(*dfs).select(self.schema.names)

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the rows appended in the version range `(after, through]`; by default, all rows."""
        return self._scan(self.commits()[after:through])

    def version_before(self, token: str) -> int:
        """Return the version preceding this token's append, or the current version if it is unused."""
        return len(
            list(takewhile(lambda commit: commit.token != token, self.commits()))
        )

    def append(
        self,
        rows: DataFrame,
        token: str | None = None,
        version: int | None = None,
        source_version: int = 0,
    ) -> DataFrame:
        """Append rows and return them as stored.

        If `token` was already committed, skip the write and return that commit's rows.
        If `version` is given, the append only succeeds if the table is still at that version.
        """
        matching_commits = [
            commit for commit in self.commits() if token and commit.token == token
        ]
        if matching_commits:
            return self._scan(matching_commits)
        rows = self._laid_out(
            conform_to_schema(self._with_partition_columns(rows), self.schema)
        )
        version = self.version() if version is None else version
        commit = Commit(token=token, source_version=source_version)
        return self._scan([self._write(rows, commit, version, self.partition_by)])


class DailyTable(AppendTable):
    """An append-only table partitioned by `day`."""

    partition_by = ("day",)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", "day")

    def days(self, after: int, through: int) -> set[date]:
        """Return the days written in the version range `(after, through]`, using only metadata."""
        partitions = {
            name
            for commit in self.commits()[after:through]
            for name in commit.partitions
        }
        return {date.fromisoformat(name.removeprefix("day=")) for name in partitions}

    def read_days(self, days: Iterable[date], through: int | None = None) -> DataFrame:
        """Read the given days up to version `through`, without listing any other partitions."""
        selected_partitions = {f"day={day}" for day in days}
        partition_commits = [
            Commit(f"{commit.folder}/{name}")
            for commit in self.commits()[:through]
            for name in commit.partitions
            if name in selected_partitions
        ]
        return self._scan(partition_commits)


class StateTable(Table):
    """A merge-on-read table with overwrites and row-level changes. Without `keys`, merges append.

    A merge writes only the changed rows, which readers apply on top of the latest snapshot. After
    `MAX_PENDING_MERGES` merges, the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        before_commit: Callable[[str], None] | None = None,
    ):
        super().__init__(spark, path, schema, before_commit)
        self.keys = list(keys)
        self._change_schema = StructType(
            [*self.schema, StructField(DELETED_COLUMN, BooleanType())]
        )

    def _scan(self, commit: Commit, schema: StructType) -> DataFrame:
        path = commit.folder if commit.attached else f"{self.path}/{commit.folder}"
        return self.spark.read.schema(schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the current rows. The result is unaffected by later writes."""
        commits = self.current_commits()
        merge_commits = [commit for commit in commits if not commit.replaces]
        snapshots = [
            self._scan(commit, self.schema) for commit in commits if commit.replaces
        ]
        base = snapshots[0] if snapshots else create_empty_df(self.spark, self.schema)
        if not merge_commits:
            return base
        changes = union_by_name(
            *[
                self._scan(commit, self._change_schema).withColumn("_age", lit(age))
                for age, commit in enumerate(reversed(merge_commits))
            ]
        )
        if not self.keys:
            return union_by_name(base, changes).select(self.schema.names)
        latest_change = min_by(struct(*self._change_schema.names), "_age").alias("row")
        upserts = (
            changes.groupBy(self.keys)
            .agg(latest_change)
            .select("row.*")
            .where(~col(DELETED_COLUMN))
        )
        unchanged_rows = base.join(changes, self.keys, "left_anti")
        return union_by_name(unchanged_rows, upserts).select(self.schema.names)

    def replace(self, rows: DataFrame, source_version: int = 0) -> DataFrame:
        """Replace all rows and return them as stored."""
        commit = Commit(replaces=True, source_version=source_version)
        written_commit = self._write(
            conform_to_schema(rows, self.schema), commit, self.version()
        )
        return self._scan(written_commit, self.schema)

    def merge(self, changes: DataFrame, source_version: int = 0) -> None:
        """Upsert rows by their non-null key. A row with `DELETED_COLUMN` set deletes its key."""
        rows = conform_to_schema(changes, self._change_schema).fillna(
            {DELETED_COLUMN: False}
        )
        self._write(rows, Commit(source_version=source_version), self.version())
        if len(self.current_commits()) > MAX_PENDING_MERGES:
            self.replace(self.read(), source_version)

    def catch_up(self, source: AppendTable, compute_changes: MergeFunction) -> None:
        """Incrementally update the table from rows appended to `source` since the last applied version.

        The source version is committed with the rows, so each append is applied exactly once.
        """
        applied_version = self.source_version()
        latest_version = source.version()
        if applied_version < latest_version:
            history = source.read(through=applied_version)
            new_rows = source.read(applied_version, latest_version)
            self.merge(compute_changes(self.read(), history, new_rows), latest_version)
