"""Export events as CSV files in the loader's format, and read exports back."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventloom.functions.formats import ISO_OUTPUT
from eventloom.schemas import EVENT_COLUMNS, EVENTS_SCHEMA
from eventloom.sources.files import Folder, resolve_hadoop_path

# Spark numbers part files with five digits; more files would no longer sort by name.
MAX_EXPORT_FILES = 100_000
# Fields may contain line breaks, so files are not splittable and must stay small.
MAX_FILE_ROWS = 2_000_000
COMPLETION_MARKER = "_FINISHED"

# Quotes are escaped by doubling. An unquoted empty field is null; a quoted one is an empty string.
EXPORT_CSV_OPTIONS = {
    **ISO_OUTPUT,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps each exports directory to the name and write ID of this process's latest export there.
_own_exports: dict[str, tuple[str, str]] = {}


def _range_partition_by_time(events: DataFrame, max_file_rows: int) -> DataFrame:
    """Range-partition and sort by time, targeting half-full files because bounds are estimated."""
    # Including event_id lets many events with the same timestamp be split across files.
    sort_columns = ("event_ts", "event_id")
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        MAX_EXPORT_FILES, max(parallelism, 2 * events.count() // max_file_rows)
    )
    return events.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _list_export_names(folder: Folder) -> list[str]:
    """List all export names, including incomplete exports, oldest first."""
    return [name for name in folder.names() if re.fullmatch(r"export-\d{6}", name)]


def write_events_csv(
    events: DataFrame, exports_dir: str, max_file_rows: int = MAX_FILE_ROWS
) -> str:
    """Export events as CSV files whose names sort in time order, and return the new directory.

    Once the export is complete, `get_current_export_path` returns it and this process's previous
    export is deleted. Exports from other processes are never deleted; see `list_superseded_exports`.
    """
    spark = events.sparkSession
    folder = Folder(spark, exports_dir)
    export_numbers = [
        int(name.removeprefix("export-")) for name in _list_export_names(folder)
    ]
    name = f"export-{max(export_numbers, default=0) + 1:06d}"
    write_id = uuid4().hex
    writer = _range_partition_by_time(
        events.select(*EVENT_COLUMNS), max_file_rows
    ).write
    writer = writer.options(**EXPORT_CSV_OPTIONS, maxRecordsPerFile=max_file_rows)
    writer.csv(folder.path_of(name), nullValue="", emptyValue='""')
    folder.write_text(f"{name}/{COMPLETION_MARKER}", write_id)
    _remove_previous_export(spark, folder)
    _own_exports[folder.path] = name, write_id
    return folder.path_of(name)


def _remove_previous_export(spark: SparkSession, folder: Folder) -> None:
    """Delete this process's previous export if its completion marker still has the same write ID."""
    if folder.path in _own_exports:
        name, write_id = _own_exports.pop(folder.path)
        if (
            folder.has(marker := f"{name}/{COMPLETION_MARKER}")
            and folder.read_text(marker) == write_id
        ):
            file_system, export_path = resolve_hadoop_path(spark, folder.path_of(name))
            file_system.delete(export_path, True)


def get_current_export_path(spark: SparkSession, exports_dir: str) -> str:
    """Return the path of the latest complete export."""
    folder = Folder(spark, exports_dir)
    for name in reversed(_list_export_names(folder)):
        if folder.has(f"{name}/{COMPLETION_MARKER}"):
            return folder.path_of(name)
    raise FileNotFoundError(f"there is no complete export in {folder.path}")


def list_superseded_exports(spark: SparkSession, exports_dir: str) -> list[str]:
    """List the paths of all exports, complete or not, started before the current one."""
    folder = Folder(spark, exports_dir)
    current_path = get_current_export_path(spark, exports_dir)
    return [
        path
        for path in map(folder.path_of, _list_export_names(folder))
        if path < current_path
    ]


def read_export(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read the events of the latest complete export, exactly as they were written."""
    # The reader only distinguishes null from an empty string if nullValue never occurs in the data.
    return spark.read.options(**EXPORT_CSV_OPTIONS).csv(
        get_current_export_path(spark, exports_dir),
        schema=EVENTS_SCHEMA,
        multiLine=True,
        nullValue=f"null-{uuid4().hex}",
        mode="FAILFAST",
    )
