"""Shared query defaults and helpers for creating working copies of a data directory."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from eventloom.sources.csv_files import write_lines_as_csv_files
from eventloom.sources.inputs import read_table, table_path
from eventloom.sources.scratch import scratch_path
from eventloom.sources.warehouse import Warehouse

# Default reporting timestamp, which queries treat as the current time.
AS_OF = datetime(2025, 6, 29, 20, 30, tzinfo=UTC)
CHECKOUT_EXPERIMENT = "new_checkout"


def create_working_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the events, run log and alert log in `data_dir`."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.events.attach(table_path(data_dir, "raw_events"))
    warehouse.runs.attach(table_path(data_dir, "run_log"))
    warehouse.alerts.attach(table_path(data_dir, "alert_log"))
    return warehouse


def create_csv_inbox(spark: SparkSession, data_dir: str) -> str:
    """Write the `csv_lines` table as CSV files to a new inbox directory and return its path."""
    inbox = scratch_path(spark, "inbox")
    write_lines_as_csv_files(read_table(spark, data_dir, "csv_lines"), inbox)
    return inbox
