"""Read input tables from a data directory with one `<table>.parquet` file or directory per table.

A warehouse can also be used as a data directory. Its event store, run log and alert log then
provide the corresponding tables.
"""

from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from eventloom import schemas
from eventloom.sources.warehouse import Warehouse

SCHEMAS = {
    "raw_events": schemas.EVENTS_SCHEMA,
    "event_feed": schemas.FEED_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "tracking_plan": schemas.TRACKING_PLAN_SCHEMA,
    "name_fixes": schemas.NAME_FIXES_SCHEMA,
    "campaign_map": schemas.CAMPAIGN_MAP_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
    "alert_log": schemas.ALERT_LOG_SCHEMA,
}
WAREHOUSE_TABLES = {
    "raw_events": attrgetter("events"),
    "run_log": attrgetter("runs"),
    "alert_log": attrgetter("alerts"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    warehouse = Warehouse(spark, data_dir)
    if name in WAREHOUSE_TABLES and warehouse.events.version():
        return WAREHOUSE_TABLES[name](warehouse).read()
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events from the data directory."""
    return read_table(spark, data_dir, "raw_events")
