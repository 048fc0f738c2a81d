"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventloom.plans.plain_sql import expected_sql
from eventloom.schemas import EVENT_COLUMNS, EVENTS_SCHEMA, FEED_SCHEMA
from eventloom.sources.csv_files import HEADER
from eventloom.sources.inputs import SCHEMAS, table_path

_id_counter = count(1)


def at(day_and_time: str) -> datetime:
    """Parse a day and time, such as "03 12:00", as a UTC timestamp in June 2025."""
    return datetime.fromisoformat(f"2025-06-{day_and_time}").replace(tzinfo=UTC)


def make_uuid(number: int) -> str:
    """Return a well-formed UUID string that preserves the sort order of `number`."""
    return str(UUID(int=number))


def event(
    event_time: str | datetime,
    user: str,
    name: str,
    variant: str | None = "control",
    **extra,
):
    """Build an event record. Keyword arguments that are not event columns go into `properties`."""
    overrides = {key: extra.pop(key) for key in EVENT_COLUMNS if key in extra}
    return {
        "event_id": make_uuid(next(_id_counter) << 32),
        "event_ts": at(event_time) if isinstance(event_time, str) else event_time,
        "user_id": user,
        "session_id": f"s_{user}",
        "event_name": name,
        "properties": json.dumps(extra),
        "experiment_key": "new_checkout",
        "variant": variant,
    } | overrides


def make_arrow_table(rows: Iterable[Mapping | Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], ddl: str = EVENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using the events schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def make_deliveries(events: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    """Convert events to feed records with consecutive delivery IDs."""
    return [
        {"delivery_id": delivery_id, "received_at": at("29 12:00"), **record}
        for delivery_id, record in enumerate(events, first_id)
    ]


def make_feed_df(
    spark: SparkSession, events: Iterable[Mapping], first_id: int = 1
) -> DataFrame:
    return make_df(spark, make_deliveries(events, first_id), FEED_SCHEMA)


def csv_line(row: Mapping, quote_all: bool = True) -> str:
    """Format an event as a CSV record, quoting all non-null fields or only those that need it."""

    def format_field(value) -> str:
        text = value.isoformat() if isinstance(value, datetime) else value
        if text is not None and (quote_all or text == "" or set(text) & set('",')):
            return '"' + text.replace('"', '""') + '"'
        return text or ""

    return ",".join(format_field(row[column]) for column in EVENT_COLUMNS)


def write_csv(path: Path, records: Iterable[Mapping | str], ending: str = "\n") -> None:
    """Write events to a CSV file with a header. String records are written verbatim."""
    lines = [
        HEADER,
        *(row if isinstance(row, str) else csv_line(row) for row in records),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


def write_tables(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), table_path(str(data_dir), name)
        )
    return str(data_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def fail_before_commit(table: str) -> Callable[[str], None]:
    """Return a warehouse hook that fails every write to `table` just before it commits."""

    def hook(path: str) -> None:
        if path.endswith(table):
            raise InterruptedError(f"stopped at {table}")

    return hook


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps normalized to UTC."""
    return _normalize_value(df.toArrow().to_pylist())


def collect_single_row(df: DataFrame) -> dict:
    """Collect a single row as a dict, raising unless there is exactly one."""
    (row,) = collect_dicts(df)
    return row


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_reference_sql(
    name: str, data_dir: str, select_sql: str = "SELECT * FROM result"
) -> list[dict]:
    """Run `select_sql` in DuckDB, with the named reference query available as the `result` CTE."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.sql(f"WITH result AS ({expected_sql(name)}) {select_sql}")
        return _normalize_value(
            [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]
        )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows, columns and types match, ignoring row order. Floats use a 1e-9 tolerance."""

    def sort_rows(rows):
        rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [repr(v) for v in row.values() if type(v) is not float],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
