"""Ingest events into the event store from CSV files or an at-least-once feed."""

import logging
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from eventloom.functions.stats import total
from eventloom.jobs.reports import render_json_report
from eventloom.jobs.threads import run_concurrently
from eventloom.operators import ingest
from eventloom.sources.csv_files import (
    assign_line_numbers,
    scan_inbox,
    compute_split_offsets,
    with_positions,
)
from eventloom.sources.scratch import briefly_staged, cached, materialize
from eventloom.sources.tables import AppendTable
from eventloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Load metrics. `rows_loaded` counts all records in accepted files, including duplicates."""

    load_id: str
    files: int
    refused_files: int
    rows_loaded: int
    rows_inserted: int
    max_event_ts: datetime | None


def read_events_csv(spark: SparkSession, inbox: str) -> tuple[DataFrame, int]:
    """Parse the CSV files in `inbox` and return the typed events and the malformed record count."""
    scanned_df = materialize(
        ingest.parse_lines(with_positions(scan_inbox(spark, inbox))), "csv-lines"
    )
    parsed_df = assign_line_numbers(
        scanned_df, materialize(compute_split_offsets(scanned_df), "csv-splits")
    )
    malformed_count = ingest.get_invalid_records(parsed_df).count()
    if malformed_count:
        log.warning(
            "%d records in %s are unreadable and were left out", malformed_count, inbox
        )
    return ingest.get_valid_events(parsed_df), malformed_count


def load_lines(
    warehouse: Warehouse, lines: DataFrame, token: str, load_id: str = ""
) -> DataFrame:
    """Load freshly scanned CSV lines and return the resulting load audit rows.

    Any violation rejects the entire file. All accepted files are appended in a single commit.
    `token` is an idempotency key and must identify exactly these lines; retrying with it completes
    an interrupted load. Audit and violation rows are tagged with `load_id`, or `token` if unset.
    """

    def append_with_load_id(table: AppendTable, df: DataFrame) -> DataFrame:
        return table.append(df.withColumn("load_id", lit(load_id or token)), token)

    version = warehouse.events.version_before(token)
    existing_df = warehouse.events.read(through=version)
    with (
        briefly_staged(
            ingest.parse_lines(with_positions(lines)), "csv-lines"
        ) as scanned_df,
        briefly_staged(compute_split_offsets(scanned_df), "csv-splits") as offsets_df,
    ):
        parsed_df = assign_line_numbers(scanned_df, offsets_df)
        violations_df = append_with_load_id(
            warehouse.refused_lines, ingest.load_violations(parsed_df)
        )
        accepted_df = ingest.get_accepted_events(parsed_df, violations_df)
        new_events_df = warehouse.known_ids(warehouse.events).unknown(accepted_df)
        inserted_df = warehouse.events.append(new_events_df, token, version)
        return append_with_load_id(
            warehouse.load_audit,
            ingest.load_audit(parsed_df, violations_df, inserted_df, existing_df),
        )


def load_events_csv(
    warehouse: Warehouse, inbox: str, load_id: str | None = None
) -> LoadSummary:
    """Load the CSV files in `inbox`, audit each one and write `load.json`.

    Passing a previous `load_id` resumes that load if the directory still contains the same files.
    Files must not be modified in place between attempts.
    """
    load_id = load_id or str(uuid4())
    lines = scan_inbox(warehouse.spark, inbox)
    token = sha256(
        "\n".join([load_id, *sorted(lines.inputFiles())]).encode()
    ).hexdigest()
    audit_df = load_lines(warehouse, lines, token, load_id)
    metrics = audit_df.agg(
        count("*"),
        count_if(col("status") == ingest.REFUSED),
        total("rows_loaded"),
        total("rows_inserted"),
        F.max("max_event_ts"),
    ).first()
    summary = LoadSummary(load_id, *metrics)
    warehouse.reports(load_id).write_text("load.json", render_json_report(summary))
    return summary


def append_new_events(
    warehouse: Warehouse, feed: DataFrame, token: str | None = None
) -> DataFrame:
    """Deduplicate a feed, append its new events and return the inserted rows.

    Invalid deliveries go to a dead-letter table. Existing events are never overwritten, and
    replaying the same deliveries adds nothing to either table.
    """
    events_table = warehouse.events
    dead_letter_table = warehouse.invalid_deliveries
    with cached(ingest.validate_deliveries(feed)) as validated_df:

        def append_valid() -> DataFrame:
            version = events_table.version()
            new_events_df = warehouse.known_ids(events_table).unknown(
                ingest.deduplicate_deliveries(validated_df)
            )
            return events_table.append(new_events_df, token, version)

        def append_invalid() -> None:
            invalid_df = ingest.invalid_deliveries(validated_df)
            dead_letter_table.append(
                invalid_df.join(dead_letter_table.read(), "delivery_id", "left_anti"),
                token,
            )

        return run_concurrently(feed.sparkSession, append_valid, append_invalid)[0]
