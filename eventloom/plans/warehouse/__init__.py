"""Queries that run a batch job against a working warehouse and return its output."""

from contextlib import suppress
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, from_json, lit

from eventloom.frames import union_with_labels
from eventloom.functions.clock import utc_midnight
from eventloom.functions.labels import variant_label
from eventloom.functions.stats import money_total, total
from eventloom.jobs import build, load, repair
from eventloom.jobs.answers import run_analysis
from eventloom.jobs.daily import Gate, run_daily
from eventloom.jobs.drill import simulate_crash_recovery
from eventloom.jobs.published import (
    ACTIVATION,
    CONVERSION,
    ORDERS,
    RETENTION,
    USERS,
    Model,
)
from eventloom.operators import incremental, ingest, operations
from eventloom.operators.joins import lookup_join
from eventloom.plans.snapshot import AS_OF, create_csv_inbox, create_working_warehouse
from eventloom.schemas import EVENT_COLUMNS
from eventloom.sources.exports import read_export, write_events_csv
from eventloom.sources.inputs import read_events, read_table
from eventloom.sources.scratch import scratch_path, materialize
from eventloom.sources.warehouse import Warehouse

RUN_METRICS_SCHEMA = (
    "rows_inserted bigint, stored_events bigint, failed_checks bigint, alerts bigint, "
    "uplift double, decision string"
)


def daily_run(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run the daily job with the quality gate set to STOP, then WARN, and summarize both runs."""
    warehouse = create_working_warehouse(spark, data_dir)
    inbox = create_csv_inbox(spark, data_dir)
    run_ids = [str(uuid4()), str(uuid4())]
    # Safe to suppress: the failure is recorded in the run log, which is read below.
    with suppress(build.ChecksFailed):
        run_daily(warehouse, inbox, as_of, Gate.STOP, run_id=run_ids[0])
    run_daily(warehouse, inbox, as_of, Gate.WARN, run_id=run_ids[1])
    return (
        warehouse.runs.read()
        .where(col("run_id").isin(run_ids))
        .withColumn("figures", from_json("build_state", RUN_METRICS_SCHEMA))
        .select(
            array_position(lit(run_ids), col("run_id")).cast("int").alias("run_no"),
            "run_id",
            "status",
            "rows_loaded",
            "figures.rows_inserted",
            "figures.stored_events",
            "max_event_ts",
            "figures.failed_checks",
            "figures.alerts",
            "figures.uplift",
            "figures.decision",
        )
    )


def daily_run_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Crash and restart the daily job twice, then return the conversion mart with event counts."""
    warehouse = create_working_warehouse(spark, data_dir)
    simulate_crash_recovery(
        spark, warehouse.root, create_csv_inbox(spark, data_dir), as_of
    )
    event_counts = (
        warehouse.events.read()
        .groupBy(
            utc_midnight("event_ts").alias("event_day"),
            variant_label().alias("variant"),
        )
        .agg(count("*").alias("events"))
    )
    return CONVERSION.read(warehouse).join(event_counts, ["event_day", "variant"])


def build_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish and validate the seven models, returning one summary row per model."""
    return build.build_models(
        create_working_warehouse(spark, data_dir), as_of
    ).summary()


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parseable records in the pending CSV files as typed events."""
    events, _ = load.read_events_csv(spark, create_csv_inbox(spark, data_dir))
    return events.select("file_id", *EVENT_COLUMNS)


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations that would cause a pending CSV file to be rejected."""
    parsed = ingest.parse_lines(read_table(spark, data_dir, "csv_lines"))
    validated = materialize(
        parsed.select("file_id", "line_no", "event_id", "rules"), "csv-lines"
    )
    return ingest.load_violations(validated, file=["file_id"])


def load_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending CSV files and return the event store, with source file IDs for new events."""
    warehouse = create_working_warehouse(spark, data_dir)
    load.load_events_csv(warehouse, create_csv_inbox(spark, data_dir))
    return warehouse.events.read().select(*EVENT_COLUMNS, "file_id")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's load status, rows read and inserted, and post-load max event time."""
    warehouse = create_working_warehouse(spark, data_dir)
    load.load_events_csv(warehouse, create_csv_inbox(spark, data_dir))
    return warehouse.load_audit.read().drop("load_id", "file")


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as time-ordered CSV files and read them back."""
    export_dir = scratch_path(spark, "exports")
    write_events_csv(read_events(spark, data_dir), export_dir)
    return read_export(spark, export_dir)


def append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the event store and return the outcome of each delivery."""
    feed = read_table(spark, data_dir, "event_feed")
    inserted = load.append_new_events(create_working_warehouse(spark, data_dir), feed)
    return ingest.classify_deliveries(ingest.validate_deliveries(feed), inserted)


def _before_and_after_feed(
    spark: SparkSession, data_dir: str, model: Model
) -> tuple[DataFrame, DataFrame]:
    warehouse = create_working_warehouse(spark, data_dir)
    before = model.refresh(warehouse)
    load.append_new_events(warehouse, read_table(spark, data_dir, "event_feed"))
    return before, model.refresh(warehouse)


def backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, refresh the conversion mart and return the restated metrics."""
    before, after = _before_and_after_feed(spark, data_dir, CONVERSION)
    return incremental.conversion_restatements(before, after)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the feed into the user table and flag inserted and updated rows."""
    before, after = _before_and_after_feed(spark, data_dir, USERS)
    return incremental.with_merge_outcome(before, after, USERS.keys)


def refresh_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, refresh the activation mart and flag inserted and updated rows."""
    before, after = _before_and_after_feed(spark, data_dir, ACTIVATION)
    return incremental.with_merge_outcome(before, after, ACTIVATION.keys)


def refresh_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and return the refreshed retention mart with each cohort's previous size."""
    before, after = _before_and_after_feed(spark, data_dir, RETENTION)
    join_keys = ["cohort_day", "variant"]
    previous_sizes = before.select(
        *join_keys, col("users_in_cohort").alias("users_before")
    )
    return after.join(previous_sizes, join_keys, "left").fillna({"users_before": 0})


def remap_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with corrected names and summarize the effect on daily counts."""
    warehouse = create_working_warehouse(spark, data_dir)
    fixes = read_table(spark, data_dir, "name_fixes")
    repair.correct_event_names(warehouse, fixes)
    corrected = repair.write_repaired_events(warehouse)
    return operations.summarize_name_remapping(
        warehouse.events.read(), corrected, fixes
    )


def quarantine_failing_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Quarantine events that fail the model checks and return them with their failure reasons."""
    warehouse = create_working_warehouse(spark, data_dir)
    quarantined = repair.quarantine_failing_events(warehouse, as_of)
    repair.write_repaired_events(warehouse)
    return quarantined.select("event_id", "event_ts", "reason")


def _run_with_quality_gate(
    warehouse: Warehouse, inbox: str, as_of: datetime
) -> DataFrame:
    """Run the daily job with a blocking quality gate and summarize the warehouse afterwards."""
    run_id = str(uuid4())
    with suppress(build.ChecksFailed):
        run_daily(warehouse, inbox, as_of, Gate.STOP, run_id=run_id)
    fixes = warehouse.name_fixes.read().where(col("seen_name") != col("fixed_name"))
    names_to_remap = fixes.select(col("seen_name").alias("event_name"))
    renamed = lookup_join(
        warehouse.events.read(), names_to_remap, "event_name", "left_semi"
    )
    conversion = CONVERSION.read(warehouse)
    orders = ORDERS.read(warehouse)
    totals = {
        "renamed": renamed.agg(count("*")),
        "quarantined": warehouse.quarantine.read().agg(count("*")),
        "starters": conversion.agg(total("users_started_checkout")),
        "converters": conversion.agg(total("users_purchased_24h")),
        "revenue": orders.agg(money_total("revenue")),
    }
    return (
        warehouse.runs.read()
        .where(col("run_id") == run_id)
        .withColumn("figures", from_json("build_state", RUN_METRICS_SCHEMA))
        .select(
            "status",
            "figures.*",
            *[df.scalar().alias(name) for name, df in totals.items()]
        )
    )


def repair_and_rerun(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize a blocked daily run and its reruns after data repairs and after a feed merge."""
    warehouse = create_working_warehouse(spark, data_dir)
    inbox = create_csv_inbox(spark, data_dir)
    runs = {1: _run_with_quality_gate(warehouse, inbox, as_of)}
    repair.correct_event_names(warehouse, read_table(spark, data_dir, "name_fixes"))
    repair.quarantine_failing_events(warehouse, as_of)
    runs[2] = _run_with_quality_gate(warehouse, inbox, as_of)
    load.append_new_events(warehouse, read_table(spark, data_dir, "event_feed"))
    runs[3] = _run_with_quality_gate(warehouse, inbox, as_of)
    count_cols = (
        "stored_events",
        "renamed",
        "quarantined",
        "failed_checks",
        "starters",
        "converters",
    )
    return union_with_labels("run_no", runs).select(
        "run_no", "status", *count_cols, "revenue", "uplift", "decision"
    )


def daily_overview_from_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the daily overview from published marts after each stage: build, load and rebuild."""
    warehouse = create_working_warehouse(spark, data_dir)
    results = {}
    steps = {
        "built": lambda: build.build_models(warehouse, as_of),
        "loaded": lambda: load.load_events_csv(
            warehouse, create_csv_inbox(spark, data_dir)
        ),
        "rebuilt": lambda: build.build_models(warehouse, as_of),
    }
    for stage, step in steps.items():
        step()
        results[stage] = run_analysis(warehouse, "daily_overview", as_of)
    return union_with_labels("stage", results)
