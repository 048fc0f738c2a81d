"""Validation and deduplication of incoming events from CSV lines or a feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    size,
    struct,
    when,
)

from eventloom.frames import union_by_name
from eventloom.functions.formats import (
    is_json,
    is_uuid,
    parse_csv_cell,
    read_instant,
    split_csv_record,
)
from eventloom.functions.labels import matching_labels
from eventloom.functions.stats import total
from eventloom.operators.joins import (
    lookup_join,
    find_duplicate_candidates,
    with_duplicate_flag,
)
from eventloom.schemas import EVENT_COLUMNS, REQUIRED_COLUMNS

ACCEPTED = "ACCEPTED"
REFUSED = "REFUSED"

# A file's sequence number and name. Sorting by these columns gives the load order.
FILE_COLUMNS = ("file_id", "file")


def _event_rules() -> dict[str, Column]:
    """Return the event validation rules as a mapping of rule name to violation condition."""
    payload = col("properties")
    return {
        **{f"missing_{column}": col(column).isNull() for column in REQUIRED_COLUMNS},
        "bad_uuid": ~is_uuid(col("event_id")),
        "bad_json": payload.isNotNull() & ~is_json(payload),
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into the eight event columns and an array of violated `rules`.

    A line without exactly eight well-formed cells violates only `bad_record`, and its columns are
    null. The event id is not normalized.
    """
    cells = col("cells")
    rules = {
        **_event_rules(),
        "bad_timestamp": col("event_ts").isNotNull() & col("instant").isNull(),
    }
    violated_rules = when(cells.isNull(), lit(["bad_record"])).otherwise(
        matching_labels(rules)
    )
    return (
        lines.withColumn(
            "cells", split_csv_record(col("line_text"), len(EVENT_COLUMNS))
        )
        .withColumns(
            {
                name: parse_csv_cell(cells[index])
                for index, name in enumerate(EVENT_COLUMNS)
            }
        )
        .withColumn("instant", read_instant(col("event_ts")))
        .withColumns({"rules": violated_rules, "event_ts": col("instant")})
        .drop("line_text", "cells", "instant")
    )


def _drop_header_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("line_no") != 1)


def get_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the `parse_lines` records that pass all row-level rules, with lowercased ids."""
    valid_records = _drop_header_rows(parsed).where(size("rules") == 0)
    return valid_records.withColumn("event_id", lower("event_id")).drop(
        "line_no", "rules"
    )


def get_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the records rejected by `get_valid_events`."""
    return _drop_header_rows(parsed).where(size("rules") > 0)


def load_violations(parsed: DataFrame, file: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Return one row per line and violated rule, using `duplicate_id` for duplicates within a file.

    The ids are scanned more than once, so materialize the input if it is expensive to parse.
    """
    line_key = (*file, "line_no")
    raw_id = col("event_id")
    records = _drop_header_rows(parsed)
    duplicate_key = [*file, lower(raw_id)]
    candidates = find_duplicate_candidates(
        records.select(*line_key, raw_id), *duplicate_key
    )
    duplicates = (
        with_duplicate_flag(candidates, duplicate_key, "line_no")
        .where(col("is_repeated") & is_uuid(raw_id))
        .select(*line_key, lit("duplicate_id").alias("rule"), raw_id)
    )
    return union_by_name(
        records.select(*line_key, explode("rules").alias("rule"), raw_id), duplicates
    )


def deduplicate_events(events: DataFrame, *order_by: str) -> DataFrame:
    """Keep the first row per `event_id`, ordered by `order_by`.

    Partial aggregation collapses duplicates from retries before the shuffle.
    """
    value_columns = [column for column in events.columns if column != "event_id"]
    first_row = min_by(struct(*value_columns), struct(*order_by)).alias("first")
    return events.groupBy("event_id").agg(first_row).select("event_id", "first.*")


def get_accepted_events(parsed: DataFrame, violations: DataFrame) -> DataFrame:
    """Return events from files with no violations, keeping the earliest file's row for each id."""
    refused_files = violations.select("file").distinct()
    return deduplicate_events(
        lookup_join(get_valid_events(parsed), refused_files, "file", "left_anti"),
        *FILE_COLUMNS,
    )


def load_audit(
    parsed: DataFrame,
    violations: DataFrame,
    inserted: DataFrame,
    existing_events: DataFrame,
) -> DataFrame:
    """Report each file's status, row counts and the latest stored event time after its load."""
    max_event_ts = F.max("event_ts").alias("newest")
    metrics = union_by_name(
        parsed.groupBy(*FILE_COLUMNS).agg(
            count_if(col("line_no") != 1).alias("records")
        ),
        violations.groupBy(*FILE_COLUMNS).agg(
            count_distinct("line_no").alias("bad_records")
        ),
        inserted.groupBy(*FILE_COLUMNS).agg(
            count("*").alias("rows_inserted"), max_event_ts
        ),
        existing_events.agg(max_event_ts),
    )
    # The unpartitioned window is small: one null-file row for existing events, then one per file.
    running_window = Window.orderBy(*FILE_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_accepted = col("bad_records") == 0
    return (
        metrics.groupBy(*FILE_COLUMNS)
        .agg(
            *[
                total(column).alias(column)
                for column in ("records", "bad_records", "rows_inserted")
            ],
            F.max("newest").alias("newest"),
        )
        .select(
            *FILE_COLUMNS,
            when(is_accepted, ACCEPTED).otherwise(REFUSED).alias("status"),
            "records",
            "bad_records",
            when(is_accepted, col("records")).otherwise(0).alias("rows_loaded"),
            "rows_inserted",
            F.max("newest").over(running_window).alias("max_event_ts"),
        )
        .where(col("file").isNotNull())
    )


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Add a `reason` column with the first rule each delivery violates, or null if it is valid."""
    reasons = [when(is_violated, rule) for rule, is_violated in _event_rules().items()]
    return feed.withColumn("reason", coalesce(*reasons))


def invalid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the distinct deliveries that failed `validate_deliveries`."""
    return validated.where(col("reason").isNotNull()).distinct()


def deduplicate_deliveries(validated: DataFrame) -> DataFrame:
    """Keep each event's valid delivery with the lowest `delivery_id`, lowercasing the event id."""
    valid_deliveries = validated.where(col("reason").isNull()).drop("reason")
    return deduplicate_events(
        valid_deliveries.withColumn("event_id", lower("event_id")), "delivery_id"
    )


def classify_deliveries(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Classify each delivery as `invalid`, `stored` (already loaded), `repeat` or `inserted`."""
    deliveries = validated.select(
        "delivery_id", when(col("reason").isNull(), lower("event_id")).alias("event_id")
    ).distinct()
    inserted_deliveries = inserted.select(
        "event_id", col("delivery_id").alias("winner")
    )
    outcome = (
        when(col("event_id").isNull(), "invalid")
        .when(col("winner").isNull(), "stored")
        .when(col("winner") < col("delivery_id"), "repeat")
        .otherwise("inserted")
    )
    return lookup_join(deliveries, inserted_deliveries, "event_id").select(
        "delivery_id", "event_id", outcome.alias("outcome")
    )
