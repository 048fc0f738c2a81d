"""Tests for CSV and feed ingestion and CSV exports. Invalid input is synthetic."""

import csv
import gzip
import json
import os
from datetime import timedelta
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from eventloom.jobs import load
from eventloom.operators import ingest
from eventloom.schemas import CSV_LINES_SCHEMA, EVENT_COLUMNS
from eventloom.sources import csv_files
from eventloom.sources.exports import (
    get_current_export_path,
    read_export,
    list_superseded_exports,
    write_events_csv,
)
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.ingest import start_csv_ingest
from tests.support import (
    assert_same_rows,
    at,
    csv_line,
    event,
    make_feed_df,
    make_df,
    session_settings,
    fail_before_commit,
    collect_sorted_tuples,
    make_uuid,
    write_csv,
)


def make_app_open_events(count):
    return [
        event(at("01") + n * timedelta(minutes=7), f"u{n}", "app_open")
        for n in range(count)
    ]


def read_stored_events(warehouse):
    return warehouse.events.read().select(*EVENT_COLUMNS)


def test_files_load_atomically_in_order(spark, warehouse, tmp_path):
    existing, shared, unique, rejected = make_app_open_events(4)
    shared["event_id"] = make_uuid(0xABC)
    inbox = tmp_path / "in box"
    warehouse.events.append(make_df(spark, [existing]))
    write_csv(
        inbox / "day 2+.csv", [existing | {"user_id": "changed"}, shared], ending="\r\n"
    )
    write_csv(
        inbox / "day 3.csv", [rejected, rejected | {"user_id": "again"}, "not,a,record"]
    )
    write_csv(
        inbox / "day 10.csv",
        [unique, shared | {"event_id": shared["event_id"].upper()}],
    )
    write_csv(inbox / "events.csv", [])

    summary = load.load_events_csv(warehouse, str(inbox), "first")

    assert_same_rows(read_stored_events(warehouse), [existing, shared, unique])
    assert collect_sorted_tuples(
        warehouse.load_audit.read(), "file_id", "file", "status", "rows_inserted"
    ) == [
        (None, "events.csv", "ACCEPTED", 0),
        (2, "day 2+.csv", "ACCEPTED", 1),
        (3, "day 3.csv", "REFUSED", 0),
        (10, "day 10.csv", "ACCEPTED", 1),
    ]
    assert collect_sorted_tuples(warehouse.refused_lines.read(), "line_no", "rule") == [
        (2, "duplicate_id"),
        (3, "duplicate_id"),
        (4, "bad_record"),
    ]
    report = json.loads(warehouse.reports("first").read_text("load.json"))
    assert (report["rows_loaded"], report["refused_files"]) == (
        4,
        summary.refused_files,
    )

    rerun_summary = load.load_events_csv(warehouse, str(inbox))
    assert (rerun_summary.rows_loaded, rerun_summary.rows_inserted) == (4, 0)


def test_missing_inbox_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load.load_events_csv(warehouse, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("table", ["raw/events", "ops/load_audit"])
def test_retry_completes_interrupted_load(spark, warehouse, tmp_path, table):
    events = make_app_open_events(3)
    write_csv(tmp_path / "inbox/1.csv", events)
    failing_warehouse = Warehouse(spark, warehouse.root, fail_before_commit(table))
    with pytest.raises(InterruptedError):
        load.load_events_csv(failing_warehouse, str(tmp_path / "inbox"), "load")
    assert (
        load.load_events_csv(warehouse, str(tmp_path / "inbox"), "load").rows_inserted
        == 3
    )
    assert_same_rows(read_stored_events(warehouse), events)


def test_invalid_file_added_before_retry_is_rejected(spark, warehouse, tmp_path):
    accepted_event, rejected_event = make_app_open_events(2)
    write_csv(tmp_path / "inbox/1.csv", [accepted_event])
    failing_warehouse = Warehouse(
        spark, warehouse.root, fail_before_commit("raw/events")
    )
    with pytest.raises(InterruptedError):
        load.load_events_csv(failing_warehouse, str(tmp_path / "inbox"), "load")
    write_csv(tmp_path / "inbox/2.csv", [rejected_event, "not,a,record"])
    assert (
        load.load_events_csv(warehouse, str(tmp_path / "inbox"), "load").refused_files
        == 1
    )
    assert_same_rows(read_stored_events(warehouse), [accepted_event])
    assert collect_sorted_tuples(warehouse.refused_lines.read(), "file", "rule") == [
        ("2.csv", "bad_record")
    ]


def test_streaming_ingest_loads_file_with_old_mtime(warehouse, tmp_path):
    events = make_app_open_events(2)
    for file_id, row in enumerate(events):
        write_csv(tmp_path / f"inbox/{file_id}.csv", [row])
        mtime = (at("30") - file_id * timedelta(days=400)).timestamp()
        os.utime(tmp_path / f"inbox/{file_id}.csv", (mtime, mtime))
        start_csv_ingest(warehouse, str(tmp_path / "inbox")).awaitTermination()
    assert_same_rows(read_stored_events(warehouse), events)


def test_line_numbers_are_preserved_across_partitions(spark, warehouse, tmp_path):
    lines = [csv_line(row) for row in make_app_open_events(400)]
    blank_lines = [2, 57, 58, 401]
    for line_no in blank_lines:
        lines[line_no - 2] = ""
    write_csv(tmp_path / "inbox/1.csv", lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        load.load_events_csv(warehouse, str(tmp_path / "inbox"))
    assert [
        n for (n,) in collect_sorted_tuples(warehouse.refused_lines.read(), "line_no")
    ] == blank_lines


def test_reads_multipart_and_gzip_files_and_counts_malformed_records(spark, tmp_path):
    events = make_app_open_events(9)
    lines = [csv_files.HEADER, *map(csv_line, events[:8]), "broken"]
    lines_df = make_df(
        spark, [(4, n, line) for n, line in enumerate(lines, 1)], CSV_LINES_SCHEMA
    )
    csv_files.write_lines_as_csv_files(
        lines_df, str(tmp_path / "inbox"), lines_per_part=4
    )
    compressed = gzip.compress(f"{csv_files.HEADER}\n{csv_line(events[8])}".encode())
    (tmp_path / "inbox/5.csv.gz").write_bytes(compressed)

    parsed_df, malformed_count = load.read_events_csv(spark, str(tmp_path / "inbox"))

    assert malformed_count == 1
    assert_same_rows(parsed_df.select(*EVENT_COLUMNS), events)
    assert collect_sorted_tuples(parsed_df.groupBy("file_id").count()) == [
        (4, 8),
        (5, 1),
    ]


def events_with_all_short_texts(alphabet):
    """Build an event for every string of up to three characters from `alphabet`.

    Each string appears in both a middle CSV field and the last field.
    """
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    return [event("01 10:00", text, "app_open", text) for text in texts]


def test_parsing_preserves_special_characters(spark):
    events = events_with_all_short_texts('",\\ #a\t\0\uffffé🎁')
    fully_quoted = [csv_line(row) for row in events]
    minimally_quoted = [csv_line(row, quote_all=False) for row in events]
    parsed_df = ingest.parse_lines(
        make_df(
            spark,
            [(1, 2, line) for line in fully_quoted + minimally_quoted],
            CSV_LINES_SCHEMA,
        )
    )
    assert_same_rows(ingest.get_valid_events(parsed_df).drop("file_id"), events * 2)


def test_export_round_trip_preserves_special_characters(spark, tmp_path):
    events = events_with_all_short_texts('",\\ #a\t\r\n\0\uffffé🎁')
    write_events_csv(make_df(spark, events), str(tmp_path))
    assert_same_rows(read_export(spark, str(tmp_path)), events)


def test_export_is_sorted_and_lossless(spark, tmp_path):
    texts = [
        "",
        " a ",
        "a,b",
        '"',
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "\0",
        "null",
        "é" * 30_000,
    ]
    events = [
        event(
            at("09") - n * timedelta(hours=5, microseconds=1),
            text,
            text,
            text,
            session_id=text,
        )
        for n, text in enumerate(texts)
    ] + [event("01 10:00", "u", "app_open", None)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_path = write_events_csv(make_df(spark, events), str(tmp_path))

    assert_same_rows(read_export(spark, str(tmp_path)), events)
    files = sorted(Path(urlparse(export_path).path).glob("*.csv"))
    timestamps = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as text:
            timestamps += [row["event_ts"] for row in csv.DictReader(text)]
    assert len(files) > 1
    assert timestamps == sorted(
        row["event_ts"].isoformat(timespec="microseconds") for row in events
    )


def test_second_export_replaces_first_and_can_be_loaded(spark, warehouse, tmp_path):
    events = make_app_open_events(5)
    export_root = str(tmp_path / "exports")
    write_events_csv(make_df(spark, events[:3]), export_root)
    write_events_csv(make_df(spark, events[2:]), export_root)
    write_csv(tmp_path / "exports/export-000003/interrupted.csv", events[:1])
    load.load_events_csv(warehouse, get_current_export_path(spark, export_root))
    assert_same_rows(read_stored_events(warehouse), events[2:])


def test_export_deletes_previous_export_and_respects_max_file_rows(spark, tmp_path):
    events = make_app_open_events(90)
    write_events_csv(make_df(spark, events[:3]), str(tmp_path))
    write_events_csv(make_df(spark, events), str(tmp_path), max_file_rows=4)
    assert [folder.name for folder in tmp_path.iterdir()] == ["export-000002"]
    assert (
        max(len(file.read_text().splitlines()) for file in tmp_path.glob("*/*.csv"))
        <= 1 + 4
    )
    assert_same_rows(read_export(spark, str(tmp_path)), events)


def test_export_from_another_process_is_superseded_but_not_deleted(spark, tmp_path):
    write_csv(tmp_path / "export-000001/theirs.csv", make_app_open_events(1))
    write_events_csv(make_df(spark, make_app_open_events(1)), str(tmp_path))
    assert list_superseded_exports(spark, str(tmp_path)) == [
        f"file:{tmp_path}/export-000001"
    ]
    assert (tmp_path / "export-000001/theirs.csv").exists()


def test_deduplicates_event_ids_across_dates_and_shuffle_settings(spark, warehouse):
    existing, new = make_app_open_events(2)
    load.append_new_events(warehouse, make_feed_df(spark, [existing]))
    duplicate = existing | {
        "event_id": existing["event_id"].upper(),
        "event_ts": at("01") - timedelta(900),
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            load.append_new_events(
                warehouse, make_feed_df(spark, [duplicate, new], 2)
            ).count()
            == 1
        )
        assert (
            load.append_new_events(
                warehouse, make_feed_df(spark, [duplicate, new], 4)
            ).count()
            == 0
        )
    assert_same_rows(read_stored_events(warehouse), [existing, new])


def test_feed_ingestion_is_idempotent(spark, warehouse):
    existing, new, invalid = make_app_open_events(3)
    warehouse.events.append(make_df(spark, [existing]))
    retry = new | {"event_ts": at("20 10:00")}
    feed_df = make_feed_df(
        spark, [existing | {"user_id": "x"}, new, retry, invalid | {"properties": "{"}]
    )
    for expected_inserts in (1, 0):
        assert (
            load.append_new_events(warehouse, feed_df.union(feed_df)).count()
            == expected_inserts
        )
        assert_same_rows(read_stored_events(warehouse), [existing, new])
        assert collect_sorted_tuples(
            warehouse.invalid_deliveries.read(), "delivery_id", "reason"
        ) == [(4, "bad_json")]
