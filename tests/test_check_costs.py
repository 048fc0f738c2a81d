"""Tests that quality checks sort and shuffle only candidate violations, using synthetic bad rows."""

import pytest

from eventloom.operators import ingest, joins, quality
from eventloom.schemas import CSV_LINES_SCHEMA
from eventloom.sources.scratch import materialize
from tests.support import csv_line, event, make_df, collect_sorted_tuples
from tests.test_plan_shapes import get_physical_plan

APP_OPEN_EVENTS = [event("01 10:00", f"u{n}", "app_open") for n in range(20)]


def test_load_validation_skips_sort_when_ids_are_unique(spark):
    lines = ["header", *map(csv_line, APP_OPEN_EVENTS), "broken"]
    lines_df = make_df(
        spark, [(1, n, line) for n, line in enumerate(lines, 1)], CSV_LINES_SCHEMA
    )
    violations = ingest.load_violations(
        materialize(ingest.parse_lines(lines_df), "lines"), ["file_id"]
    )
    assert "Sort" not in get_physical_plan(violations)
    assert collect_sorted_tuples(violations) == [(1, 22, "bad_record", None)]


def test_unique_ids_are_not_shuffled_and_null_filter_is_pushed_down(spark):
    checks = [
        quality.Unique("events", "event_id"),
        quality.NotNull("events", "session_id"),
        quality.AcceptedValues("events", "event_name", ["other"]),
    ]
    results = quality.quality_suite(
        {"events": materialize(make_df(spark, APP_OPEN_EVENTS), "events")}, checks
    )
    plan = get_physical_plan(results)
    assert "hashpartitioning(event_id" not in plan
    assert "PushedFilters: [IsNull(session_id)]" in plan
    failures = dict(collect_sorted_tuples(results, "check_name", "failures"))
    assert failures == {"unique": 0, "not_null": 0, "accepted_values": 1}


@pytest.mark.parametrize(("limit", "expected"), [(1000, [2, 2]), (-1, [1, 2, 2, 3])])
def test_candidates_include_all_duplicates_regardless_of_broadcast_limit(
    spark, monkeypatch, limit, expected
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = make_df(spark, [(1,), (2,), (2,), (3,)], "n int")
    assert [
        n for (n,) in collect_sorted_tuples(joins.find_duplicate_candidates(df, "n"))
    ] == expected
