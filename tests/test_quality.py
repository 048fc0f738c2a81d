"""Tests that quality checks fail on invalid rows and pass on valid ones, using synthetic errors."""

from decimal import Decimal

import pytest

from eventloom.jobs import repair
from eventloom.jobs.build import check_events, failed_checks
from eventloom.operators import quality
from eventloom.operators.model_checks import model_checks
from eventloom.plans.snapshot import AS_OF
from eventloom.schemas import EVENT_COLUMNS, NAME_FIXES_SCHEMA
from eventloom.sources.inputs import read_events, table_path
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def numbers(spark):
    return make_df(spark, [(n,) for n in (-1, 0, 7, 7, None, None)], "n int")


def test_nulls_fail_only_the_not_null_check(spark, numbers):
    parent_df = make_df(spark, [(0,), (0,), (None,)], "id int")
    assert (
        collect_sorted_tuples(quality.check_not_null(numbers, "n")) == [(None, "n")] * 2
    )
    assert collect_sorted_tuples(quality.check_unique(numbers, "n")) == [(7, 2)]
    assert collect_sorted_tuples(quality.check_accepted_values(numbers, "n", [0])) == [
        (-1, 1),
        (7, 2),
    ]
    assert collect_sorted_tuples(
        quality.check_accepted_values(numbers, "n", [0], where="n < 5")
    ) == [(-1, 1)]
    assert collect_sorted_tuples(quality.check_expression(numbers, "n >= 0")) == [(-1,)]
    assert collect_sorted_tuples(
        quality.check_relationships(numbers, "n", parent_df, "id")
    ) == [(-1,), (7,), (7,)]


def test_all_model_checks_fail_on_invalid_data(spark):
    invalid_event = event("30 10:00", "u", "AppOpen", "variant_b")
    invalid_order = ("o", "stranger", Decimal(-1), 0)
    models = {
        "stg_events": make_df(
            spark, [invalid_event, invalid_event, dict.fromkeys(EVENT_COLUMNS)]
        ),
        "stg_users": make_df(
            spark,
            [("u", None, "b"), ("u", None, "b"), (None, None, None)],
            "user_id string, first_event_ts timestamp, variant string",
        ),
        "fct_orders": make_df(
            spark,
            [invalid_order, invalid_order, (None,) * 4],
            "order_id string, user_id string, revenue decimal(18,6), items int",
        ),
        "conversion_daily": make_df(
            spark, [(1.5,)], "checkout_to_purchase_rate_24h double"
        ),
    }
    assert (
        len(failed_checks(quality.quality_suite(models, model_checks(at("29 10:00")))))
        == 21
    )


def test_valid_events_pass_all_checks(spark):
    events = [
        event("29 10:00", "u", "checkout_started", ""),
        event("29 10:05", "u", "purchase_completed", order_id="o", revenue=0),
    ]
    results = collect_dicts(check_events(make_df(spark, events), at("29 10:00")))
    assert [result["status"] for result in results] == ["PASS"] * 21


def test_quarantine_splits_events_without_data_loss(spark, warehouse, awkward_data):
    warehouse.events.attach(table_path(awkward_data, "raw_events"))
    quarantined_df = repair.quarantine_failing_events(warehouse, AS_OF)
    valid_df = repair.write_repaired_events(warehouse)
    assert len(set(collect_sorted_tuples(quarantined_df, "reason"))) == 6
    assert_same_rows(
        valid_df.union(quarantined_df.drop("reason")), read_events(spark, awkward_data)
    )


def test_name_fixes_do_not_chain_or_modify_raw_events(spark, warehouse):
    warehouse.events.append(
        make_df(spark, [event("01 10:00", "u", name) for name in "abA"])
    )
    fixes_df = make_df(spark, [("a", "b"), ("b", "c")], NAME_FIXES_SCHEMA)
    repair.correct_event_names(warehouse, fixes_df)
    corrected_df = repair.write_repaired_events(warehouse)
    assert collect_sorted_tuples(corrected_df, "event_name") == [("A",), ("b",), ("c",)]
    assert collect_sorted_tuples(warehouse.events.read(), "event_name") == [
        ("A",),
        ("a",),
        ("b",),
    ]
