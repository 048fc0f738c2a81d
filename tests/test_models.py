"""Tests for model definitions against hand-calculated results for a small set of events."""

from datetime import date
from decimal import Decimal

import pytest

from eventloom.operators import marts, models
from tests.support import assert_same_rows, at, event, make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def events(spark):
    treatment = {"variant": "treatment"}
    return make_df(
        spark,
        [
            # u1 purchases at the checkout timestamp, then returns and purchases the next day.
            event("01 09:00", "u1", "app_open", platform="web"),
            event("01 09:05", "u1", "signup_completed", country="LT"),
            event("01 10:00", "u1", "checkout_started"),
            event(
                "01 10:00",
                "u1",
                "purchase_completed",
                order_id="o1",
                revenue=100,
                items=2,
            ),
            event("02 09:00", "u1", "app_open"),
            event("02 10:00", "u1", "checkout_started"),
            event(
                "02 10:01", "u1", "purchase_completed", order_id="o2", revenue="50.50"
            ),
            # u2 purchases exactly 24 hours after checkout and returns on calendar day 7.
            event("01 23:59:59", "u2", "app_open", **treatment, platform=None),
            event("02 12:00", "u2", "checkout_started", **treatment),
            event(
                "03 12:00",
                "u2",
                "purchase_completed",
                **treatment,
                order_id="o3",
                revenue=80
            ),
            event("08 00:00", "u2", "app_open", **treatment),
            # u3 starts checkouts on two days, then makes one purchase with an empty order ID.
            event("01 23:00", "u3", "checkout_started", **treatment),
            event("02 01:00", "u3", "checkout_started", **treatment),
            event(
                "02 02:00",
                "u3",
                "purchase_completed",
                **treatment,
                order_id="",
                revenue=30
            ),
            # u4 appears in three variants and signs up on a day with no app_open event.
            event("01 08:00", "u4", "app_open", ""),
            event("02 08:00", "u4", "app_open"),
            event("03 08:00", "u4", "signup_completed", **treatment, country=""),
        ],
    )


def test_stg_users_takes_max_attribute_values(events):
    users_df = models.stg_users(events)
    assert collect_sorted_tuples(
        users_df, "user_id", "first_app_open_ts", "country", "variant"
    ) == [
        ("u1", at("01 09:00"), "LT", "control"),
        ("u2", at("01 23:59:59"), None, "treatment"),
        ("u3", None, None, "treatment"),
        ("u4", at("01 08:00"), None, "treatment"),
    ]


def test_orders_exclude_purchases_without_order_id(events):
    assert collect_sorted_tuples(
        models.fct_user_purchases(models.fct_orders(events))
    ) == [
        ("u1", at("01 10:00"), 2, Decimal("150.5")),
        ("u2", at("03 12:00"), 1, Decimal(80)),
    ]


def test_activation_counts_opens_and_signups_independently(events):
    assert collect_sorted_tuples(marts.activation_daily(events)) == [
        (at("01"), "control", 1, 1, 1.0),
        (at("01"), "treatment", 1, 0, 0.0),
        (at("01"), "unknown", 1, 0, 0.0),
        (at("02"), "control", 2, 0, 0.0),
        (at("03"), "treatment", 0, 1, None),
        (at("08"), "treatment", 1, 0, 0.0),
    ]


def test_conversion_requires_first_purchase_within_half_open_window(events):
    assert collect_sorted_tuples(marts.conversion_daily(events)) == [
        (at("01"), "control", 1, 1, 1.0),
        (at("01"), "treatment", 1, 1, 1.0),
        (at("02"), "control", 1, 0, 0.0),
        (at("02"), "treatment", 2, 1, 0.5),
    ]


def test_longer_conversion_window_includes_late_purchase(events):
    assert (at("02"), "treatment", 2, 2, 1.0) in collect_sorted_tuples(
        marts.conversion_daily(events, 25)
    )


def test_retention_counts_returns_by_calendar_day_across_variants(events):
    assert collect_sorted_tuples(marts.retention_cohort(events)) == [
        (date(2025, 6, 1), "control", 1, 1, 0, 1.0, 0.0),
        (date(2025, 6, 1), "treatment", 1, 0, 1, 0.0, 1.0),
        (date(2025, 6, 1), "unknown", 1, 1, 0, 1.0, 0.0),
        (date(2025, 6, 2), "control", 1, 0, 0, 0.0, 0.0),
    ]


def test_retention_curve_ends_at_reporting_date(events):
    curve_df = marts.retention_curve(events, at("03 00:00")).where(
        "variant = 'control'"
    )
    assert collect_sorted_tuples(
        curve_df, "cohort_day", "day_offset", "users_retained"
    ) == [
        (date(2025, 6, 1), 1, 1),
        (date(2025, 6, 1), 2, 0),
        (date(2025, 6, 2), 1, 0),
    ]


@pytest.mark.parametrize(
    "model",
    [
        models.stg_users,
        marts.activation_daily,
        marts.conversion_daily,
        marts.retention_cohort,
    ],
)
def test_models_are_unaffected_by_duplicates_and_repartitioning(events, model):
    assert_same_rows(model(events.union(events).repartition(5)), model(events))


@pytest.mark.parametrize(
    "model", [models.stg_users, models.fct_orders, marts.conversion_daily]
)
def test_staged_and_raw_events_produce_same_results(events, model):
    assert_same_rows(model(models.stg_events(events)), model(events))
