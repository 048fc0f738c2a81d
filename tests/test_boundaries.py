"""Query tests for boundary conditions and tie-breaking, with hand-computed expected results."""

import hashlib
from datetime import date, timedelta
from math import sqrt

import pytest
from pytest import approx

from eventloom.plans.catalog import all_queries
from tests.support import at, event, collect_sorted_tuples, make_uuid, write_tables

OPEN = "app_open"
VIEW = "product_view"
CART = "add_to_cart"
CHECKOUT = "checkout_started"
PURCHASE = "purchase_completed"
TICK = timedelta.resolution
MAY_30 = at("01") - timedelta(2)
MAY_31 = at("01") - timedelta(1)


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a catalog query on the given inputs and returns sorted rows."""

    def run_query(name, events, columns="*", **tables):
        data_dir = write_tables(tmp_path, {"raw_events": events, **tables})
        return collect_sorted_tuples(
            all_queries()[name](spark, data_dir), *columns.split()
        )

    return run_query


def make_checkout_events(event_ts, user, converts=False, variant="control", **extra):
    """Build a checkout event, plus a purchase with the same timestamp if `converts` is true."""
    return [
        event(event_ts, user, name, variant, **extra)
        for name in (CHECKOUT, PURCHASE)[: 1 + converts]
    ]


def june(day):
    return date(2025, 6, day)


def test_session_facts_break_timestamp_ties_by_event_id(ask):
    events = [
        event("01 10:00", "u", OPEN, event_id=make_uuid(2), referrer="second open"),
        event("01 10:00", "u", OPEN, event_id=make_uuid(1)),
        event("01 11:00", "u", VIEW, event_id=make_uuid(6)),
        event(
            "01 11:00", "u", PURCHASE, event_id=make_uuid(3), order_id="o", revenue=5
        ),
        event("01 11:00", "u", PURCHASE, event_id=make_uuid(4), order_id="o"),
        event("01 11:00", "u", PURCHASE, event_id=make_uuid(5), revenue=70),
        event("01 09:00", "v", OPEN, session_id="s_u", referrer="ads"),
    ]
    assert ask(
        "session_facts",
        events,
        "user_id last_event_name referrer events orders revenue",
    ) == [
        ("u", VIEW, None, 6, 2, 5),
        ("v", OPEN, "ads", 1, 0, 0),
    ]


def test_funnel_allows_equal_timestamps_and_excludes_seven_day_boundary(ask):
    events = [
        event("01", "at once", name) for name in (OPEN, VIEW, CART, CHECKOUT, PURCHASE)
    ]
    events += [event("01", "slow", OPEN), event(at("08") - TICK, "slow", VIEW)]
    events += [event("08", "slow", CART)]
    events += [event("02", "early", OPEN), event(at("02") - TICK, "early", VIEW)]
    events += [event("03", "early", CART)]
    assert ask("ordered_funnel", events, "step users rate_from_previous") == [
        (1, 3, None),
        (2, 2, 2 / 3),
        (3, 1, 0.5),
        (4, 1, 1.0),
        (5, 1, 1.0),
    ]


def test_top_products_rank_by_carts_then_viewers_then_id_and_limit_to_ten(ask):
    events = [
        event("01", "u", VIEW, product_id=name, category="a") for name in "bcdefghijkl"
    ]
    events += [event("01", "v", VIEW, product_id="k", category="b")]
    events += [
        event("01", "u", CART, product_id="l", price=2, quantity=3) for _ in range(2)
    ]
    events += [event("01", "u", CART, product_id="z", category="a", price=2)]
    assert ask("top_products", events) == [
        ("a", 1, "l", 1, 1, 12),
        ("a", 2, "k", 2, 0, 0),
        *[("a", rank, name, 1, 0, 0) for rank, name in enumerate("bcdefghi", 3)],
        ("unknown", 1, "z", 0, 1, 0),
    ]


def test_lateness_thresholds_are_exclusive_and_percentiles_round_up(ask):
    delays = [
        -TICK,
        *(
            timedelta(hours=hours) + offset
            for hours in (0, 1, 24)
            for offset in (0 * TICK, TICK)
        ),
    ]
    feed = [
        {
            "delivery_id": i,
            "received_at": at("10 00:30"),
            "event_ts": at("10 00:30") - delay,
        }
        for i, delay in enumerate(delays)
    ]
    feed += [feed[-1], feed[0] | {"delivery_id": 99, "event_ts": None}]
    assert ask("feed_lateness", [], event_feed=feed) == [
        (june(10), 7, 1, 3, 1, 1, 3600.0, 86400.000001, 86400.000001)
    ]


def test_run_coverage_assigns_event_to_first_successful_run_reaching_its_timestamp(ask):
    runs = [
        {
            "run_id": run_id,
            "started_at": at("01"),
            "ended_at": at(ended_at),
            "status": status,
        }
        | {"max_event_ts": at(max_event_ts)}
        for run_id, ended_at, status, max_event_ts in [
            ("a", "02 01:00", "SUCCESS", "02"),
            ("b", "02 01:00", "SUCCESS", "02"),
            ("c", "03", "FAILED", "03"),
            ("d", "04", "SUCCESS", "01"),
            ("e", "05", "SUCCESS", "04"),
        ]
    ]
    events = [
        event(ts, "u", OPEN) for ts in (at("01"), at("02"), at("03"), at("04") + TICK)
    ]
    alerts = [{"run_id": "c", "severity": severity} for severity in ("high", "HIGH")]
    assert ask("run_coverage", events, run_log=runs, alert_log=alerts) == [
        ("a", "SUCCESS", 2, 13.0, 25.0, 0, 0),
        ("b", "SUCCESS", 0, None, None, 0, 0),
        ("c", "FAILED", 0, None, None, 2, 1),
        ("d", "SUCCESS", 0, None, None, 0, 0),
        ("e", "SUCCESS", 1, 48.0, 48.0, 0, 0),
    ]


def test_mix_shift_compares_two_full_weeks_and_fills_missing_rates_from_other_week(ask):
    events = [
        *make_checkout_events(at("15") - TICK, "too early", referrer="x"),
        *make_checkout_events("15", "a", True, referrer="ads"),
        *make_checkout_events(at("22") - TICK, "b", True, referrer="mail"),
        *make_checkout_events("22", "c", True, referrer="ads"),
        *make_checkout_events(at("29") - TICK, "d", referrer="ads"),
        *make_checkout_events("29", "too late", referrer="x"),
    ]
    assert ask("traffic_mix_shift", events)[2:] == [
        ("referrer", "ads", 0.5, 1.0, 1.0, 0.5, 37.5, -37.5),
        ("referrer", "mail", 0.5, 0.0, 1.0, None, -50.0, 0.0),
    ]


def test_top_deltas_require_previous_calendar_day_and_break_ties_by_dimension_and_segment(
    ask,
):
    events = [
        *make_checkout_events("01", "a", True, country="DE", referrer="r"),
        *make_checkout_events("01", "b", False, country="AT"),
        *make_checkout_events("02", "c", False, country="DE", referrer="r"),
        *make_checkout_events("02", "d", True, country="AA"),
        event("20", "d", OPEN, country="AT"),
        *make_checkout_events("04", "e", True, country="DE"),
    ]
    assert ask("segment_top_deltas", events, "day rank dimension segment delta_pp") == [
        (june(2), 1, "country", "AT", 100.0),
        (june(2), 2, "country", "DE", -100.0),
    ]


def test_segment_uplift_uses_outcomes_from_own_experiment_and_segments_from_all_events(
    ask,
):
    other_experiment = {"experiment_key": "other"}
    events = [
        event("01", "a", PURCHASE, platform="web", **other_experiment),
        *make_checkout_events("02", "a", True, platform="ios"),
        *make_checkout_events("02", "b", False, platform="web"),
        event("02", "b", PURCHASE, **other_experiment),
        *make_checkout_events("02", "c", True, "treatment", platform="web"),
        *make_checkout_events("02", "d", True, "treatment", platform="ios"),
        *make_checkout_events("02", "e", True, "holdout", platform="tv"),
    ]
    result = ask(
        "segment_uplift", events, "dimension segment control_n control_x uplift ci_low"
    )
    assert result[1:-1] == [
        ("platform", "ios", 0, 0, 1.0, None),
        ("platform", "web", 2, 1, 0.5, approx(0.5 - 1.96 * sqrt(0.125))),
    ]


def test_cumulative_uplift_forward_fills_variant_on_days_without_its_data(ask):
    events = [
        *make_checkout_events(at("02") - TICK, "a", True),
        *make_checkout_events("02", "b", True, "treatment"),
        *make_checkout_events("03", "c", True, None),
        *make_checkout_events("05", "a"),
    ]
    assert ask(
        "cumulative_uplift", events, "day control_n control_x treatment_n uplift ci_low"
    ) == [
        (june(1), 1, 1, 0, -1.0, None),
        (june(2), 1, 1, 1, 0.0, 0.0),
        (june(5), 2, 1, 1, 0.5, approx(0.5 - 1.96 * sqrt(0.125))),
    ]


def test_scorecard_evaluates_experiments_separately_and_allows_exactly_two_percent_aov_drop(
    ask,
):
    events = [
        *make_checkout_events("01", "a", True, experiment_key=""),
        event("01", "a", OPEN, experiment_key="idle"),
    ]
    for day, key, revenue in (("02", "even", 98), ("03", "over", 97.999999)):
        events += [
            event(day, "a", CHECKOUT, "treatment", experiment_key=key),
            event(day, "a", PURCHASE, None, experiment_key=key),
            event(day, "b", CHECKOUT, experiment_key=key),
            event(day, "c", PURCHASE, experiment_key=key, order_id="o", revenue=100),
            event(
                day,
                "c",
                PURCHASE,
                "treatment",
                experiment_key=key,
                order_id="o",
                revenue=revenue,
            ),
        ]
    assert ask("experiment_scorecard", events, "experiment_key uplift decision") == [
        ("even", 1.0, "SHIP"),
        ("idle", 0.0, "INSUFFICIENT_DATA"),
        ("over", 1.0, "DO_NOT_SHIP"),
    ]


def test_deep_dive_starts_on_first_full_day_but_computes_aov_over_all_orders(ask):
    events = [
        *make_checkout_events(MAY_31 - TICK, "a", True, order_id="o", revenue=10),
        *make_checkout_events(MAY_31, "a", True, order_id="o"),
        *make_checkout_events("30", "b", True, "treatment"),
        *make_checkout_events("01", "c", True, "", order_id="o", revenue=1),
    ]
    assert ask(
        "experiment_deep_dive", events, "variant starters converters uplift orders aov"
    ) == [
        ("control", 1, 0, None, 2, 10.0),
        ("treatment", 1, 1, 1.0, 0, None),
        ("unknown", 1, 1, None, None, None),
    ]


def test_user_level_uplift_counts_purchases_at_or_after_exposure_and_excludes_crossover_users(
    ask,
):
    no_experiment = {"experiment_key": None}
    events = [
        *[event("05", user, OPEN) for user in ("before", "at", "crossed")],
        event(at("05") - TICK, "before", PURCHASE, None, **no_experiment),
        *[event("05", "at", PURCHASE, None, **no_experiment) for _ in range(2)],
        event("06", "crossed", PURCHASE, "treatment"),
    ]
    assert ask("user_level_uplift", events) == [
        ("new_checkout", 2, 1, 0.5, 0, 0, 0.0, -0.5, None, None)
    ]


def test_promotion_and_baseline_share_window_start(ask):
    start = MAY_30 + timedelta(hours=20, minutes=30)
    events = [
        *make_checkout_events(start - TICK, "a", True, promo_id="GONE"),
        *make_checkout_events(start - TICK, "a", True, revenue=99),
        *make_checkout_events(start, "b", True, promo_id="P", revenue=3),
        event("30", "c", PURCHASE, promo_id="P"),
        *make_checkout_events(start, "b", True, revenue=4),
        *make_checkout_events("01", "d", promo_id=""),
    ]
    assert ask("promo_vs_baseline", events) == [
        ("P", 1, 2, 3, 2.0, 2, 1, 4, 0.5, 150.0)
    ]


def test_day_over_day_compares_only_consecutive_calendar_days(ask):
    events = [
        *make_checkout_events(at("02") - TICK, "a", True, order_id="o", revenue=5),
        event("02", "a", OPEN),
        *make_checkout_events("02", "b", False, "treatment"),
        *make_checkout_events("04", "c"),
    ]
    columns = "scope day variant exposure_to_checkout_change_pp conversion_change_pp revenue_change"
    assert [
        row
        for row in ask("kpi_day_over_day", events, columns)
        if set(row[3:]) != {None}
    ] == [
        ("overall", june(2), "all", -50.0, -100.0, -5),
        ("variant", june(2), "control", -100.0, None, -5),
    ]


def test_yesterday_pulse_uses_half_open_midnight_to_midnight_window(ask):
    events = [
        *make_checkout_events(at("27") - TICK, "old", True, order_id="o", revenue=50),
        *make_checkout_events("27", "a", True, order_id="o", revenue=2),
        *make_checkout_events("28", "old", True, order_id="o", revenue=7),
        *make_checkout_events(at("29") - TICK, "b", True, "treatment"),
        event("28", "b", OPEN, None),
        *make_checkout_events("29", "c", True, "holdout", order_id="o", revenue=50),
        event("30", "c", OPEN),
    ]
    assert ask("yesterday_pulse", events) == [
        (june(28), 3, 7, 0.5, 0.0, 1.0, -50.0, 5, 2, at("30"))
    ]


def test_next_purchase_uses_half_open_24h_window_and_breaks_ties_by_lowest_event_id(
    ask,
):
    checkout_times = [at("01"), at("01") + TICK, at("02"), at("02") + TICK]
    events = [event(ts, "u", CHECKOUT) for ts in checkout_times] + [
        event(day, "u", PURCHASE, event_id=make_uuid(number), revenue=number)
        for day, number in (("02", 3), ("02", 2), ("03", 1))
    ]
    columns = "checkout_ts seconds_to_purchase revenue is_repeat"
    assert [row[1:] for row in ask("checkout_next_purchase", events, columns)] == [
        (None, None, None),
        (86399.999999, 2, False),
        (0.0, 2, False),
        (86399.999999, 1, True),
    ]


def test_incident_impact_requires_baseline_of_eight_for_gap_and_five_events_for_impact(
    ask,
):
    events = [
        event("28 10:00", "u", name)
        for name in [OPEN] * 8 + [CHECKOUT] * 7 + [PURCHASE] * 5
    ]
    events += [event("28 20:00", "u", "signup_completed") for _ in range(20)]
    assert [row[:-1] for row in ask("incident_impact", events) if row[-1]] == [
        (june(28), "revenue", PURCHASE, 5, 0.0, 5),
        (june(29), "activation", OPEN, 0, 8.0, 0),
        (june(29), "retention", OPEN, 0, 8.0, 0),
    ]


def test_aa_splits_assign_control_users_by_user_id_hash(ask):
    def is_treated(split, user):
        return hashlib.md5(f"aa_{split}:{user}".encode()).hexdigest() < "8"

    events = [
        *make_checkout_events("01", "buyer", True, order_id="o", revenue=30),
        *make_checkout_events("01", "browser"),
        *make_checkout_events("02", "browser"),
        event("09", "browser", PURCHASE, order_id="o", revenue=10),
        *make_checkout_events("01", "elsewhere", True, "treatment"),
    ]
    outcomes = {
        (False, False): (3, 0, None, "INSUFFICIENT_DATA", False),
        (True, True): (0, 3, None, "INSUFFICIENT_DATA", False),
        (True, False): (2, 1, 2.0, "SHIP", True),
        (False, True): (1, 2, approx(-2 / 3), "DO_NOT_SHIP", True),
    }
    rows = [
        (n, *outcomes[is_treated(n, "buyer"), is_treated(n, "browser")])
        for n in range(1, 201)
    ]
    false_positive_rate = sum(row[-1] for row in rows) / 200
    columns = (
        "split control_n treatment_n aov_change decision false_alarm false_alarm_rate"
    )
    assert ask("aa_false_alarms", events, columns) == [
        (*row, false_positive_rate) for row in rows
    ]
