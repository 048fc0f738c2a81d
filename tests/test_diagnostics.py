"""Time window boundary tests for the KPI, promotion and incident views."""

from datetime import date, timedelta

from eventloom.operators import incidents, kpis, promotions
from eventloom.schemas import CAMPAIGN_MAP_SCHEMA
from tests.support import at, event, make_df, collect_single_row, collect_sorted_tuples

TICK = timedelta.resolution


def test_daily_kpis_start_at_midnight_and_use_earlier_purchase_history(spark):
    events = [
        event("01 10:00", "regular", "purchase_completed"),
        event(at("08") - TICK, "early", "app_open"),
        event("08 00:00", "regular", "checkout_started"),
        event("08 00:05", "regular", "purchase_completed", order_id="o", revenue=9),
    ]
    assert collect_sorted_tuples(
        kpis.daily_kpis(make_df(spark, events), at("10 20:30"))
    ) == [(date(2025, 6, 8), "control", 1, 1, 0, 0.0, 9)]


def test_kpi_drilldown_breaks_ties_by_earliest_funnel_stage(spark):
    events = [
        event("09 10:00", "a", "checkout_started"),
        event("09 10:05", "a", "purchase_completed"),
        *[event("10 10:00", user, "app_open") for user in "bc"],
        *[event("10 10:00", user, "checkout_started") for user in "de"],
        event("10 10:05", "d", "purchase_completed"),
    ]
    row = collect_single_row(
        kpis.kpi_change_drilldown(make_df(spark, events), at("10 20:30"), days=0)
    )
    assert (
        row["exposure_to_checkout_change_pp"]
        == row["checkout_to_purchase_change_pp"]
        == -50
    )
    assert row["main_stage"] == "exposure_to_checkout"


def test_campaign_attribution_uses_seven_day_lookback_and_exclusive_period_end(spark):
    touches = {
        "in time": at("03"),
        "too long ago": at("03") - TICK,
        "last instant": at("05") - TICK,
        "period over": at("05"),
    }
    events = [
        event(ts, user, "app_open", utm_campaign="sale") for user, ts in touches.items()
    ]
    events += [
        event("10", user, "purchase_completed", order_id=user) for user in touches
    ]
    campaign_map = make_df(
        spark, [(1, "sale", "P", at("01"), at("05"))], CAMPAIGN_MAP_SCHEMA
    )
    attributed_df = promotions.promo_campaign_attribution(
        make_df(spark, events), campaign_map
    )
    assert collect_sorted_tuples(
        attributed_df, "order_id", "utm_campaign", "attributed_by"
    ) == [
        ("in time", "sale", "campaign"),
        ("last instant", "sale", "campaign"),
        ("period over", "sale", "none"),
        ("too long ago", None, "none"),
    ]


def test_hourly_gap_fill_covers_partial_first_hour_and_full_last_hour(spark):
    timestamps = [
        at("08 20:30") - TICK,
        at("08 20:30"),
        at("10 21:00") - TICK,
        at("10 21:00"),
    ]
    events = make_df(spark, [event(ts, "u", "purchase_completed") for ts in timestamps])
    hourly_counts = collect_sorted_tuples(
        incidents.hourly_gap_fill(events, at("10 20:30")), "hour", "events"
    )
    assert [count for _, count in hourly_counts] == [1, *[0] * 47, 1]


def test_triage_flags_event_name_as_late_only_after_more_than_24_hours(spark):
    events = [event("09", "u", "app_open"), event(at("09") - TICK, "u", "add_to_cart")]
    triage = incidents.incident_triage(
        make_df(spark, events), at("10"), ["app_open", "add_to_cart"]
    )
    assert collect_sorted_tuples(triage, "event_name", "is_late") == [
        ("add_to_cart", True),
        ("app_open", False),
    ]
