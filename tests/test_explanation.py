"""Tests that an injected KPI change is attributed to the correct root cause."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pytest import approx

from eventloom.operators.explanation import kpi_change_explanation
from eventloom.plans import diagnostics
from tests.support import at, event, make_df, collect_dicts, run_reference_sql


def make_daily_events(
    day, search=480, social=480, checkout_every=1, price=50, silent_hours=()
):
    """Build one day of events where search checkouts convert and social checkouts do not."""
    rows = []
    for channel, user_count in (("search", search), ("social", social)):
        for user_index in range(user_count):
            user = f"{day}-{channel}-{user_index}"
            hour = user_index % 24
            event_ts = at(day) + timedelta(hours=hour)
            rows.append(event(event_ts, user, "app_open", referrer=channel))
            if user_index // 24 % checkout_every == 0:
                rows.append(event(event_ts, user, "checkout_started"))
                if channel == "search" and hour not in silent_hours:
                    order = {"order_id": user, "revenue": price}
                    rows.append(event(event_ts, user, "purchase_completed", **order))
    return rows


def get_top_finding(spark, last_day, kpi="revenue", history=()):
    events = make_df(
        spark, [*history, *make_daily_events("08"), *make_daily_events("09"), *last_day]
    )
    findings = collect_dicts(
        kpi_change_explanation(events, at("11 08:00"), days=2, kpis=[kpi])
    )
    (top,) = [
        row for row in findings if (row["day"], row["rank"]) == (date(2025, 6, 10), 1)
    ]
    return top


def get_top_finding_for_change(spark, **change):
    return get_top_finding(spark, make_daily_events("10", **change))


@pytest.mark.parametrize(
    ("change", "cause", "verdict"),
    [
        ({"search": 240, "social": 240}, "traffic_volume", "real"),
        ({"search": 240, "social": 720}, "traffic_mix", "real"),
        ({"checkout_every": 2}, "checkout_starts", "real"),
        ({"price": 30}, "order_value", "real"),
        ({"price": 51}, "order_value", "noise"),
        ({"silent_hours": range(8, 16)}, "lost_events", "data_issue"),
        ({"silent_hours": range(24)}, "lost_events", "data_issue"),
    ],
)
def test_injected_cause_ranks_first(spark, change, cause, verdict):
    top = get_top_finding_for_change(spark, **change)
    assert (top["cause"], top["verdict"]) == (cause, verdict)
    assert top["effect"] == approx(top["change"], rel=0.15)


@pytest.mark.parametrize(
    "last_day",
    [
        [row for row in make_daily_events("10") if not 8 <= row["event_ts"].hour < 16],
        [],
        make_daily_events("10", price="50,00"),
    ],
    ids=["eight hours of all events", "a whole day", "every amount"],
)
def test_data_loss_is_classified_as_data_issue(spark, last_day):
    top = get_top_finding(spark, last_day)
    assert (top["cause"], top["verdict"]) == ("lost_events", "data_issue")
    assert top["effect"] == approx(top["change"], rel=0.01)


@pytest.mark.parametrize(
    ("last_day", "cause", "verdict"),
    [
        (make_daily_events("10", search=240, social=720), "traffic_mix", "real"),
        (
            make_daily_events("10", silent_hours=range(8, 16)),
            "lost_events",
            "data_issue",
        ),
        ([], "lost_events", "data_issue"),
    ],
)
def test_conversion_change_is_attributed_to_injected_cause(
    spark, last_day, cause, verdict
):
    top = get_top_finding(spark, last_day, "conversion")
    assert (top["cause"], top["verdict"], top["previous_value"]) == (
        cause,
        verdict,
        0.5,
    )
    assert top["effect"] == approx(top["change"], rel=0.15)


def test_repeat_buyers_lower_first_purchase_conversion(spark):
    history = [
        event(at("01") - timedelta(30), f"10-search-{n}", "purchase_completed")
        for n in range(240)
    ]
    top = get_top_finding(spark, make_daily_events("10"), "conversion", history)
    assert (top["cause"], top["verdict"], top["effect"]) == (
        "repeat_buyers",
        "real",
        approx(-0.25),
    )


@pytest.mark.parametrize("data", ["shop_data", "awkward_data", "empty_data"])
def test_effects_sum_to_reported_kpi_change(spark, request, data):
    data = request.getfixturevalue(data)
    daily_kpis_sql = """
        SELECT day, sum(revenue)::DOUBLE AS revenue,
               sum(users_purchased) / greatest(sum(users_started_checkout), 1) AS conversion
        FROM result GROUP BY day
    """
    reported = defaultdict(lambda: defaultdict(float))
    reported |= {
        row["day"]: row
        for row in run_reference_sql("kpi_history", data, daily_kpis_sql)
    }
    effects = defaultdict(list)
    for row in collect_dicts(diagnostics.kpi_change_explanation(spark, data)):
        effects[row["kpi"], row["day"]].append(row["effect"])
    assert len(effects) == (16 if reported else 0)
    for (kpi, day), contributions in effects.items():
        assert sum(contributions) == approx(
            reported[day][kpi] - reported[day - timedelta(1)][kpi], abs=1e-6
        )
