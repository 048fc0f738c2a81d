"""Tests for monitor thresholds and alert persistence."""

import json
from uuid import UUID

import pytest

from eventloom.functions.clock import DAY, SECOND
from eventloom.jobs.monitor import append_alerts, run_monitors
from eventloom.jobs.published import CONVERSION
from eventloom.operators import incidents, monitors
from tests.support import (
    at,
    event,
    make_df,
    collect_single_row,
    collect_dicts,
    collect_sorted_tuples,
)

NOW = at("30 12:00")


def make_mart_df(spark, rates, latest_checkout_users=200):
    """Build a control-variant conversion mart with one rate per day, ending on the date of NOW."""
    rows = [
        (
            at("30") - days_ago * DAY,
            "control",
            200 if days_ago else latest_checkout_users,
            rate,
        )
        for days_ago, rate in enumerate(reversed(rates))
    ]
    metrics_schema = "users_started_checkout long, checkout_to_purchase_rate_24h double"
    return make_df(
        spark, rows, f"event_day timestamp, variant string, {metrics_schema}"
    )


def test_freshness_threshold_is_inclusive(spark):
    events_df = make_df(spark, [event(NOW, "u", "app_open")])
    freshness_df = monitors.freshness(
        events_df, [NOW - DAY, NOW + DAY, NOW + DAY + SECOND]
    )
    assert [
        status for _, status in collect_sorted_tuples(freshness_df, "as_of", "status")
    ] == ["PASS", "PASS", "FAIL"]
    message = collect_single_row(monitors.freshness_alerts(freshness_df))["message"]
    assert message == "Freshness FAIL: latest event is 24.0h old (threshold 24.0h)"


@pytest.mark.parametrize(
    ("latest", "starters", "messages"),
    [
        (0.5, 200, []),
        (0.625, 200, ["Anomaly MEDIUM: control conversion z=3.00 on 2025-06-30"]),
        (0.75, 200, ["Anomaly HIGH: control conversion z=4.00 on 2025-06-30"]),
        (0.75, 199, []),
    ],
)
def test_anomaly_alerts_use_zscore_severity_and_require_min_sample_size(
    spark, latest, starters, messages
):
    scores_df = monitors.conversion_zscore(
        make_mart_df(spark, [0.125, 0.375, latest], starters), NOW
    )
    assert [
        alert["message"] for alert in collect_dicts(monitors.anomaly_alerts(scores_df))
    ] == messages


def test_alert_details_include_score_row_and_threshold(spark):
    scores_df = monitors.conversion_zscore(
        make_mart_df(spark, [0.125, 0.375, 0.75]), NOW
    )
    assert json.loads(
        collect_single_row(monitors.anomaly_alerts(scores_df))["details"]
    ) == {
        "variant": "control",
        "day": "2025-06-30",
        "users_started_checkout": 200,
        "rate": 0.75,
        "mean_rate": 0.25,
        "std_rate": 0.125,
        "z_score": 4.0,
        "z_threshold": 3.0,
    }


def test_baseline_includes_days_starting_within_lookback_window(spark):
    history_df = make_mart_df(spark, [0.2, 0.3] * 25)
    score_dfs = (
        monitors.conversion_zscore(history_df, as_of) for as_of in (at("30"), NOW)
    )
    assert [collect_single_row(df)["baseline_days"] for df in score_dfs] == [45, 44]


def test_zero_variance_baseline_gives_null_zscore(spark):
    mart_df = make_mart_df(spark, [0.22] * 29 + [0.23]).repartition(4)
    assert collect_sorted_tuples(
        monitors.conversion_zscore(mart_df, NOW), "std_rate", "z_score"
    ) == [(0.0, None)]
    assert set(
        collect_sorted_tuples(monitors.anomaly_backtest(mart_df), "z_score")
    ) == {(None,)}


def test_empty_events_table_raises_one_alert_per_run_id(warehouse):
    CONVERSION.refresh(warehouse)
    for run_id in ("first", "first", "second"):
        run_monitors(warehouse, run_id, NOW)

    alerts = collect_dicts(warehouse.alerts.read().orderBy("run_id"))
    assert [alert["run_id"] for alert in alerts] == ["first", "second"]
    assert len({UUID(alert["alert_id"]) for alert in alerts}) == 2
    assert json.loads(alerts[0]["details"])["lag_hours"] is None
    report = warehouse.reports("first").read_text("monitoring.md")
    assert "no events found in raw.events (threshold 24.0h)" in report
    assert "## Freshness" in report


def test_monitoring_fails_when_mart_is_not_built(warehouse):
    with pytest.raises(FileNotFoundError, match="conversion_daily"):
        run_monitors(warehouse, "run", NOW)
    (run_record,) = collect_dicts(warehouse.runs.read())
    assert (run_record["status"], run_record["started_at"]) == ("FAILED", NOW)
    assert "is not built" in run_record["notes"]


def test_alerts_must_reference_logged_run(spark, warehouse):
    CONVERSION.refresh(warehouse)
    run_monitors(warehouse, "run", NOW)
    runs_before = collect_dicts(warehouse.runs.read())
    run_monitors(warehouse, "run", at("01"))
    assert collect_dicts(warehouse.runs.read()) == runs_before
    assert collect_sorted_tuples(warehouse.runs.read(), "run_id", "status") == [
        ("run", "SUCCESS")
    ]
    with pytest.raises(ValueError, match="logged run"):
        append_alerts(warehouse, warehouse.alerts.read(), "never logged", NOW)
    assert collect_sorted_tuples(warehouse.alerts.read(), "run_id") == [("run",)]


def test_latest_timestamp_is_reported_for_stale_events(spark):
    stale_df = make_df(
        spark, [event("01 12:00", "u", "app_open"), event("02 12:00", "u", "app_open")]
    )
    assert (
        collect_single_row(monitors.freshness(stale_df, [NOW]))["lag_hours"] == 28 * 24
    )
    events_df = stale_df.union(make_df(spark, [event(NOW, "u", "add_to_cart")]))
    triage_df = incidents.incident_triage(
        events_df, NOW, ["app_open", "add_to_cart", "product_view"]
    )
    assert collect_sorted_tuples(
        triage_df, "event_name", "last_event_ts", "is_late", "events_48h"
    ) == [
        ("add_to_cart", NOW, False, 1),
        ("app_open", at("02 12:00"), True, 0),
        ("product_view", None, True, 0),
    ]


def test_outages_require_three_full_hours_and_count_other_events(spark):
    app_opens = [event(f"30 {hour:02}:10", "u", "app_open") for hour in (0, 3, 7, 12)]
    other_events = [
        event(f"30 {hour:02}:59", "u", "debug ping") for hour in (3, 4, 6, 7, 11)
    ]
    assert collect_sorted_tuples(
        incidents.event_outages(
            make_df(spark, app_opens + other_events), at("30 12:30")
        )
    ) == [
        ("app_open", at("30 04:00"), 3, False, 2),
        ("app_open", at("30 08:00"), 4, True, 1),
    ]
