"""Tests for the daily job's quality gate, run logging, crash recovery and CLI."""

import json
from pathlib import Path

import pytest

from eventloom import cli
from eventloom.jobs.daily import run_daily
from eventloom.jobs.drill import simulate_crash_recovery
from eventloom.jobs.published import ACTIVATION, MODELS, read_model
from eventloom.plans.catalog import all_queries
from eventloom.schemas import EVENT_COLUMNS, NAME_FIXES_SCHEMA
from eventloom.sources.inputs import read_events, read_table, table_path
from eventloom.streaming.visits import Visits
from tests.support import (
    assert_same_rows,
    at,
    make_deliveries,
    event,
    make_feed_df,
    make_df,
    collect_single_row,
    run_reference_sql,
    collect_sorted_tuples,
    write_csv,
    write_tables,
)

# Late enough for the events below to be stale.
NOW = at("05 12:00")
EVENTS = [
    event("01 09:00", "a", "app_open"),
    event("01 10:00", "a", "checkout_started"),
    event("01 10:00", "b", "checkout_started", "treatment"),
    event(
        "01 11:00", "b", "purchase_completed", "treatment", order_id="o1", revenue=20
    ),
]


@pytest.fixture
def inbox(tmp_path) -> str:
    write_csv(tmp_path / "inbox/1.csv", EVENTS)
    return str(tmp_path / "inbox")


def test_first_run_creates_warehouse_and_all_reports(spark, warehouse, inbox):
    run = run_daily(warehouse, inbox, NOW)

    run_record = collect_single_row(warehouse.runs.read())
    assert (run_record["status"], run_record["rows_loaded"]) == ("SUCCESS", 4)
    assert run_record["started_at"] < run_record["ended_at"]
    assert run_record["max_event_ts"] == at("01 11:00")
    reports = warehouse.reports(run.run_id)
    assert reports.names() == [
        "decision.md",
        "load.json",
        "monitoring.md",
        "run.json",
    ]
    summary = json.loads(reports.read_text("run.json"))
    assert (summary["alerts"], summary["uplift"], summary["decision"]) == (
        1,
        1.0,
        "SHIP",
    )
    assert collect_sorted_tuples(
        spark.sql("SELECT order_id FROM analytics_fct_orders")
    ) == [("o1",)]


def test_failed_checks_stop_run_before_monitors_and_decision(warehouse, inbox):
    write_csv(Path(inbox, "2.csv"), [event("01 12:00", "a", "AppOpen")])
    assert cli.main(["daily", warehouse.root, inbox, "--as-of", NOW.isoformat()]) == 1

    run_record = collect_single_row(warehouse.runs.read())
    assert run_record["status"] == "FAILED"
    assert "stg_events.event_name accepted_values" in run_record["notes"]
    assert warehouse.reports(run_record["run_id"]).names() == ["load.json"]
    assert warehouse.alerts.read().isEmpty()


def test_unexpected_error_is_logged_and_reraised(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_daily(warehouse, str(tmp_path / "nowhere"), NOW)
    assert collect_sorted_tuples(warehouse.runs.read(), "status", "rows_loaded") == [
        ("FAILED", None)
    ]


def test_recovery_after_two_crashes_matches_uninterrupted_run(
    spark, warehouse, inbox, shop_data
):
    warehouse.runs.attach(table_path(shop_data, "run_log"))
    warehouse.alerts.attach(table_path(shop_data, "alert_log"))
    run = simulate_crash_recovery(spark, warehouse.root, inbox, NOW)

    assert_same_rows(warehouse.events.read().select(*EVENT_COLUMNS), EVENTS)
    for model in MODELS:
        published = read_model(warehouse, model.layer, model.name)
        assert_same_rows(published, model.of_events(make_df(spark, EVENTS)))
    previous_runs = read_table(spark, shop_data, "run_log")
    previous_alerts = read_table(spark, shop_data, "alert_log")
    assert previous_runs.exceptAll(warehouse.runs.read()).isEmpty()
    new_runs = warehouse.runs.read().exceptAll(previous_runs)
    assert collect_sorted_tuples(new_runs, "status") == [
        ("RUNNING",),
        ("RUNNING",),
        ("SUCCESS",),
    ]
    assert collect_sorted_tuples(
        warehouse.alerts.read().exceptAll(previous_alerts), "run_id"
    ) == [(run.run_id,)]


def test_cli_runs_pipeline_steps_individually(
    spark, warehouse, inbox, tmp_path, capsys
):
    def run_cli(command, *args):
        assert cli.main([command, warehouse.root, *map(str, args)]) == 0
        return capsys.readouterr().out

    make_df(spark, EVENTS[:1]).write.parquet(str(tmp_path / "history"))
    late_event = event(
        "01 10:30", "a", "purchase_completed", order_id="replayed", revenue=20
    )
    make_feed_df(spark, [late_event]).write.parquet(str(tmp_path / "feed"))

    run_cli("attach", tmp_path / "history")
    assert '"rows_inserted": 3' in run_cli("load", inbox)
    assert "retention_cohort" in run_cli("build")
    assert "No alerts." in run_cli(
        "monitor", "--as-of", "2025-06-05", "--freshness-hours", 100
    )
    assert "**SHIP**" in run_cli("decide")
    assert run_cli("backfill", tmp_path / "feed") == "1 events added\n"
    assert "**DO_NOT_SHIP**" in run_cli("decide")
    assert "replayed" in run_cli("sql", "SELECT order_id FROM analytics_fct_orders")
    assert "export-000001" in run_cli("export", tmp_path / "exports")
    (unused_path,) = run_cli("unused").split()
    assert "analytics/ship_decision/batch=000001" in unused_path


def test_cli_runs_streams_and_repairs(spark, warehouse, inbox, tmp_path, capsys):
    write_csv(Path(inbox, "2.csv"), [event("01 12:00", "a", "AppOpen")])
    make_df(spark, EVENTS).write.parquet(str(tmp_path / "arrivals"))
    make_df(spark, [("AppOpen", "app_open")], NAME_FIXES_SCHEMA).write.parquet(
        str(tmp_path / "fixes")
    )

    cli.main(["stream", warehouse.root, inbox, "csv"])
    cli.main(["stream", warehouse.root, str(tmp_path / "arrivals"), "visits"])
    assert (warehouse.events.read().count(), Visits().read(warehouse).count()) == (5, 4)
    cli.main(["quarantine", warehouse.root])
    assert "unknown_name" in capsys.readouterr().out
    cli.main(["fix-names", warehouse.root, str(tmp_path / "fixes")])
    assert "app_open" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("repair", "openers", "set_aside"), [("fix-names", 3, 0), ("quarantine", 1, 2)]
)
def test_repair_unblocks_quality_gate_and_applies_to_later_events(
    spark, warehouse, inbox, tmp_path, repair, openers, set_aside
):
    misnamed_events = [event("01 12:00", user, "AppOpen") for user in ("c", "d")]
    make_df(spark, [("AppOpen", "app_open")], NAME_FIXES_SCHEMA).write.parquet(
        str(tmp_path / "fixes")
    )
    daily_args = ["daily", warehouse.root, inbox, "--incremental"]
    write_csv(Path(inbox, "2.csv"), misnamed_events[:1])
    assert cli.main(daily_args) == 1
    cli.main(
        [repair, warehouse.root, *[str(tmp_path / "fixes")] * (repair == "fix-names")]
    )
    write_csv(Path(inbox, "3.csv"), misnamed_events[1:])
    assert cli.main(daily_args) == 0

    assert collect_sorted_tuples(ACTIVATION.read(warehouse), "users_opened") == [
        (openers,)
    ]
    assert warehouse.quarantine.read().count() == set_aside
    assert_same_rows(
        warehouse.events.read().select(*EVENT_COLUMNS), EVENTS + misnamed_events
    )


def test_repair_and_rerun_reports_failed_repaired_and_backfilled_runs(spark, tmp_path):
    order = {"order_id": "o2", "revenue": 5}
    late_events = [
        event("01 10:30", "a", "Purchase", **order),
        event(
            "01 10:45", "b", "purchase_completed", "treatment", order_id="o1", revenue=7
        ),
    ]
    raw_events = [
        *EVENTS,
        event("01 10:00", "c", "Checkout"),
        event("01 12:00", "a", "debug_ping"),
    ]
    tables = {
        "raw_events": raw_events,
        "event_feed": make_deliveries([*late_events, raw_events[-1]]),
        "name_fixes": [
            ("Checkout", "checkout_started"),
            ("Purchase", "purchase_completed"),
        ],
    }
    assert collect_sorted_tuples(
        all_queries()["repair_and_rerun"](spark, write_tables(tmp_path, tables))
    ) == [
        (1, "FAILED", 6, 0, 0, 1, 2, 1, 20, None, None),
        (2, "SUCCESS", 6, 1, 1, 0, 3, 1, 20, 1.0, "SHIP"),
        (3, "SUCCESS", 8, 2, 2, 0, 3, 2, 12, 0.5, "DO_NOT_SHIP"),
    ]


def test_queries_read_published_mart_unless_stale(spark, warehouse, inbox, capsys):
    def get_input_files():
        return " ".join(
            all_queries()["conversion_trend"](spark, warehouse.root, NOW).inputFiles()
        )

    run_daily(warehouse, inbox, NOW)
    cli.main(["load", warehouse.root, inbox])
    assert (
        "analytics/conversion_daily" in get_input_files()
        and "raw/events" not in get_input_files()
    )
    warehouse.events.append(
        make_df(spark, [event("01 10:00", "c", "checkout_started")])
    )
    assert "raw/events" in get_input_files()
    cli.main(["answer", warehouse.root, "variant_coverage", "--as-of", NOW.isoformat()])
    assert capsys.readouterr().out.count("true") == 3


def test_warehouse_queries_match_reference_sql(spark, warehouse, awkward_data):
    warehouse.events.append(read_events(spark, awkward_data))
    warehouse.runs.attach(table_path(awkward_data, "run_log"))
    warehouse.alerts.attach(table_path(awkward_data, "alert_log"))
    for name in ("stg_events", "yesterday_pulse", "incident_triage", "run_coverage"):
        assert_same_rows(
            all_queries()[name](spark, warehouse.root),
            run_reference_sql(name, awkward_data),
        )


def test_attach_rejects_table_missing_event_columns(warehouse, shop_data):
    with pytest.raises(ValueError, match="event_id"):
        cli.main(["attach", warehouse.root, table_path(shop_data, "run_log")])
    assert warehouse.events.version() == 0


def test_cli_lists_and_runs_queries(spark, shop_data, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    output = str(tmp_path / "result")
    options = ["--as-of", "2025-06-29", "--promo-id", "WELCOME_KIT", "--output", output]
    cli.main(["query", "promo_performance", shop_data, *options])
    assert set(collect_sorted_tuples(spark.read.parquet(output), "promo_id")) == {
        ("WELCOME_KIT",)
    }
