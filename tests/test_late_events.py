"""Tests for late-event corrections and mid-batch crash recovery in refreshes and streams."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from eventloom.jobs.build import build_models
from eventloom.jobs.published import BUYERS, MODELS, RETENTION
from eventloom.plans.snapshot import AS_OF
from eventloom.schemas import EVENTS_SCHEMA, FEED_SCHEMA
from eventloom.sources.inputs import read_events
from eventloom.sources.tables import DailyTable
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming import ingest
from eventloom.streaming.checkouts import Conversion, UnconvertedCheckouts
from eventloom.streaming.counts import Activation
from eventloom.streaming.runner import watch_parquet
from eventloom.streaming.visits import Visits
from tests.support import (
    assert_same_rows,
    at,
    make_deliveries,
    event,
    make_df,
    run_reference_sql,
    fail_before_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Return a helper that appends source rows and runs a stream until all are processed."""

    def run(start_query, rows, schema=EVENTS_SCHEMA, crash_at=None):
        source_dir = str(tmp_path / "arrivals")
        make_df(spark, rows, schema).write.mode("append").parquet(source_dir)
        if crash_at:
            failing_warehouse = Warehouse(
                spark, warehouse.root, fail_before_commit(crash_at)
            )
            with pytest.raises(StreamingQueryException, match="stopped at"):
                start_query(
                    failing_warehouse, watch_parquet(spark, source_dir, schema)
                ).awaitTermination()
        reopened_warehouse = Warehouse(spark, warehouse.root)
        start_query(
            reopened_warehouse, watch_parquet(spark, source_dir, schema)
        ).awaitTermination()

    return run


def test_late_app_open_reassigns_user_and_removes_empty_cohort(spark, warehouse):
    def append_and_refresh(*events):
        warehouse.events.append(make_df(spark, events))
        return collect_sorted_tuples(
            RETENTION.refresh(warehouse), "cohort_day", "users_retained_d7"
        )

    assert append_and_refresh(event("08 10:00", "u", "app_open")) == [
        (date(2025, 6, 8), 0)
    ]
    assert append_and_refresh(event("01 10:00", "u", "app_open")) == [
        (date(2025, 6, 1), 1)
    ]
    assert append_and_refresh() == [(date(2025, 6, 1), 1)]


def test_incremental_builds_match_full_rebuild(spark, warehouse, awkward_data):
    events = read_events(spark, awkward_data)
    for batch in range(3):
        warehouse.events.append(events.where(pmod(F.hash("event_id"), lit(3)) == batch))
        build = build_models(warehouse, AS_OF, incremental=batch > 0)
    for model in MODELS:
        assert_same_rows(
            model.read(warehouse), run_reference_sql(model.name, awkward_data)
        )
    assert_same_rows(build.summary(), run_reference_sql("build_models", awkward_data))


def test_refresh_processes_multiple_appends_exactly_once(spark, warehouse):
    BUYERS.refresh(warehouse)
    for day in ("03", "02"):
        order = event(day, "u", "purchase_completed", order_id="o", revenue=5)
        warehouse.events.append(make_df(spark, [order]))
    for _ in range(2):
        assert collect_sorted_tuples(BUYERS.refresh(warehouse)) == [
            ("u", at("02"), 2, Decimal(10), 2)
        ]


def test_late_first_purchase_retracts_streamed_conversion(warehouse, send):
    view = Conversion()

    def send_and_get_counts(row, crash_at=None):
        send(view.start, [row], crash_at=crash_at)
        return collect_sorted_tuples(
            view.read(warehouse), "users_started_checkout", "users_purchased_24h"
        )

    assert send_and_get_counts(event("05 11:00", "u", "purchase_completed")) == []
    checkout = event("05 10:00", "u", "checkout_started")
    assert send_and_get_counts(checkout, crash_at="live/conversion_daily") == [(1, 1)]
    assert send_and_get_counts(event("01 10:00", "u", "purchase_completed")) == [(1, 0)]


def test_late_event_merges_two_visits(warehouse, send):
    view = Visits()
    hours = ("10", "11")
    send(
        view.start,
        [event(f"05 {hour}:00", "u", "app_open", session_id=hour) for hour in hours],
    )
    assert view.read(warehouse).count() == 2
    send(view.start, [event("05 10:30", "u", "purchase_completed", session_id="10")])
    assert collect_sorted_tuples(view.read(warehouse)) == [
        ("u", at("05 10:00"), at("05 11:00"), 3, 2, 1)
    ]


def test_multi_day_visit_counts_each_session_once(spark, warehouse):
    timestamps = [at("04 23:45") + step * timedelta(minutes=30) for step in range(100)]
    events = [
        event(ts, "u", "app_open", session_id=str(n % 3))
        for n, ts in enumerate(timestamps)
    ]
    view = Visits()
    view.apply(warehouse, make_df(spark, events[:70] + events[71:]), "with a hole")
    assert collect_sorted_tuples(view.read(warehouse), "events", "session_ids") == [
        (29, 3),
        (70, 3),
    ]
    view.apply(warehouse, make_df(spark, events[70:71]), "the missing event")
    assert collect_sorted_tuples(view.read(warehouse)) == [
        ("u", timestamps[0], timestamps[-1], 100, 3, 0)
    ]


@pytest.mark.parametrize(
    ("live", "reached"),
    [
        (Activation(), {20}),
        (Visits(), {20}),
        (Conversion(), {20}),
        (UnconvertedCheckouts(), {19, 20, 21}),
    ],
)
def test_small_batch_scans_only_affected_partitions(
    spark, warehouse, monkeypatch, live, reached
):
    def make_funnel_df(timestamps):
        user_by_event = {
            "app_open": "guest",
            "checkout_started": "guest",
            "purchase_completed": "buyer",
        }
        return make_df(
            spark,
            [
                event(ts, user_by_event[name], name)
                for ts in timestamps
                for name in user_by_event
            ],
        )

    history_timestamps = [
        at("01") + step * timedelta(minutes=20) for step in range(72 * 29)
    ]
    for batch in range(3):
        live.apply(
            warehouse,
            make_funnel_df(
                history_timestamps[batch::2] if batch < 2 else [at("20 09:00")]
            ),
            str(batch),
        )
    scanned_files = []
    original_scan = DailyTable._scan

    def scan_spy(table, commits):
        df = original_scan(table, commits)
        scanned_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(DailyTable, "_scan", scan_spy)
    live.apply(warehouse, make_funnel_df([at("20 10:05")]), "small")
    assert {
        int(day) for day in re.findall(r"day=2025-06-(\d\d)", " ".join(scanned_files))
    } == reached


def test_activation_state_is_deduplicated_by_user(spark, warehouse):
    for batch in "abc":
        opens = [event(f"05 10:{minute:02d}", "u", "app_open") for minute in range(60)]
        Activation().apply(warehouse, make_df(spark, opens), batch)
    assert spark.read.parquet(f"{warehouse.root}/state/activation_daily").count() == 1


def test_expired_checkout_is_abandoned_unless_purchased_within_window(warehouse, send):
    def get_abandoned(as_of):
        return collect_sorted_tuples(
            UnconvertedCheckouts().abandoned(warehouse, at(as_of)), "user_id"
        )

    start_query = UnconvertedCheckouts().start
    send(
        start_query,
        [event("05 10:00", user, "checkout_started") for user in ("slow", "too slow")],
    )
    assert (get_abandoned("06 09:59"), get_abandoned("06 10:00")) == (
        [],
        [("slow",), ("too slow",)],
    )
    purchases = [("06 09:59", "slow"), ("06 10:00", "too slow")]
    send(start_query, [event(ts, user, "purchase_completed") for ts, user in purchases])
    assert get_abandoned("20 00:00") == [("too slow",)]


def test_user_is_counted_once_across_batches_and_crash_recovery(warehouse, send):
    send(Activation().start, [event("05 10:00", "u", "app_open")])
    second_batch = [event("05 09:00", user, "app_open") for user in ("u", "v")]
    send(Activation().start, second_batch, crash_at="live/activation_daily")
    mart = Activation().read(warehouse)
    assert collect_sorted_tuples(mart) == [(at("05"), "control", 2, 0, 0.0)]


@pytest.mark.parametrize(
    "crash_at", ["raw/events", "raw/invalid_deliveries", "analytics/buyers"]
)
def test_crash_between_batch_writes_causes_no_data_loss_or_duplicates(
    warehouse, send, crash_at
):
    order = event("05 10:00", "u", "purchase_completed", order_id="o", revenue=5)
    BUYERS.refresh(warehouse)
    feed = make_deliveries([order, order, order | {"user_id": None}])
    send(ingest.start_buyer_totals, feed, FEED_SCHEMA, crash_at)
    assert collect_sorted_tuples(
        BUYERS.read(warehouse), "orders_count", "total_revenue"
    ) == [(1, 5)]
    assert collect_sorted_tuples(warehouse.events.read(), "delivery_id") == [(1,)]
    assert collect_sorted_tuples(warehouse.invalid_deliveries.read(), "reason") == [
        ("missing_user_id",)
    ]


def test_new_stream_is_not_treated_as_replay_of_another(warehouse, send):
    send(
        ingest.start_feed_ingest,
        make_deliveries([event("05 10:00", "u", "app_open")]),
        FEED_SCHEMA,
    )
    send(
        ingest.start_buyer_totals,
        make_deliveries([event("05 10:00", "v", "app_open")], 2),
        FEED_SCHEMA,
    )
    assert collect_sorted_tuples(warehouse.events.read(), "user_id") == [("u",), ("v",)]


def test_stream_stays_active_with_processing_time_trigger(spark, warehouse, tmp_path):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    view = Conversion()
    make_df(spark, [event("05 10:00", "u", "checkout_started")]).write.parquet(
        str(tmp_path / "a")
    )
    stream = watch_parquet(spark, str(source_dir), EVENTS_SCHEMA)
    query = view.start(warehouse, stream, every="100 milliseconds")
    try:
        (tmp_path / "a").rename(source_dir / "a")
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
        assert view.read(warehouse).count() == 1
    finally:
        query.stop()
