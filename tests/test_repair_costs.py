"""Tests that repairs limit scans and shuffles of the events table. Invalid events are synthetic."""

from pyspark.sql.functions import col, spark_partition_id

from eventloom.jobs.published import read_repaired_events
from eventloom.operators import joins
from eventloom.operators.model_checks import with_quarantine_reason
from eventloom.sources.scratch import materialize
from tests.support import at, event, make_df, session_settings, collect_sorted_tuples


def test_selecting_invalid_events_does_not_rescan_source(spark):
    rows = [
        event("01 10:00", "a", "app_open"),
        event("01 10:00", "b", "Purchase", order_id="o", revenue=1),
        event("01 11:00", "c", "purchase_completed", order_id="o", revenue=1),
        event("01 12:00", "d", "purchase_completed", order_id="o", revenue=1),
    ]
    events_df = materialize(make_df(spark, rows), "events")
    checked_df = with_quarantine_reason(events_df, at("02 10:00"))
    reasons = dict(collect_sorted_tuples(checked_df, "user_id", "reason"))
    assert reasons == {"a": None, "b": "unknown_name", "c": None, "d": "repeated_order"}
    invalid_df = checked_df.where(col("reason").isNotNull())
    assert set(invalid_df.inputFiles()).isdisjoint(events_df.inputFiles())


def test_valid_events_are_not_shuffled_when_quarantine_exceeds_broadcast_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    rows = [event("01 10:00", f"u{n}", "app_open") for n in range(200)]
    warehouse.events.append(make_df(spark, rows))
    warehouse.quarantine.replace(make_df(spark, rows[:20]))
    force_shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, force_shuffle_conf):
        partition_by_event_id = dict(
            collect_sorted_tuples(
                read_repaired_events(warehouse).select("event_id", spark_partition_id())
            )
        )
    assert set(partition_by_event_id) == {row["event_id"] for row in rows[20:]}
    assert len(set(partition_by_event_id.values())) == 1


def test_anti_join_handles_bitmap_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "BITMAP_WORDS", 2)
    left_df = make_df(spark, [(n,) for n in (*range(300), 299, None)], "id long")
    right_df = make_df(spark, [(n,) for n in (*range(100), 0, None)], "id long")
    expected_df = left_df.join(right_df, "id", "left_anti")
    assert collect_sorted_tuples(
        joins.anti_join(left_df, right_df, "id")
    ) == collect_sorted_tuples(expected_df)
