"""Tests that skew-aware operators return the same results as their naive equivalents."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    create_map,
    lag,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from eventloom.operators import identity, joins, journeys, timeline
from eventloom.operators.percentiles import exact_percentiles
from eventloom.plans.catalog import all_queries
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    session_settings,
    run_reference_sql,
    collect_sorted_tuples,
    make_uuid,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MARKERS_SCHEMA = "user_id string, event_ts timestamp, event_id string"


def generate_skewed_markers(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "warm", f"u{rng.randrange(40)}"]),
            at("01") + timedelta(minutes=rng.randrange(60) * rng.choice([1, 10, 300])),
            make_uuid(rng.getrandbits(128)),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    key = when(col("id") < 4000, 7).when(col("id") < 9000, col("id"))
    return spark.range(12_000).withColumn("key", key)


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    hot_key_hashes = (
        skewed.where("key = 7 OR key IS NULL").select(xxhash64("key")).distinct()
    )
    assert joins.find_hot_keys(skewed, "key") == [
        key_hash for (key_hash,) in collect_sorted_tuples(hot_key_hashes)
    ]
    assert joins.find_hot_keys(skewed.limit(0), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark, [(7, "a"), (7, "b"), (5000, "c"), (None, "d")], "key long, tag string"
    )
    salted_df = joins.salted_join(skewed, lookup_df, "key", how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_supports_map_columns(spark, skewed):
    tagged_df = skewed.withColumn("tags", create_map("id", "key"))
    assert (
        joins.salted_join(tagged_df, make_df(spark, [(7,)], "key long"), "key").count()
        == 4000
    )


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    settings = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    with session_settings(df.sparkSession, settings):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    joined_df = joins.salted_join(skewed, spark.range(9000).toDF("key"), "key", "left")
    assert largest_partition_share(joined_df) < 1 / 4


def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(5000, numPartitions=200).select(
        least("id", lit(0)).alias("key")
    )
    assert (
        largest_partition_share(
            joins.salted_join(duplicates_df, spark.range(9).toDF("key"), "key")
        )
        < 1 / 3
    )


def test_as_of_join_distributes_rows_with_identical_timestamps(spark):
    burst_df = make_df(
        spark, [("hot", at("01"), make_uuid(n)) for n in range(3000)], MARKERS_SCHEMA
    )
    assert (
        largest_partition_share(
            timeline.as_of_join(burst_df, burst_df, "user_id", "found")
        )
        < 1 / 3
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("burst_size", [3, 1000])
def test_as_of_join_matches_brute_force_search(spark, monkeypatch, burst_size, forward):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", burst_size)
    left_rows = generate_skewed_markers(1, 500)
    right_rows = generate_skewed_markers(2, 200)

    def find_nearest_id(user, left_ts):
        candidates = [
            (ts, event_id)
            for right_user, ts, event_id in right_rows
            if right_user == user and (ts >= left_ts if forward else ts <= left_ts)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined_df = timeline.as_of_join(
        make_df(spark, left_rows, MARKERS_SCHEMA),
        make_df(spark, right_rows, MARKERS_SCHEMA),
        "user_id",
        "found",
        forward,
    )
    expected = sorted(
        (event_id, find_nearest_id(user, ts)) for user, ts, event_id in left_rows
    )
    assert (
        collect_sorted_tuples(
            joined_df, "event_id", col("found.event_id").alias("found")
        )
        == expected
    )


def test_with_previous_matches_window_lag(spark):
    df = make_df(spark, generate_skewed_markers(3, 800), MARKERS_SCHEMA)
    value = when(col("event_id") > "4", col("event_id"))
    user_window = Window.partitionBy("user_id").orderBy("event_ts", "event_id")
    assert_same_rows(
        timeline.with_previous(df, ["user_id"], value, "previous"),
        df.withColumn("previous", lag(value).over(user_window)),
    )


def test_duplicates_with_identical_timestamps_link_to_previous_event(spark):
    ids = sorted(event_id for _, _, event_id in generate_skewed_markers(4, 3000))
    burst = [
        event("01 09:59:59.5", "u", "app_open", event_id=event_id) for event_id in ids
    ]
    next_event = event("01 10:00:00.5", "u", "app_open", event_id=make_uuid(0))
    duplicates_df = journeys.find_double_fired_events(
        make_df(spark, [*burst, next_event])
    )
    expected = sorted(zip([*ids[1:], make_uuid(0)], ids, strict=True))
    assert (
        collect_sorted_tuples(duplicates_df, "event_id", "previous_event_id")
        == expected
    )


def test_exact_percentiles_match_sort_based_reference(spark):
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(700)
        ],
        "ties": [rng.choice([-1, 0, 2**20]) for _ in range(100)],
        "single": [5],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    percentiles = (1, 50, 99, 100)
    result_df = exact_percentiles(
        make_df(spark, rows, "g string, v long"), "g", "v", percentiles
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (
            group,
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ],
        )
        for group, values in groups.items()
    )


def test_identity_resolution_handles_long_chains_and_high_degree_nodes(spark):
    chain = [f"chain_{n:03}" for n in range(150)]
    random.Random(6).shuffle(chain)
    edges = [
        (user, f"link_{n + offset}")
        for n, user in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(f"crowd_{n:04}", "kiosk") for n in range(1500)]
    edges += [
        (user, f"own_{n}")
        for n in range(1200)
        for user in ("z_guest", f"member_{n:04}")
    ]
    edges += [("alone", ""), ("apart", "")]
    events = [event("01 10:00", user, "app_open", session_id=s) for user, s in edges]
    groups = identity.linked_user_ids(make_df(spark, events)).groupBy(
        "person_id", "linked_ids"
    )
    assert collect_sorted_tuples(groups.count()) == [
        ("alone", 1, 1),
        ("apart", 1, 1),
        ("chain_000", 150, 150),
        ("crowd_0000", 1500, 1500),
        ("member_0000", 1201, 1201),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "append_new_events",
        "backfill_replay",
        "load_audit",
        "promo_campaign_attribution",
        "remap_event_names",
        "run_coverage",
        "tracking_violations",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 20)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            all_queries()[name](spark, awkward_data),
            run_reference_sql(name, awkward_data),
        )
