"""Tests for the physical plan properties that keep queries efficient on a large cluster."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    format_string,
    greatest,
    lit,
    spark_partition_id,
)

from eventloom.operators import marts, models, sketches
from eventloom.operators.periods import filter_since
from eventloom.plans.catalog import all_queries
from eventloom.sources.inputs import read_events
from tests.support import at, event, make_df, session_settings, collect_sorted_tuples

ANALYSIS_MODULES = {
    f"eventloom.plans.{topic}"
    for topic in ("models", "experiments", "monitoring", "quality", "diagnostics")
}


def get_physical_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, shop_data):
    return lambda name: get_physical_plan(all_queries()[name](spark, shop_data))


@pytest.fixture
def all_plans(spark, shop_data, monkeypatch):
    """Capture physical plans for a query's result and its intermediate writes and collects."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: captured_plans.append(get_physical_plan(df)) or action(df)

    monkeypatch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return lambda name: "\n".join(
        [get_physical_plan(all_queries()[name](spark, shop_data)), *captured_plans]
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in all_queries().items()
        if query.__module__ in ANALYSIS_MODULES
    ],
)
def test_analysis_queries_avoid_cross_joins_and_python_udfs(all_plans, name):
    expensive_operators = set(
        re.findall(r"CartesianProduct|NestedLoopJoin|\w+EvalPython", all_plans(name))
    )
    # trimmed_aov is allowed a UDF: it passes one bounded histogram per variant to NumPy.
    assert expensive_operators <= (
        {"ArrowEvalPython"} if name == "trimmed_aov" else set()
    )


def test_quality_suite_aggregates_users_once(all_plans):
    assert (
        len(re.findall(r"partial_min\(first_event_ts", all_plans("quality_suite"))) == 1
    )


def test_feed_lateness_scans_feed_once(all_plans):
    assert all_plans("feed_lateness").count("event_feed.parquet") == 1


def test_promo_overlap_distributes_pairs_across_partitions(spark):
    promo_id = col("id") % 500
    user_id = col("id") % 500 + floor(col("id") / 500)
    events_df = spark.range(5000).select(
        user_id.cast("string").alias("user_id"),
        format_string('{"promo_id":"%03d"}', promo_id).alias("properties"),
    )
    pairs_df = sketches.approx_promo_overlap(events_df).withColumn(
        "task", spark_partition_id()
    )
    assert "SinglePartition" not in get_physical_plan(pairs_df)
    expected_overlap = greatest(
        10 - (col("promo_b").cast("int") - col("promo_a").cast("int")), lit(0)
    )
    is_correct = (col("users_both") == expected_overlap) & (
        col("users_either") == 20 - expected_overlap
    )
    partition_counts = [
        count
        for _, count in collect_sorted_tuples(
            pairs_df.groupBy("task").agg(count_if(is_correct))
        )
    ]
    assert (
        sum(partition_counts) == 500 * 499 // 2
        and max(partition_counts) < sum(partition_counts) / 8
    )


@pytest.mark.parametrize(
    "mart", [marts.activation_daily, marts.conversion_daily, marts.retention_cohort]
)
def test_marts_scan_once_with_predicate_pushdown_and_column_pruning(
    spark, shop_data, mart
):
    physical_plan = get_physical_plan(
        mart(models.stg_events(read_events(spark, shop_data)))
    )
    assert physical_plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[[^\]]*event_name", physical_plan)
    assert "properties" not in physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_users",
        "check_relationships",
        "funnel_stage_rates",
        "ordered_funnel",
        "user_level_uplift",
    ],
)
def test_unused_properties_column_is_pruned(plan, name):
    assert "properties" not in plan(name)


@pytest.mark.parametrize(
    "name", ["stg_events", "fct_orders", "promo_performance", "top_products"]
)
def test_properties_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(StructField(objects") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("stg_events", 0), ("fct_orders", 0), ("stg_users", 1), ("session_facts", 1)],
)
def test_models_avoid_unnecessary_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange") == shuffles


def test_top_products_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*10, Partial", plan("top_products"))


def test_lookback_filter_prunes_partitions(spark, warehouse):
    warehouse.events.append(
        make_df(spark, [event(day, "u", "app_open") for day in ("01", "20")])
    )
    recent_df = filter_since(warehouse.events.read(), at("19 12:00"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2025-06-19",
        get_physical_plan(recent_df),
    )
    assert recent_df.count() == 1


@pytest.mark.parametrize("name", ["daily_kpis", "yesterday_pulse"])
def test_kpis_read_properties_only_from_recent_partitions(spark, warehouse, name):
    warehouse.events.append(
        make_df(spark, [event(day, "u", "app_open") for day in ("01", "28")])
    )
    physical_plan = get_physical_plan(all_queries()[name](spark, warehouse.root))
    (scan,) = re.findall("FileScan.*properties.*", physical_plan)
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2025-06-2", scan)


@pytest.mark.parametrize("size", [1, 10**10])
def test_deduplication_does_not_shuffle_or_sort_stored_ids(spark, warehouse, size):
    warehouse.events.append(make_df(spark, [event("01", "u", "app_open")]))
    batch_df = spark.range(size).select(col("id").cast("string").alias("event_id"))
    physical_plan = get_physical_plan(
        warehouse.known_ids(warehouse.events).unknown(batch_df)
    )
    exchange_inputs = re.findall(
        r"Exchange.*\n(?:.*(?:Project|Filter).*\n)*\W*(\w+)", physical_plan
    )
    assert set(exchange_inputs) == {"Range"}
    assert "Bucketed: true" in physical_plan and "Sort" not in physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "behaviour_segments",
        "linked_user_ids",
        "return_model",
        "trimmed_aov",
        "upsert_users",
    ],
)
def test_multistep_queries_materialize_to_files_instead_of_caching(spark, plan, name):
    assert not re.search("InMemoryTableScan|ExistingRDD", plan(name))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
