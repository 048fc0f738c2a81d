"""Tests that estimates stay within error bounds and iterative results match brute-force references."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from statistics import mean, pvariance

import numpy as np
import pytest
from pytest import approx

from eventloom.functions.clock import DAY
from eventloom.operators import attribution, bootstrap, sketches, trimming
from eventloom.plans import diagnostics, experiments, models, quality
from tests.support import (
    assert_same_rows,
    event,
    make_df,
    collect_single_row,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)

VARIANTS = ("control", "treatment")
PRICED_ORDERS_SQL = "SELECT * FROM result WHERE revenue IS NOT NULL AND variant IN ('control', 'treatment')"
ORDERS_SCHEMA = (
    "experiment_key string, variant string, user_id string, revenue decimal(18,6)"
)


@pytest.fixture(params=["large_shop_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def group_values(rows, key_columns, value_column):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in key_columns)].append(row[value_column])
    return groups


def revenues_by_variant(data_dir):
    orders = run_reference_sql(
        "fct_orders", data_dir, f"{PRICED_ORDERS_SQL} AND experiment_key <> ''"
    )
    return group_values(orders, ("experiment_key", "variant"), "revenue")


def test_active_user_estimates_are_within_five_percent(spark, data):
    rows = run_reference_sql(
        "labelled_events", data, "SELECT DISTINCT day, variant, user_id FROM result"
    )
    users = group_values(rows, ("day", "variant"), "user_id")
    estimates = collect_sorted_tuples(models.approx_active_users(spark, data))
    assert [row[:2] for row in estimates] == sorted(users)
    for day, variant, *counts in estimates:
        for window_days, estimate in zip((1, 7, 28), counts, strict=True):
            exact = set().union(
                *[users[day - offset * DAY, variant] for offset in range(window_days)]
            )
            assert estimate == approx(len(exact), rel=0.05)


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, data):
    revenues = revenues_by_variant(data)
    rows = collect_sorted_tuples(experiments.approx_order_value_quantiles(spark, data))
    assert len(rows) == 6 * len(revenues)
    for key, variant, percentile, order_count, revenue in rows:
        amounts = revenues[key, variant]
        assert order_count == len(amounts) and revenue in amounts
        assert (
            100 * sum(amount < revenue for amount in amounts)
            <= (percentile + 1) * order_count
        )
        assert (
            100 * sum(amount <= revenue for amount in amounts)
            >= (percentile - 1) * order_count
        )


def test_heavy_keys_include_all_heavy_hitters_and_exclude_infrequent_values(
    spark, data
):
    result = collect_sorted_tuples(quality.approx_heavy_keys(spark, data))
    events = run_reference_sql(
        "typed_events", data, "SELECT user_id, product_id, utm_campaign FROM result"
    )
    for key in ("user_id", "product_id", "utm_campaign"):
        exact = Counter(row[key] for row in events if row[key] is not None)
        estimates = {
            value: (count, total)
            for column, value, count, total in result
            if column == key
        }
        row_count = exact.total()
        assert {
            value for value, count in exact.items() if count >= 0.005 * row_count
        } <= set(estimates)
        for value, (count, total) in estimates.items():
            assert total == row_count and exact[value] >= 0.004 * row_count
            assert count == approx(exact[value], abs=0.001 * row_count)


def test_promotion_overlaps_are_within_three_percent(spark, data):
    promo_users_sql = (
        "SELECT DISTINCT promo_id, user_id FROM result WHERE promo_id IS NOT NULL"
    )
    audiences = group_values(
        run_reference_sql("typed_events", data, promo_users_sql),
        ["promo_id"],
        "user_id",
    )
    rows = collect_sorted_tuples(diagnostics.approx_promo_overlap(spark, data))
    assert [row[:2] for row in rows] == [
        a + b for a, b in combinations(sorted(audiences), 2)
    ]
    for promo_a, promo_b, *sizes, overlap in rows:
        a, b = set(audiences[promo_a,]), set(audiences[promo_b,])
        assert sizes == approx([len(a), len(b), len(a | b)], rel=0.03)
        assert overlap == approx(len(a & b), abs=0.03 * len(a | b))


def test_overlaps_stay_accurate_when_audiences_exceed_sketch_capacity(spark):
    def make_audience_df(promo_id, start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS user_id", f"""'{{"promo_id":"{promo_id}"}}' AS properties"""
        )

    events = make_audience_df("A", 0, 400_000).union(
        make_audience_df("B", 300_000, 600_000)
    )
    ((_, _, *sizes),) = collect_sorted_tuples(sketches.approx_promo_overlap(events))
    assert sizes == approx([400_000, 300_000, 600_000, 100_000], rel=0.03)


def test_estimates_stay_accurate_when_merging_full_sketches_across_partitions(spark):
    row_count = 2_000_000
    user_id_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(row_count, numPartitions=40).selectExpr(
        f"{user_id_expr} AS user_id",
        "timestamp_seconds(0) AS event_ts",
        "'k' AS experiment_key",
        "'control' AS variant",
        "cast(id AS decimal(18,6)) AS revenue",
    )
    assert collect_sorted_tuples(sketches.approx_heavy_keys(df, ["user_id"])) == [
        ("user_id", "heavy", approx(row_count / 200, abs=row_count / 1000), row_count)
    ]
    expected_users = row_count * (1 - 1 / 200 - 1 / 260)
    assert collect_single_row(sketches.approx_active_users(df))["users_28d"] == approx(
        expected_users, rel=0.02
    )
    for row in collect_dicts(sketches.approx_order_value_quantiles(df)):
        assert 100 * float(row["revenue"]) / row_count == approx(
            row["percentile"], abs=0.3
        )


def test_bootstrap_matches_buyer_level_resampling_and_is_deterministic(
    spark, shop_data
):
    totals = defaultdict(lambda: np.zeros((2, 2)))
    for order in run_reference_sql("fct_orders", shop_data, PRICED_ORDERS_SQL):
        totals[order["user_id"]][VARIANTS.index(order["variant"])] += (
            float(order["revenue"]),
            1,
        )
    buyers = np.array([totals[user] for user in sorted(totals)])
    unit_weights = np.ones(len(buyers))
    resample_weights = np.random.default_rng(0).multinomial(
        len(buyers), unit_weights / len(buyers), 20_000
    )
    sums = np.tensordot(np.vstack([unit_weights, resample_weights]), buyers, 1)
    aov = sums[..., 0] / sums[..., 1]
    observed, *changes = aov[:, 1] / aov[:, 0] - 1

    result = collect_single_row(experiments.bootstrap_aov_guardrail(spark, shop_data))

    assert (result["buyers"], result["aov_change"]) == (len(buyers), approx(observed))
    assert 0.005 < np.mean(np.less(changes, result["ci_low"])) < 0.05
    assert 0.95 < np.mean(np.less(changes, result["ci_high"])) < 0.995
    assert result["breach_probability"] == approx(
        np.mean(np.less(changes, -0.02)), abs=0.06
    )
    repartitioned_df = experiments.fct_orders(spark, shop_data).repartition(3)
    assert (
        collect_single_row(bootstrap.bootstrap_aov_guardrail(repartitioned_df))
        == result
    )


def test_bootstrap_returns_nulls_when_variant_is_missing(spark):
    orders = make_df(spark, [("k", "control", "u", Decimal(5))], ORDERS_SCHEMA)
    assert collect_sorted_tuples(bootstrap.bootstrap_aov_guardrail(orders)) == [
        (1, None, None, None, None)
    ]


def reference_trimmed_aov(key, variant, revenues):
    retained = amounts = [Fraction(revenue) for revenue in revenues]
    iterations = 0
    while True:
        mean_amount, max_squared_deviation = mean(retained), 9 * pvariance(retained)
        inliers = [
            amount
            for amount in retained
            if (amount - mean_amount) ** 2 <= max_squared_deviation
        ]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return {
        "experiment_key": key,
        "variant": variant,
        "orders": len(amounts),
        "aov": float(mean(amounts)),
        "rounds": iterations,
        "kept_orders": len(retained),
        "trimmed_aov": float(mean_amount),
        "max_kept": revenues[amounts.index(max(retained))],
    }


def test_trimmed_aov_matches_reference_implementation(spark, data):
    expected = [
        reference_trimmed_aov(*group_key, amounts)
        for group_key, amounts in revenues_by_variant(data).items()
    ]
    assert_same_rows(experiments.trimmed_aov(spark, data), expected)


def test_trimming_is_exact_at_thresholds_within_histogram_bins_and_for_extreme_amounts(
    spark,
):
    rng = random.Random(2)
    groups = {
        "equal": ["19.99"] * 30,
        "on the limit": ["0.1"] * 9 + ["0.7"],
        "just over it": ["0.1"] * 10 + ["0.7"],
        "within one bar": [f"5000.{int(rng.paretovariate(1.5)):06}" for _ in range(60)],
        "extreme": ["1"] * 40
        + ["999999999999.999999", "-999999999999.999999", "-7", "90"],
        "many steps": ["0"] * 12 + [str(4**power) for power in range(19)],
    }
    groups = {
        key: [Decimal(value) for value in values] for key, values in groups.items()
    }
    orders = [(key, "control", "u", amount) for key in groups for amount in groups[key]]
    assert_same_rows(
        trimming.trimmed_aov(make_df(spark, orders, ORDERS_SCHEMA)),
        [
            reference_trimmed_aov(key, "control", amounts)
            for key, amounts in groups.items()
        ],
    )


def channel_paths(data_dir):
    """Return each user's referrer path up to their first purchase and whether they converted."""
    ordered_events_sql = (
        "SELECT user_id, event_name, referrer FROM result "
        "WHERE event_name IN ('app_open', 'purchase_completed') "
        "ORDER BY event_ts, event_name, event_id"
    )
    paths, buyers = defaultdict(list), set()
    for row in run_reference_sql("typed_events", data_dir, ordered_events_sql):
        if row["event_name"] == "purchase_completed":
            buyers.add(row["user_id"])
        elif row["user_id"] not in buyers:
            paths[row["user_id"]].append(row["referrer"])
    return [(path, user in buyers) for user, path in paths.items()]


def test_removal_effects_match_reference_markov_chain(spark, data):
    paths = channel_paths(data)
    referrer_counts = Counter(
        referrer for path, _ in paths for referrer in path if referrer
    )
    top_referrers = sorted(
        referrer_counts, key=lambda referrer: (-referrer_counts[referrer], referrer)
    )[:10]
    transitions = defaultdict(Counter)
    for path, converted in paths:
        channels = [
            referrer if referrer in top_referrers else "other" for referrer in path
        ]
        for source, target in pairwise([None, *channels, converted]):
            transitions[source][target] += 1

    def compute_conversion_probability(removed_channel):
        probabilities = {}
        for _ in range(3000):
            state_values = {**probabilities, True: 1, removed_channel: 0}
            probabilities = {
                source: sum(
                    n * state_values.get(state, 0) for state, n in counts.items()
                )
                / counts.total()
                for source, counts in transitions.items()
            }
        return probabilities.get(None)

    baseline = compute_conversion_probability("")
    effects = {
        channel: 1 - compute_conversion_probability(channel) / baseline
        for channel in transitions
        if channel
    }
    assert collect_sorted_tuples(diagnostics.channel_removal_effect(spark, data)) == [
        approx(
            (
                channel,
                transitions[channel].total(),
                baseline,
                effect,
                effect / sum(effects.values()),
            )
        )
        for channel, effect in sorted(effects.items())
    ]


def test_removal_effect_is_null_without_conversions(spark):
    events = make_df(spark, [event("01 10:00", "u", "app_open", referrer="search")])
    assert collect_sorted_tuples(attribution.channel_removal_effect(events)) == [
        ("search", 1, 0.0, None, None)
    ]


def test_single_channel_gets_full_attribution(spark):
    opens = [event("01 10:00", user, "app_open") for user in ("buyer", "browser")]
    events = make_df(spark, [*opens, event("01 10:00", "buyer", "purchase_completed")])
    assert collect_sorted_tuples(attribution.channel_removal_effect(events)) == [
        ("other", 2, 0.5, 1.0, 1.0)
    ]
