"""Tests for the ship decision and supporting statistics, using inputs with known results."""

from decimal import Decimal

import pytest
from pytest import approx

from eventloom.jobs.reports import render_decision_report
from eventloom.operators import experiments, exposure
from eventloom.operators.marts import conversion_daily
from tests.support import (
    at,
    event,
    make_df,
    collect_single_row,
    collect_dicts,
    collect_sorted_tuples,
)


def decide(spark, counts, order_values=()):
    """Return the ship decision row given (converters, starters) and one order value per variant."""
    conversion = make_df(
        spark,
        [
            (variant, n, x)
            for variant, (x, n) in zip(("control", "treatment"), counts, strict=False)
        ],
        "variant string, users_started_checkout long, users_purchased_24h long",
    )
    amounts = zip(("control", "treatment"), map(Decimal, order_values), strict=False)
    orders = make_df(spark, amounts, "variant string, revenue decimal(18,6)")
    return experiments.ship_decision(conversion, orders).first()


CLEAR_WIN = [(2000, 10_000), (2300, 10_000)]


def test_confidence_interval_contains_uplift(spark):
    result = decide(spark, [(10, 100), (12, 100)])
    metrics = (result.uplift, result.rel_uplift, result.ci_low, result.ci_high)
    assert metrics == approx((0.02, 0.2, -0.066684, 0.106684), abs=1e-6)
    assert result.decision == "DO_NOT_SHIP"


def test_empty_variant_returns_uplift_without_confidence_interval(spark):
    result = decide(spark, [(0, 0), (20, 100)])
    assert (result.uplift, result.rel_uplift, result.ci_low) == (0.2, None, None)
    assert result.decision == "INSUFFICIENT_DATA"


@pytest.mark.parametrize(
    ("order_values", "decision"),
    [
        (("100", "98"), "SHIP"),
        (("1", "0.98"), "SHIP"),
        (("100", "97.99"), "DO_NOT_SHIP"),
        (("0", "50"), "SHIP"),
        ((), "SHIP"),
    ],
)
def test_aov_guardrail_blocks_only_on_measured_drop_over_two_percent(
    spark, order_values, decision
):
    assert decide(spark, CLEAR_WIN, order_values).decision == decision


def test_does_not_ship_when_ci_lower_bound_is_zero(spark):
    result = decide(spark, [(0, 50), (0, 50)])
    assert (result.ci_low, result.decision) == (0.0, "DO_NOT_SHIP")


def test_conversion_trend_includes_oldest_day_only_when_run_at_midnight(spark):
    conversion = conversion_daily(
        make_df(spark, [event("01 10:00", "u", "checkout_started")])
    )
    trends = (
        experiments.conversion_trend(conversion, at(as_of), 9)
        for as_of in ("10", "10 00:01")
    )
    assert [trend.count() for trend in trends] == [1, 0]


def test_swapping_variants_negates_confidence_interval(spark):
    win = decide(spark, CLEAR_WIN)
    loss = decide(spark, CLEAR_WIN[::-1])
    assert (win.ci_low, win.ci_high) == approx((0.018620, 0.041380), abs=1e-6)
    assert (loss.ci_low, loss.ci_high) == approx((-win.ci_high, -win.ci_low))
    assert loss.decision == "DO_NOT_SHIP"


def test_decision_report_includes_metrics_and_rationale(spark):
    report = render_decision_report(
        decide(spark, CLEAR_WIN, ("100", "90")), at("29 20:30")
    )
    for expected in (
        "**DO_NOT_SHIP**",
        "Order value fell",
        "| 10,000 | 2,300 |",
        "-10.00%",
    ):
        assert expected in report
    assert "n/a" in render_decision_report(decide(spark, []), at("29 20:30"))


def test_assignment_uses_deterministic_hash_of_experiment_key_and_user_id(spark):
    users = make_df(spark, [("u_000001",)], "user_id string")
    assert collect_sorted_tuples(exposure.assign_variant(users, "new_checkout")) == [
        ("u_000001", "new_checkout", 2002809655, "treatment")
    ]


def test_increasing_allocation_preserves_existing_treatment_assignments(spark):
    users = make_df(spark, [(f"u_{n}",) for n in range(4000)], "user_id string")
    treated_10_pct, treated_50_pct = (
        set(
            collect_sorted_tuples(
                exposure.assign_variant(users, "k", share).where(
                    "variant = 'treatment'"
                )
            )
        )
        for share in (0.1, 0.5)
    )
    assert treated_10_pct < treated_50_pct
    assert (len(treated_10_pct), len(treated_50_pct)) == approx((400, 2000), rel=0.15)


def test_uneven_split_is_flagged_as_sample_ratio_mismatch(spark):
    variants = ["control"] * 60 + ["treatment"] * 20
    events = make_df(
        spark,
        [
            event("01", f"u{n}", "app_open", variant)
            for n, variant in enumerate(variants)
        ],
    )
    result = collect_single_row(
        exposure.sample_ratio_check(exposure.experiment_exposures(events))
    )
    assert (result["chi_square"], result["mismatch"]) == (20.0, True)


def test_cuped_adjusts_revenue_uplift_for_pre_exposure_revenue(spark):
    rows = []
    for user, (variant, pre_revenue) in enumerate(
        [("control", 10), ("control", 30), ("treatment", 50), ("treatment", 90)]
    ):
        post_revenue = 2 * pre_revenue + (5 if variant == "treatment" else 0)
        rows += [
            event(
                "01 10:00",
                str(user),
                "purchase_completed",
                None,
                order_id="a",
                revenue=pre_revenue,
            ),
            event(
                "09 10:00",
                str(user),
                "purchase_completed",
                variant,
                order_id="b",
                revenue=post_revenue,
            ),
        ]
    (result,) = collect_dicts(exposure.adjusted_revenue_uplift(make_df(spark, rows)))
    assert result["raw_uplift"] == approx(105)
    assert result["theta"] == approx(2 + 250 / 3500)
    assert result["ci_high"] - result["ci_low"] < 7


def test_cuped_has_no_adjustment_for_new_customers_and_no_ci_for_single_user_variant(
    spark,
):
    orders = [("a", "control", 10), ("b", "control", 20), ("c", "treatment", 45)]
    rows = [
        event(
            "09 10:00",
            user,
            "purchase_completed",
            variant,
            order_id=user,
            revenue=revenue,
        )
        for user, variant, revenue in orders
    ]
    assert collect_sorted_tuples(
        exposure.adjusted_revenue_uplift(make_df(spark, rows))
    ) == [("new_checkout", 2, 1, 0.0, 30.0, 30.0, None, None)]
