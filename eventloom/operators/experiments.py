"""A/B test analysis of checkout conversion, with average order value (AOV) as the guardrail.

The unit of analysis is the user-day, as in the conversion mart: a user who checks out on three days
counts three times. See `eventloom.operators.exposure` for user-level analyses.

Functions that accept `by` evaluate each group of those columns separately.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from eventloom.frames import union_by_name
from eventloom.functions.clock import DAY, utc_day
from eventloom.functions.labels import in_arm, variant_label
from eventloom.functions.stats import (
    COMPARED_DECIMALS,
    Z_95,
    confidence_interval,
    money_mean,
    rate_or_zero,
    rate_variance,
    safe_divide,
    total,
)
from eventloom.operators.marts import checkout_starters, conversion_daily
from eventloom.operators.models import fct_orders
from eventloom.operators.segments import count_by_segment
from eventloom.vocabulary import (
    VARIANTS,
    CONTROL,
    SEGMENT_DIMENSIONS,
    TREATMENT,
    UNKNOWN,
)

# Maximum relative drop in AOV at which the treatment can still ship.
AOV_TOLERANCE = 0.02

SHIP = "SHIP"
DO_NOT_SHIP = "DO_NOT_SHIP"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"

ARM_COUNT_COLUMNS = ("control_n", "control_x", "treatment_n", "treatment_x")
EFFECT_COLUMNS = ("uplift", "ci_low", "ci_high")
UPLIFT_COLUMNS = (
    *[f"{arm}_{measure}" for arm in VARIANTS for measure in ("n", "x", "rate")],
    "uplift",
    "rel_uplift",
    "ci_low",
    "ci_high",
)
GUARDRAIL_COLUMNS = (
    *[f"{arm}_{measure}" for arm in VARIANTS for measure in ("orders", "aov")],
    "aov_change",
    "guardrail_breached",
)


def value_for_arm(arm: str, column: str) -> Column:
    """Return the column's value for rows in the given arm, and null otherwise."""
    return when(in_arm(arm), col(column))


def arm_count_aggs(
    trials_col: str = "starters", successes_col: str = "converters"
) -> list[Column]:
    """Build aggregates that pivot each arm's trials (`_n`) and successes (`_x`) into columns."""
    return [
        total(value_for_arm(arm, column)).alias(f"{arm}_{suffix}")
        for arm in VARIANTS
        for suffix, column in (("n", trials_col), ("x", successes_col))
    ]


def with_uplift(counts: DataFrame, z: float = Z_95) -> DataFrame:
    """Add per-arm rates, uplift and its unpooled Wald interval to counts from `arm_count_aggs`.

    If an arm is empty, its rate is 0 and the interval is null.
    """
    control_rate, treatment_rate = (
        rate_or_zero(f"{arm}_x", f"{arm}_n") for arm in VARIANTS
    )
    variance = rate_variance(control_rate, col("control_n")) + rate_variance(
        treatment_rate, col("treatment_n")
    )
    uplift = treatment_rate - control_rate
    return counts.withColumns(
        {
            "control_rate": control_rate,
            "treatment_rate": treatment_rate,
            "uplift": uplift,
            "rel_uplift": safe_divide(uplift, control_rate),
            **confidence_interval(uplift, variance, z),
        }
    )


def _aggregate_conversion(conversion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        conversion.groupBy(*by, "variant")
        .agg(
            F.sum("users_started_checkout").alias("starters"),
            F.sum("users_purchased_24h").alias("converters"),
        )
        .withColumn("rate", rate_or_zero("converters", "starters"))
    )


def variant_conversion(conversion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the conversion mart across days into starters, converters and rate per arm."""
    return _aggregate_conversion(conversion.where(in_arm()), by)


def uplift_ci(
    arm_metrics: DataFrame, z: float = Z_95, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize `variant_conversion` in one row: uplift, confidence interval and relative uplift."""
    return with_uplift(arm_metrics.groupBy(*by).agg(*arm_count_aggs()), z).select(
        *by, *UPLIFT_COLUMNS
    )


def aov_by_variant(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute AOV and order count per arm. Orders with null revenue are counted but not averaged."""
    return (
        orders.where(in_arm())
        .groupBy(*by, "variant")
        .agg(money_mean("revenue").alias("aov"), count("*").alias("orders"))
    )


def _arm_aov_aggs() -> list[Column]:
    return [
        *[
            total(value_for_arm(arm, "orders")).alias(f"{arm}_orders")
            for arm in VARIANTS
        ],
        *[F.max(value_for_arm(arm, "aov")).alias(f"{arm}_aov") for arm in VARIANTS],
    ]


def _with_guardrail(order_values: DataFrame, tolerance: float) -> DataFrame:
    change = safe_divide(col("treatment_aov") - col("control_aov"), "control_aov")
    is_breached = coalesce(F.round(change, COMPARED_DECIMALS) < -tolerance, lit(False))
    return order_values.withColumns(
        {"aov_change": change, "guardrail_breached": is_breached}
    )


def aov_guardrail(
    aov: DataFrame, tolerance: float = AOV_TOLERANCE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the relative AOV change from `aov_by_variant` and flag a drop beyond `tolerance`.

    Returns one row per group. An undefined change is null and does not breach the guardrail.
    """
    order_values = aov.groupBy(*by).agg(*_arm_aov_aggs())
    return _with_guardrail(order_values, tolerance).select(*by, *GUARDRAIL_COLUMNS)


def compute_decision(
    arm_metrics: DataFrame,
    z: float = Z_95,
    tolerance: float = AOV_TOLERANCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ship decision from the union of `variant_conversion` and `aov_by_variant`."""
    pivoted = arm_metrics.groupBy(*by).agg(*arm_count_aggs(), *_arm_aov_aggs())
    decision = (
        when(col("ci_low").isNull(), INSUFFICIENT_DATA)
        .when((col("ci_low") > 0) & ~col("guardrail_breached"), SHIP)
        .otherwise(DO_NOT_SHIP)
    )
    return _with_guardrail(with_uplift(pivoted, z), tolerance).select(
        *by, *UPLIFT_COLUMNS, *GUARDRAIL_COLUMNS, decision.alias("decision")
    )


def ship_decision(
    conversion: DataFrame,
    orders: DataFrame,
    z: float = Z_95,
    tolerance: float = AOV_TOLERANCE,
) -> DataFrame:
    """Return a one-row decision: ship if `ci_low` is above 0 and the guardrail is not breached."""
    return compute_decision(
        union_by_name(variant_conversion(conversion), aov_by_variant(orders)),
        z,
        tolerance,
    )


def experiment_scorecard(
    events: DataFrame, z: float = Z_95, tolerance: float = AOV_TOLERANCE
) -> DataFrame:
    """Compute one `ship_decision` per experiment key, using only that experiment's events."""
    by = ["experiment_key"]
    experiment_events = events.where(col("experiment_key") != "")
    arm_metrics = union_by_name(
        variant_conversion(conversion_daily(experiment_events, by=by), by),
        aov_by_variant(fct_orders(experiment_events), by),
        experiment_events.select(*by).distinct(),
    )
    return compute_decision(arm_metrics, z, tolerance, by)


def conversion_trend(
    conversion: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return conversion mart rows for days starting at or after `as_of` minus `days` days."""
    return conversion.where(col("event_day") >= as_of - days * DAY).select(
        utc_day("event_day").alias("day"),
        "variant",
        "users_started_checkout",
        "users_purchased_24h",
        col("checkout_to_purchase_rate_24h").alias("rate"),
    )


def conversion_pivot(
    trend: DataFrame, variants: Sequence[str] = (*VARIANTS, UNKNOWN)
) -> DataFrame:
    """Pivot a `conversion_trend` to one row per day, with one rate column per variant."""
    pivoted = trend.groupBy("day").pivot("variant", list(variants)).agg(F.max("rate"))
    return pivoted.withColumnsRenamed(
        {variant: f"{variant}_rate" for variant in variants}
    )


def windowed_uplift(
    conversion: DataFrame, as_of: datetime, days: int = 30, z: float = Z_95
) -> DataFrame:
    """Compute `uplift_ci` over a lookback window to check whether an early effect has decayed."""
    return uplift_ci(variant_conversion(conversion_trend(conversion, as_of, days)), z)


def experiment_deep_dive(
    conversion: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    days: int = 30,
    z: float = Z_95,
) -> DataFrame:
    """Return recent pooled conversion and all-time AOV for each variant label.

    Uplift and its confidence interval are set only on the treatment row, and require a control row.
    """
    variant_metrics = _aggregate_conversion(
        conversion_trend(conversion, as_of, days)
    ).join(aov_by_variant(orders), "variant", "left")
    arms_window = Window.partitionBy(in_arm())
    uplift = value_for_arm(TREATMENT, "rate") - F.max(
        value_for_arm(CONTROL, "rate")
    ).over(arms_window)
    variance = F.sum(rate_variance(col("rate"), col("starters"))).over(arms_window)
    return variant_metrics.withColumns(
        {
            "uplift": uplift,
            **confidence_interval(uplift, variance, z),
            "orders": when(in_arm(), coalesce("orders", lit(0))),
        }
    ).select(
        "variant", "starters", "converters", "rate", *EFFECT_COLUMNS, "orders", "aov"
    )


def daily_overview(
    conversion: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return `conversion_trend` with orders and revenue per row, plus the whole period's uplift."""
    sales = orders.groupBy(
        utc_day("order_ts").alias("day"), variant_label().alias("variant")
    ).agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    # An unpartitioned window is safe here: there is only one row per recent day and variant.
    arm_totals = {
        f"{arm}_{suffix}": F.sum(value_for_arm(arm, column)).over(Window.partitionBy())
        for arm in VARIANTS
        for suffix, column in (
            ("n", "users_started_checkout"),
            ("x", "users_purchased_24h"),
        )
    }
    daily = conversion_trend(conversion, as_of).join(sales, ["day", "variant"], "left")
    effect_cols = [
        when(col("ci_low").isNotNull(), col(name)).alias(name)
        for name in EFFECT_COLUMNS
    ]
    filled = daily.fillna({"orders": 0, "revenue": 0})
    return with_uplift(filled.withColumns(arm_totals)).select(
        *daily.columns, *effect_cols
    )


def cumulative_uplift(conversion: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute the cumulative uplift and its confidence interval through each day.

    The intervals are not corrected for repeated testing (peeking).
    """
    daily = (
        conversion.where(in_arm())
        .groupBy(utc_day("event_day").alias("day"))
        .agg(*arm_count_aggs("users_started_checkout", "users_purchased_24h"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = daily.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ARM_COUNT_COLUMNS}
    )
    return with_uplift(running_totals, z).select(
        "day", *ARM_COUNT_COLUMNS, *EFFECT_COLUMNS
    )


def segment_uplift(
    events: DataFrame,
    experiment_key: str,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    z: float = Z_95,
) -> DataFrame:
    """Compute an experiment's uplift per segment, deriving segments from all of a user's events."""
    starters = checkout_starters(
        events, segments=dimensions, scope=col("experiment_key") == experiment_key
    )
    counts = count_by_segment(starters.where(in_arm()), dimensions, "variant")
    arm_counts = counts.groupBy("dimension", "segment").agg(*arm_count_aggs())
    return with_uplift(arm_counts, z).select(
        "dimension", "segment", *ARM_COUNT_COLUMNS, *EFFECT_COLUMNS
    )
