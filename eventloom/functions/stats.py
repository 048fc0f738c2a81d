"""Rates, totals and statistics used by experiment analyses and monitors."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from eventloom.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

# Compare doubles at this many decimal places so that ties do not depend on summation order.
COMPARED_DECIMALS = 9

MILLION = 1_000_000


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return try_divide(numerator, denominator)


def rate_or_zero(successes: Column | str, trials: Column | str) -> Column:
    """Return the success rate, or 0 if there are no trials."""
    return coalesce(safe_divide(successes, trials), lit(0.0))


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def money_total(amounts: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return total(amounts).try_cast(MONEY_TOTAL_TYPE)


def money_mean(amounts: Column | str) -> Column:
    """Return the mean of the non-null amounts as a double, computed from their exact sum."""
    return safe_divide(F.sum(amounts).cast("double"), count(amounts))


def to_millionths(amount: Column) -> Column:
    """Convert an amount to integer millionths, its smallest unit."""
    return (amount * MILLION).cast("long")


def from_millionths(millionths: Column) -> Column:
    """Convert integer millionths back to an amount. Inverse of `to_millionths`."""
    return (millionths.cast("decimal(18,0)") / MILLION).cast(MONEY_TYPE)


def rounded_abs(value: Column) -> Column:
    """Return the absolute value, rounded for comparison."""
    return F.round(F.abs(value), COMPARED_DECIMALS)


def confidence_interval(
    estimate: Column, variance: Column, z: float
) -> dict[str, Column]:
    """Return `ci_low` and `ci_high` for a normal confidence interval; null for a null variance."""
    margin = z * sqrt(variance)
    return {"ci_low": estimate - margin, "ci_high": estimate + margin}


def rate_variance(rate: Column, trials: Column) -> Column:
    """Return the sampling variance of an observed rate, or null if there are no trials."""
    return safe_divide(rate * (1 - rate), trials)


def population_stddev(values: Column, window: WindowSpec | None = None) -> Column:
    """Compute the population standard deviation, as an aggregate or over a window.

    Returns exactly 0 when all values are equal. Merging partial aggregates would otherwise leave
    an error of about 1e-17, and dividing by it would give a huge z-score for a constant baseline.
    """
    aggs = (F.min(values), F.max(values), stddev_pop(values))
    min_value, max_value, stddev = (
        agg if window is None else agg.over(window) for agg in aggs
    )
    return when(min_value == max_value, 0.0).otherwise(stddev)
