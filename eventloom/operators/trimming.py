"""Outlier-trimmed average order value, so that bulk purchases do not skew a guardrail metric."""

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    when,
)

from eventloom.functions.stats import MILLION, from_millionths, to_millionths
from eventloom.operators.joins import lookup_join
from eventloom.operators.models import priced_orders
from eventloom.sources.scratch import materialize

# Amounts are bucketed by this many leading digits. Below 1,000 each cent has its own bucket.
BUCKET_DIGITS = 5
# Squares of amounts overflow Spark's decimals, so they are summed in two limbs of this base.
LIMB_BASE = 10**9
EXACT_INTEGER_TYPE = "decimal(38,0)"
# Per arm: bounds of the retained amounts in millionths, iteration count and convergence flag.
TRIM_BOUNDS_SCHEMA = "arm string, low long, high long, rounds long, settled boolean"


def _compute_bucket_moments(amounts: DataFrame) -> DataFrame:
    """Compute exact moments of amounts, bucketed by their first `BUCKET_DIGITS` significant digits."""
    amount = col("amount")
    order_count = col("orders")
    dropped_digits = greatest(
        length(F.abs(amount).cast("string")) - BUCKET_DIGITS, lit(0)
    )
    bucket = amount - amount % F.pow(lit(10), dropped_digits).cast("long")
    upper = call_function("div", amount, lit(LIMB_BASE))
    lower = amount % LIMB_BASE
    terms = {
        "sum": amount,
        "upper": upper * upper,
        "mixed": upper * lower,
        "lower": lower * lower,
    }
    return amounts.groupBy("arm", "rounds", bucket.alias("bar")).agg(
        F.min(amount).alias("least"),
        F.max(amount).alias("greatest"),
        F.sum(order_count).alias("orders"),
        *[
            F.sum(term.cast(EXACT_INTEGER_TYPE) * order_count).alias(name)
            for name, term in terms.items()
        ],
    )


def _trim_buckets(buckets: DataFrame, num_stddevs: int) -> DataFrame:
    """Trim each arm's histogram until it converges or a bound falls inside a bucket."""

    def trim_arm(table: pa.Table) -> pa.Table:
        histogram = table.sort_by("bar").to_pydict()
        sums_of_squares = (
            int(upper) * LIMB_BASE**2 + 2 * int(mixed) * LIMB_BASE + int(lower)
            for upper, mixed, lower in zip(
                histogram["upper"], histogram["mixed"], histogram["lower"], strict=True
            )
        )
        sums = map(int, histogram["sum"])
        prefix_sums = [
            [0, *accumulate(moment)]
            for moment in (histogram["orders"], sums, sums_of_squares)
        ]
        bucket_mins = histogram["least"]
        bucket_maxes = histogram["greatest"]
        start, end, iterations = 0, len(bucket_mins), histogram["rounds"][0]
        while True:
            count, sum_x, sum_sq = (
                prefix[end] - prefix[start] for prefix in prefix_sums
            )
            # Keep an amount x if |count * x - sum_x| <= threshold. This is the standard deviation
            # test in integer arithmetic, so an order exactly on the boundary is always kept.
            threshold = math.isqrt(num_stddevs**2 * (count * sum_sq - sum_x**2))
            low = max(bucket_mins[start], -((threshold - sum_x) // count))
            high = min(bucket_maxes[end - 1], (sum_x + threshold) // count)
            converged = (low, high) == (bucket_mins[start], bucket_maxes[end - 1])
            iterations += not converged
            start, end = bisect_left(bucket_maxes, low), bisect_right(bucket_mins, high)
            if converged or bucket_mins[start] < low or bucket_maxes[end - 1] > high:
                state = {
                    "low": low,
                    "high": high,
                    "rounds": iterations,
                    "settled": converged,
                }
                return pa.Table.from_pylist([{"arm": histogram["arm"][0], **state}])

    return buckets.groupBy("arm").applyInArrow(trim_arm, TRIM_BOUNDS_SCHEMA)


def trimmed_aov(orders: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute average order value per experiment arm, before and after iterative sigma clipping.

    Each iteration drops orders more than `num_stddevs` standard deviations from the mean of the
    remaining orders, until none are dropped; `rounds` counts the iterations. The retained amounts
    always form one interval, so iterations run on a histogram of bounded size. The histogram is
    only rebuilt when a bound falls inside a bucket.
    """
    arm_keys = ("experiment_key", "variant")
    amounts = materialize(
        priced_orders(orders)
        .groupBy(*arm_keys, to_millionths(col("revenue")).alias("amount"))
        .agg(F.count("*").alias("orders"))
        .withColumn("arm", concat_ws(":", "variant", "experiment_key")),
        "order-amounts",
    )
    in_bounds = col("amount").between(col("low"), col("high"))
    remaining = amounts.withColumn("rounds", lit(0))
    while True:
        bounds = materialize(
            _trim_buckets(_compute_bucket_moments(remaining), num_stddevs),
            "kept-intervals",
        )
        amounts_with_bounds = lookup_join(amounts, bounds, "arm", "inner")
        if bounds.where(~col("settled")).isEmpty():
            break
        remaining = amounts_with_bounds.where(in_bounds)

    def weighted_mean(weight: Column) -> Column:
        return (
            F.sum(col("amount").cast(EXACT_INTEGER_TYPE) * weight).cast("double")
            / F.sum(weight)
            / MILLION
        )

    kept_orders = when(in_bounds, col("orders"))
    return amounts_with_bounds.groupBy(*arm_keys).agg(
        F.sum("orders").alias("orders"),
        weighted_mean(col("orders")).alias("aov"),
        F.max("rounds").alias("rounds"),
        F.sum(kept_orders).alias("kept_orders"),
        weighted_mean(kept_orders).alias("trimmed_aov"),
        from_millionths(F.max(when(in_bounds, col("amount")))).alias("max_kept"),
    )
