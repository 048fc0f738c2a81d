"""Buyer-level bootstrap confidence intervals for the average order value (AOV) guardrail."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    sequence,
    when,
    xxhash64,
)

from eventloom.functions.labels import in_arm
from eventloom.functions.stats import COMPARED_DECIMALS, safe_divide, total
from eventloom.operators.experiments import AOV_TOLERANCE, value_for_arm
from eventloom.vocabulary import VARIANTS, CONTROL, TREATMENT

# The probability of a larger Poisson(1) draw is below the resolution of a 64-bit hash.
MAX_DRAWS = 20


def _poisson_draw(*seed_cols: str) -> Column:
    """Sample Poisson(1) deterministically from the seed columns, so task retries are consistent."""
    uniform = xxhash64(*seed_cols) / float(2**64) + 0.5
    pmf = (math.exp(-1) / math.factorial(k) for k in range(MAX_DRAWS))
    cases = [when(uniform < cdf, k) for k, cdf in enumerate(accumulate(pmf))]
    return coalesce(*cases, lit(MAX_DRAWS))


def _weighted_aov(arm: str) -> Column:
    weight = col("weight")
    return safe_divide(
        F.sum(weight * col(f"{arm}_revenue")), F.sum(weight * col(f"{arm}_orders"))
    )


def bootstrap_aov_guardrail(
    orders: DataFrame, num_resamples: int = 2000, tolerance: float = AOV_TOLERANCE
) -> DataFrame:
    """Estimate the relative AOV change and its 95% confidence interval by resampling buyers.

    Uses the Poisson bootstrap (Chamandy, Muralidharan, Najmi and Naidu, 2012): each buyer gets an
    independent weight in each resample, and each task shuffles only one row per resample.
    Resample 0 is the observed data.
    """
    buyers = (
        orders.where(in_arm() & col("revenue").isNotNull())
        .groupBy("user_id")
        .agg(
            *[
                total(value_for_arm(arm, "revenue"))
                .cast("double")
                .alias(f"{arm}_revenue")
                for arm in VARIANTS
            ],
            *[count_if(in_arm(arm)).alias(f"{arm}_orders") for arm in VARIANTS],
        )
        .withColumn("seed", xxhash64("user_id"))
    )
    is_observed = col("resample") == 0
    change = col("change")
    relative_change = safe_divide(_weighted_aov(TREATMENT), _weighted_aov(CONTROL)) - 1
    # The input is small but resampling is CPU-intensive, so partition by core count, not data size.
    changes = (
        buyers.repartition(
            4 * orders.sparkSession.sparkContext.defaultParallelism, "seed"
        )
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn(
            "weight", when(is_observed, 1).otherwise(_poisson_draw("seed", "resample"))
        )
        .groupBy("resample")
        .agg(count("*").alias("buyers"), F.round(relative_change, 12).alias("change"))
    )
    resampled_change = when(~is_observed, change)
    is_breached = F.round(resampled_change, COMPARED_DECIMALS) < -tolerance
    estimates = {
        "ci_low": percentile(resampled_change, 0.025),
        "ci_high": percentile(resampled_change, 0.975),
        "breach_probability": avg(is_breached.cast("int")),
    }
    aov_change = F.max(when(is_observed, change))
    return changes.agg(
        total(when(is_observed, col("buyers"))).alias("buyers"),
        aov_change.alias("aov_change"),
        *[
            when(aov_change.isNotNull(), value).alias(name)
            for name, value in estimates.items()
        ],
    )
