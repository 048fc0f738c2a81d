"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    shiftright,
    struct,
    when,
)

from eventloom.operators.joins import lookup_join
from eventloom.sources.scratch import materialize

# Each refinement step splits a histogram bucket into at most 2**20 finer buckets.
BITS_PER_STEP = 20


def _histogram(df: DataFrame, group_key: str, column: str, shift: int) -> DataFrame:
    return df.groupBy(group_key, shiftright(column, shift).alias("bar")).count()


def _locate_rank_buckets(buckets: DataFrame, group_key: str) -> DataFrame:
    """Find the bucket containing each target rank, and make the rank relative to that bucket."""
    bucket_window = Window.partitionBy(group_key, "percent").orderBy("bar")
    preceding_count = F.sum("count").over(bucket_window) - col("count")
    return (
        buckets.withColumn("position", col("position") - preceding_count)
        .where(col("position").between(1, col("count")))
        .select(group_key, "percent", "position", col("bar").alias("found"))
    )


def exact_percentiles(
    df: DataFrame, group_key: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return, per group, a column `p<percentile>` with the value at rank ceil(n * percentile / 100).

    `column` must be a non-null bigint. A coarse histogram locates the bucket containing the rank,
    and two finer histograms over only that bucket's rows narrow it to a single value. Only buckets
    are sorted. The input is scanned three times, so materialize it if it is expensive to compute.
    """
    group_size = F.sum("count").over(Window.partitionBy(group_key, "percent"))
    coarse_histogram = (
        _histogram(df, group_key, column, 2 * BITS_PER_STEP)
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn(
            "position", call_function("div", group_size * col("percent") + 99, lit(100))
        )
    )
    rank_buckets = _locate_rank_buckets(coarse_histogram, group_key)
    for shift in (BITS_PER_STEP, 0):
        rank_buckets = materialize(rank_buckets, "located-bars")
        target_buckets = rank_buckets.select(
            struct(group_key, "found").alias("place")
        ).distinct()
        bucket_key = struct(
            group_key, shiftright(column, shift + BITS_PER_STEP).alias("found")
        )
        candidates = lookup_join(
            df.withColumn("place", bucket_key), target_buckets, "place", "left_semi"
        )
        fine_histogram = _histogram(candidates, group_key, column, shift).withColumn(
            "found", shiftright("bar", BITS_PER_STEP)
        )
        rank_buckets = _locate_rank_buckets(
            fine_histogram.join(rank_buckets, [group_key, "found"]), group_key
        )
    return rank_buckets.groupBy(group_key).agg(
        *[
            F.max(when(col("percent") == percentile, col("found"))).alias(
                f"p{percentile}"
            )
            for percentile in percentiles
        ]
    )
