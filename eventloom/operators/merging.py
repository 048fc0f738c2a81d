"""Two-stage sketch aggregation that avoids merging all partial sketches in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Approximate maximum number of sketches a task merges per group, for up to a million input tasks.
FAN_IN = 1024


def sketch_by(
    df: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Compute the row count (`rows`) and `sketch` per key using a two-stage aggregation."""
    return (
        df.withColumn("_branch", spark_partition_id() % FAN_IN)
        .groupBy(*keys, "_branch")
        .agg(count("*").alias("rows"), sketch_agg.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), merge_fn(col("sketch")).alias("sketch"))
    )


def frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_share: float
) -> DataFrame:
    """Find values whose estimated `occurrences` reach `min_share` of their group's non-null rows.

    The estimation error is less than a tenth of `min_share * rows`.
    """
    top_k = round(1 / min_share) + 1
    max_items_tracked = lit(35 * top_k)
    sketches = sketch_by(
        df.where(col(value_col).isNotNull()),
        [group_col],
        call_function("approx_top_k_accumulate", col(value_col), max_items_tracked),
        lambda sketch: call_function("approx_top_k_combine", sketch, max_items_tracked),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    candidates = sketches.select(
        group_col, inline(top_items).alias(value_col, "occurrences"), "rows"
    )
    return candidates.where(col("occurrences") >= min_share * col("rows"))
