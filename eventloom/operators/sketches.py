"""Estimates from mergeable sketches. Only the sketches are shuffled, never the events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from eventloom.functions.clock import utc_day
from eventloom.functions.labels import variant_label
from eventloom.functions.payload import filter_by_property, with_properties
from eventloom.functions.stats import from_millionths, to_millionths
from eventloom.operators.merging import frequent_values, sketch_by
from eventloom.operators.models import priced_orders
from eventloom.sources.scratch import materialize

# Sketch sizes. Both HLL and Theta distinct counts have a standard error below 0.6 percent.
HLL_BITS = 15
THETA_BITS = 16
# The quantile rank error is at most about 0.1 percentile points.
KLL_SIZE = 4000

PROMOTIONS_PER_BLOCK = 64
MAX_TILE_TASKS = 10_000


def approx_active_users(
    events: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users per day and variant over trailing windows, given in calendar days."""
    labelled = events.withColumns(
        {"day": utc_day("event_ts"), "variant": variant_label()}
    )
    # Hash the id first, because the sketch would skip an empty string.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), HLL_BITS)
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"users_{days}d"
        )
        for days in windows
    ]
    return (
        sketch_by(labelled, ["day", "variant"], user_sketch, hll_union_agg)
        .withColumn("age", explode(sequence(lit(0), lit(max(windows) - 1))))
        .groupBy(date_add("day", age).alias("day"), "variant")
        .agg(bool_or(age == 0).alias("has_events"), *estimates)
        .where("has_events")
        .drop("has_events")
    )


def approx_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate revenue percentiles per experiment arm, as observed values near the target rank."""
    arm_keys = ("experiment_key", "variant")
    sketch = kll_sketch_agg_bigint(to_millionths(col("revenue")), KLL_SIZE)
    ranks = lit([percentile / 100 for percentile in percentiles])
    amount_by_percentile = map_from_arrays(
        lit(list(percentiles)), kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        sketch_by(priced_orders(orders), arm_keys, sketch, kll_merge_agg_bigint)
        .select("*", explode(amount_by_percentile).alias("percentile", "amount"))
        .select(
            *arm_keys,
            "percentile",
            col("rows").alias("orders"),
            from_millionths(col("amount")).alias("revenue"),
        )
    )


def approx_heavy_keys(
    events: DataFrame,
    keys: Sequence[str] = ("user_id", "product_id", "utm_campaign"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find each key's heavy hitters: values that occur in at least `min_share` of its rows.

    A key is a column or a property. There are no false negatives, but values with a share as low
    as 80% of `min_share` may also be returned.
    """
    values = with_properties(events, *keys).unpivot(
        [], list(keys), "key_type", "key_value"
    )
    heavy_hitters = frequent_values(values, "key_type", "key_value", 0.9 * min_share)
    return heavy_hitters.withColumnsRenamed({"occurrences": "events", "rows": "total"})


def _estimate_cardinality(sketch: Column | str) -> Column:
    return theta_sketch_estimate(sketch)


def approx_promo_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience, union and intersection sizes for each pair of promotions.

    The self-join uses one sketch per promotion rather than events or users. The overlap matrix is
    split into square tiles distributed across tasks, and each sketch is replicated once per tile
    in its row and column.
    """
    sketches = sketch_by(
        filter_by_property(events, "promo_id"),
        ["promo_id"],
        theta_sketch_agg(xxhash64("user_id"), THETA_BITS),
        lambda sketch: theta_union_agg(sketch, THETA_BITS),
    )
    audiences = materialize(sketches.select("promo_id", "sketch"), "audiences")
    num_blocks = audiences.count() // PROMOTIONS_PER_BLOCK + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return audiences.select(
            col("promo_id").alias(f"promo_{side}"),
            col("sketch").alias(side),
            pmod(F.hash("promo_id"), lit(num_blocks)).alias(f"block_{side}"),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias(f"block_{other_side}"),
        ).repartition(min(num_blocks**2, MAX_TILE_TASKS), "block_a", "block_b")

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["block_a", "block_b"]
    )
    return pairs.where(col("promo_a") < col("promo_b")).select(
        "promo_a",
        "promo_b",
        _estimate_cardinality("a").alias("users_a"),
        _estimate_cardinality("b").alias("users_b"),
        _estimate_cardinality(theta_union("a", "b", THETA_BITS)).alias("users_either"),
        least(
            _estimate_cardinality(theta_intersection("a", "b")),
            _estimate_cardinality("a"),
            _estimate_cardinality("b"),
        ).alias("users_both"),
    )
