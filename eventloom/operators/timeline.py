"""Skew-resistant as-of joins and lags that avoid sorting all of a key's events in one task.

A window partitioned by user would send a shared account's whole history to one task. Instead, each
key is split into time buckets that are sorted in parallel, and only one row per bucket is compared
across buckets. Events with the same timestamp are pre-aggregated or split first, so a burst of
duplicates does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_sub,
    desc_nulls_first,
    lag,
    last,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from eventloom.frames import union_by_name
from eventloom.functions.clock import time_bucket
from eventloom.operators.joins import find_hot_keys, salted_join

TIME_BUCKET_SIZE = timedelta(minutes=10)


def _match_within_buckets(
    probes: DataFrame, candidates: DataFrame, key: str, output_col: str, forward: bool
) -> DataFrame:
    """Find each probe's nearest match, seeding its time bucket with the nearest one outside it."""
    nearest_agg = F.min if forward else F.max
    sort_order = desc_nulls_first if forward else asc_nulls_first
    bucketed = union_by_name(
        probes.withColumn("_is_probe", lit(True)), candidates
    ).withColumn("_slice", time_bucket("event_ts", TIME_BUCKET_SIZE))
    cross_bucket_window = (
        Window.partitionBy(key)
        .orderBy(sort_order("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(key, "_slice")
        .agg(
            nearest_agg(output_col).alias(output_col),
            F.max("_is_probe").alias("_has_probe"),
        )
        .withColumn(output_col, nearest_agg(output_col).over(cross_bucket_window))
        .where(col("_has_probe") & col(output_col).isNotNull())
        .drop("_has_probe")
    )
    # The seed row has a null timestamp and sorts first; on ties, candidates sort before probes.
    bucket_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(sort_order("event_ts"), asc_nulls_first("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(bucketed, seed_rows)
        .withColumn(output_col, nearest_agg(output_col).over(bucket_window))
        .where("_is_probe")
        .select(*probes.columns, output_col)
    )


def as_of_join(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each probe row to the nearest target with the same key, as the struct `output_col`.

    The match is the latest target at or before the probe's `event_ts`, with ties going to the
    greatest `event_id`. With `forward` it is the earliest at or after it, with the smallest id.
    The struct holds all target columns except the join key, and is null if there is no match.

    Both sides are first reduced to one row per key and timestamp only if some such pair is a hot
    key, because doing so costs three extra shuffles.
    """
    join_keys = [key, "event_ts"]
    value_columns = [
        column for column in targets.columns if column not in (*join_keys, "event_id")
    ]
    candidates = targets.select(
        *join_keys, struct("event_ts", "event_id", *value_columns).alias(output_col)
    )
    hot_keys = find_hot_keys(
        union_by_name(probes.select(join_keys), targets.select(join_keys)), join_keys
    )
    if not hot_keys:
        return _match_within_buckets(probes, candidates, key, output_col, forward)
    deduplicated = candidates.groupBy(join_keys).agg(
        (F.min if forward else F.max)(output_col).alias(output_col)
    )
    matches = _match_within_buckets(
        probes.select(join_keys).distinct(), deduplicated, key, output_col, forward
    )
    return salted_join(probes, matches, join_keys, "inner", hot_keys).select(
        *probes.columns, output_col
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    brief: bool = False,
) -> DataFrame:
    """Add the previous row's `value` within `keys`, ordered by `event_ts` and then `event_id`.

    Equivalent to `lag`, but computed over progressively wider partitions: timestamp and id prefix,
    then time bucket, then the whole key. Only the first row of each partition advances to the next
    level, carrying the partition's last value. Set `brief` to save a shuffle if no key spans more
    time than one bucket.
    """
    sort_keys = ("event_ts", "event_id")
    finest_level = [col("event_ts"), substring("event_id", 1, 3)]
    levels = (
        [finest_level, []]
        if brief
        else [finest_level, [time_bucket("event_ts", TIME_BUCKET_SIZE)], []]
    )
    null, salt = lit(None), col("_settled")
    df = df.withColumns(
        {output_col: null, "_last": value, "_settled": null.cast("int")}
    )
    for level in levels:
        # Resolved rows are salted by hash. Unresolved rows share a null salt, so they stay together.
        window = Window.partitionBy(*keys, *level, salt).orderBy(*sort_keys)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_salt = when(row_number().over(window) > 1, F.hash(*sort_keys))
        df = df.withColumns(
            {
                output_col: when(salt.isNull(), lag("_last").over(window)).otherwise(
                    col(output_col)
                ),
                "_last": last("_last").over(full_window),
                "_settled": coalesce(salt, new_salt),
            }
        )
    return df.drop("_last", "_settled")


def on_previous_day(value: Column | str, keys: Sequence[str] = ()) -> Column:
    """Return the previous calendar day's value, or null. Requires one row per `day` and key."""
    window = Window.partitionBy(*keys).orderBy("day")
    return when(lag("day").over(window) == date_sub("day", 1), lag(value).over(window))
