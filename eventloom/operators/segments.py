"""Conversion rate changes and traffic mix shifts by channel, device and country."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, row_number, when

from eventloom.functions.clock import DAY, to_utc_date, start_of_day, utc_day
from eventloom.functions.stats import rounded_abs, safe_divide, total
from eventloom.operators.marts import checkout_starters
from eventloom.operators.timeline import on_previous_day
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import SEGMENT_DIMENSIONS


def count_by_segment(
    starters: DataFrame, dimensions: Sequence[str], *keys: str
) -> DataFrame:
    """Count `starters` and `converters` per key, `dimension` and `segment`."""
    return (
        starters.unpivot([*keys, "converted"], list(dimensions), "dimension", "segment")
        .groupBy(*keys, "dimension", "segment")
        .agg(count("*").alias("starters"), count_if("converted").alias("converters"))
    )


def segment_top_deltas(
    events: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    k: int = 2,
    first_day: date | None = None,
) -> DataFrame:
    """Return each day's top `k` segments by absolute conversion change from the prior calendar day."""
    starters = checkout_starters(events, segments=dimensions)
    if first_day:
        starters = starters.where(col("event_day") >= start_of_day(first_day - DAY))
    segment_keys = ("dimension", "segment")
    deltas = (
        count_by_segment(
            starters.withColumn("day", utc_day("event_day")), dimensions, "day"
        )
        .withColumn("rate", safe_divide("converters", "starters"))
        .withColumns(
            {
                "prev_starters": on_previous_day("starters", segment_keys),
                "prev_rate": on_previous_day("rate", segment_keys),
            }
        )
        .where(col("prev_rate").isNotNull())
        .withColumn("delta_pp", 100 * (col("rate") - col("prev_rate")))
    )
    rank_window = Window.partitionBy("day").orderBy(
        rounded_abs(col("delta_pp")).desc(), *segment_keys
    )
    return deltas.select(
        "day",
        row_number().over(rank_window).alias("rank"),
        *segment_keys,
        "starters",
        "prev_starters",
        "rate",
        "prev_rate",
        "delta_pp",
    ).where(col("rank") <= k)


def traffic_mix_shift(
    events: DataFrame,
    as_of: datetime,
    days: int = 7,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Decompose the change in conversion between two periods into a mix effect and a rate effect.

    The periods are the last `days` complete days and the `days` before them. Within a dimension
    all effects add up to the overall change in percentage points (Kitagawa, 1955). The result is
    empty if either period has no checkouts.
    """
    end = start_of_day(to_utc_date(as_of))
    day = col("event_day")
    starters = (
        checkout_starters(events, segments=dimensions)
        .where((day >= end - 2 * days * DAY) & (day < end))
        .withColumn("period", when(day < end - days * DAY, "before").otherwise("after"))
    )
    periods = ("before", "after")
    counts = (
        count_by_segment(starters, dimensions, "period")
        .groupBy("dimension", "segment")
        .agg(
            *[
                total(when(col("period") == period, col(metric))).alias(
                    f"{metric}_{period}"
                )
                for period in periods
                for metric in ("starters", "converters")
            ]
        )
    )
    counts = materialize(counts, "segment-counts")
    # Every starter is in one segment of each dimension, so any dimension gives the totals.
    first_dim_counts = counts.where(col("dimension") == dimensions[0])
    shares = [
        safe_divide(
            f"starters_{p}", first_dim_counts.agg(F.sum(f"starters_{p}")).scalar()
        )
        for p in periods
    ]
    rates = [safe_divide(f"converters_{p}", f"starters_{p}") for p in periods]
    # A segment missing from one period uses the other period's rate, so it has only a mix effect.
    old_rate = coalesce(*rates)
    new_rate = coalesce(*reversed(rates))
    old_share, new_share = shares
    return counts.select(
        "dimension",
        "segment",
        *[
            share.alias(f"share_{period}")
            for share, period in zip(shares, periods, strict=True)
        ],
        *[
            rate.alias(f"rate_{period}")
            for rate, period in zip(rates, periods, strict=True)
        ],
        (100 * (new_share - old_share) * (old_rate + new_rate) / 2).alias(
            "mix_effect_pp"
        ),
        (100 * (new_rate - old_rate) * (old_share + new_share) / 2).alias(
            "rate_effect_pp"
        ),
    ).dropna(subset=["share_before", "share_after"])
