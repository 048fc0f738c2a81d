"""Markov chain attribution of first purchases to traffic channels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, max_by, struct, when

from eventloom.frames import union_by_name
from eventloom.functions.labels import has_event_name
from eventloom.operators.joins import find_hot_keys, salted_join
from eventloom.operators.journeys import first_purchases, select_event_timeline
from eventloom.operators.timeline import with_previous
from eventloom.sources.scratch import cached
from eventloom.vocabulary import APP_OPEN

OTHER_CHANNEL = "other"
ATTRIBUTION_SCHEMA = pa.schema(
    [
        ("channel", pa.string()),
        ("touches", pa.int64()),
        ("base_probability", pa.float64()),
        ("removal_effect", pa.float64()),
        ("credit_share", pa.float64()),
    ]
)


def _get_touchpoints(events: DataFrame) -> DataFrame:
    """Return each user's app opens up to their first purchase, if any. `bought` flags buyers."""
    app_opens = select_event_timeline(events, APP_OPEN, "referrer")
    hot_keys = find_hot_keys(events.where(has_event_name(APP_OPEN)), "user_id")
    has_purchase = col("first_purchase_ts").isNotNull()
    return (
        salted_join(app_opens, first_purchases(events), "user_id", "left", hot_keys)
        .where(~has_purchase | (col("event_ts") <= col("first_purchase_ts")))
        .select(*app_opens.columns, has_purchase.alias("bought"))
    )


def _count_transitions(touchpoints: DataFrame) -> DataFrame:
    """Count channel transitions. `source` is null at a path's start, and `target` at its end."""
    transitions = with_previous(
        touchpoints, ["user_id"], col("channel"), "source"
    ).select("source", col("channel").alias("target"))
    last_channel = max_by("channel", struct("event_ts", "event_id"))
    terminal_transitions = touchpoints.groupBy("user_id", "bought").agg(
        last_channel.alias("source")
    )
    return (
        union_by_name(transitions, terminal_transitions)
        .groupBy("source", "target", "bought")
        .count()
    )


def _compute_removal_effects(transitions: list) -> list[dict]:
    """Compute removal effects by solving the full chain, then removing each channel in turn."""
    channels = sorted({target for _, target, _, _ in transitions if target is not None})
    channel_index = {channel: i for i, channel in enumerate(channels)}
    starts = np.zeros(len(channels))
    purchases = np.zeros(len(channels))
    transition_counts = np.zeros((len(channels), len(channels)))
    for source, target, has_purchase, count in transitions:
        if source is None:
            starts[channel_index[target]] = count
        elif target is not None:
            transition_counts[channel_index[source], channel_index[target]] = count
        elif has_purchase:
            purchases[channel_index[source]] = count
    touch_counts = starts + transition_counts.sum(axis=0)

    def compute_conversion_probability(removed_channel: str | None) -> float:
        indices = [
            channel_index[channel] for channel in channels if channel != removed_channel
        ]
        coefficients = (np.diag(touch_counts) - transition_counts)[
            np.ix_(indices, indices)
        ]
        return float(
            starts[indices]
            @ np.linalg.solve(coefficients, purchases[indices])
            / starts.sum()
        )

    baseline = compute_conversion_probability(None) if purchases.any() else 0.0
    effects = {
        channel: 1 - compute_conversion_probability(channel) / baseline
        for channel in channels
        if baseline
    }
    return [
        {
            "channel": channel,
            "touches": int(touch_counts[channel_index[channel]]),
            "base_probability": baseline,
            "removal_effect": effects.get(channel),
            "credit_share": (
                effects[channel] / sum(effects.values()) if effects else None
            ),
        }
        for channel in channels
    ]


def channel_removal_effect(events: DataFrame, top_n_channels: int = 10) -> DataFrame:
    """Compute the share of first purchases that would be lost by removing each channel.

    The most frequent referrers each get a channel and the rest are grouped as "other". Spark
    aggregates the transition counts, so the chain solved on the driver has only about a dozen
    states by default, regardless of data volume.
    """
    with cached(_get_touchpoints(events)) as touchpoints:
        counts = (
            touchpoints.where(col("referrer").isNotNull()).groupBy("referrer").count()
        )
        by_frequency = counts.orderBy(desc("count"), "referrer")
        top_referrers = [row.referrer for row in by_frequency.take(top_n_channels)]
        channel = when(col("referrer").isin(top_referrers), col("referrer")).otherwise(
            OTHER_CHANNEL
        )
        transitions = _count_transitions(
            touchpoints.withColumn("channel", channel)
        ).collect()
    return events.sparkSession.createDataFrame(
        pa.Table.from_pylist(_compute_removal_effects(transitions), ATTRIBUTION_SCHEMA)
    )
