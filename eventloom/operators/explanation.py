"""Why did revenue or conversion move from one day to the next, and is the move real?

A day's KPI is a sum over channels, and each channel's part is a product with one factor for each
possible cause. Rates are those that complete tracking would have shown; the last factor,
`lost_events`, scales them back to what was reported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    least,
    lit,
    row_number,
    sqrt,
    when,
)

from eventloom.frames import union_with_labels
from eventloom.functions.clock import (
    DAY,
    to_utc_date,
    follows_within,
    start_of_day,
    utc_day,
)
from eventloom.functions.labels import (
    has_event_name,
    event_time_if_named,
    variant_label,
)
from eventloom.functions.payload import with_properties
from eventloom.functions.stats import (
    Z_95,
    rounded_abs,
    rate_or_zero,
    rate_variance,
    safe_divide,
    total,
)
from eventloom.operators.joins import lookup_join
from eventloom.operators.kpis import CONVERSION_WINDOW, with_earlier_purchases
from eventloom.operators.losses import lost_events
from eventloom.operators.models import is_order
from eventloom.operators.periods import filter_since
from eventloom.operators.timeline import on_previous_day
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import CHECKOUT_STARTED, PURCHASE_COMPLETED, UNKNOWN

REAL = "real"
DATA_ISSUE = "data_issue"
NOISE = "noise"

TRAFFIC_MIX = "traffic_mix"
LOST_EVENTS = "lost_events"


def _daily_channel_counts(events: DataFrame, first_day: date) -> DataFrame:
    """Per day and channel: the counts behind both KPIs. A user has one channel a day."""
    amount = when(is_order(), col("revenue").cast("double"))
    sums = {
        "checkouts": has_event_name(CHECKOUT_STARTED).cast("long"),
        "purchases": has_event_name(PURCHASE_COMPLETED).cast("long"),
        "orders": amount.isNotNull().cast("long"),
        "revenue": amount,
        "squares": amount * amount,
    }
    recent = with_properties(
        filter_since(events, start_of_day(first_day)), "referrer", "order_id", "revenue"
    )
    user = Window.partitionBy("user_id")
    user_day = Window.partitionBy("user_id", "day")
    checkout = col("checkout_ts")
    first_purchase = col("first_purchase_ts")
    converted = follows_within(checkout, first_purchase, CONVERSION_WINDOW)
    return (
        with_earlier_purchases(
            recent.withColumn("day", utc_day("event_ts")), events, first_day
        )
        .groupBy("user_id", "day", variant_label().alias("variant"))
        .agg(
            F.max("referrer").alias("channel"),
            F.min(event_time_if_named(CHECKOUT_STARTED)).alias("checkout_ts"),
            F.min(event_time_if_named(PURCHASE_COMPLETED)).alias("purchase_ts"),
            *[total(value).alias(name) for name, value in sums.items()],
        )
        .withColumn("first_purchase_ts", F.min("purchase_ts").over(user))
        .withColumn("channel", coalesce(F.max("channel").over(user_day), lit(UNKNOWN)))
        .withColumn(
            "stands_for_user", col("variant") == F.min("variant").over(user_day)
        )
        .where(col("day").isNotNull())
        .groupBy("day", "channel")
        .agg(
            count_if("stands_for_user").alias("users"),
            count(checkout).alias("starters"),
            (count(checkout) - count_if(first_purchase < checkout)).alias(
                "first_timers"
            ),
            count_if(converted).alias("converters"),
            *[F.sum(name).alias(name) for name in sums],
        )
    )


def _daily_totals(
    events: DataFrame, channels: DataFrame, first_day: date, as_of: datetime
) -> DataFrame:
    """Every day, empty or not, with its losses and each count's total as `all_<count>`."""
    counts = channels.drop("day", "channel").columns
    totals = channels.groupBy("day").agg(
        *[F.sum(name).alias(f"all_{name}") for name in counts]
    )
    losses = lost_events(
        events, (CHECKOUT_STARTED, PURCHASE_COMPLETED), first_day, as_of
    )
    return losses.join(totals, "day", "left").fillna(0)


def _tracking_coverage(usable: str, arrived: str, name: str) -> Column:
    """The share of a day's events of one name that arrived and can be used."""
    return coalesce(safe_divide(usable, col(arrived) + col(f"lost_{name}")), lit(1.0))


@dataclass(frozen=True)
class Kpi:
    """A day's `value` and its `variance`, and the factors of the whole day and of one channel."""

    value: Column
    variance: Column
    has_channels: Column
    day_factors: dict[str, Column]
    channel_factors: dict[str, Column]


def _build_revenue_kpi() -> Kpi:
    """Order revenue. A purchase without an order id or a readable amount counts as lost."""
    tracked_orders = _tracking_coverage(
        "all_orders", "all_purchases", PURCHASE_COMPLETED
    )
    tracked_traffic = _tracking_coverage("traffic", "traffic", "traffic")
    checkouts = safe_divide(
        "checkouts",
        _tracking_coverage("all_checkouts", "all_checkouts", CHECKOUT_STARTED),
    )
    orders = safe_divide("orders", tracked_orders)
    # Orders without any checkout still had one each; otherwise their revenue would go missing.
    checkouts = (
        when(checkouts > 0, checkouts).when(orders > 0, orders).otherwise(checkouts)
    )
    return Kpi(
        value=col("all_revenue"),
        variance=col("all_squares"),
        has_channels=col("all_users") > 0,
        day_factors={
            "traffic_volume": safe_divide("all_users", tracked_traffic),
            LOST_EVENTS: tracked_orders,
        },
        channel_factors={
            TRAFFIC_MIX: safe_divide("users", "all_users"),
            "checkout_starts": safe_divide(
                checkouts, safe_divide("users", tracked_traffic)
            ),
            "checkout_completion": safe_divide(orders, checkouts),
            "order_value": safe_divide("revenue", "orders"),
        },
    )


def _build_conversion_kpi() -> Kpi:
    """The conversion mart's rate, variants pooled, or 0. Those who bought before cannot convert."""
    tracked = coalesce(
        safe_divide(
            _tracking_coverage("all_purchases", "all_purchases", PURCHASE_COMPLETED),
            _tracking_coverage("all_checkouts", "all_checkouts", CHECKOUT_STARTED),
        ),
        lit(0.0),
    )
    # A lost checkout takes its outcome with it, so it cannot raise the rate.
    tracked = least(tracked, lit(1.0))
    rate = rate_or_zero("all_converters", "all_starters")
    return Kpi(
        value=rate,
        variance=coalesce(rate_variance(rate, col("all_starters")), lit(0.0)),
        has_channels=(col("all_starters") > 0) | (tracked > 0),
        day_factors={LOST_EVENTS: tracked},
        channel_factors={
            TRAFFIC_MIX: safe_divide("starters", "all_starters"),
            "repeat_buyers": safe_divide("first_timers", "starters"),
            "checkout_completion": safe_divide(
                safe_divide("converters", "first_timers"), tracked
            ),
        },
    )


KPIS: dict[str, Callable[[], Kpi]] = {
    "revenue": _build_revenue_kpi,
    "conversion": _build_conversion_kpi,
}


def _decompose_change(old: Sequence[Column], new: Sequence[Column]) -> list[Column]:
    """Split the change of a product among its factors, so that the parts add up exactly.

    The factors are switched from their old to their new value one by one, first to last and last
    to first, and the two are averaged.
    """
    return [
        (new[at] - old[at])
        * (prod(new[:at] + old[at + 1 :]) + prod(old[:at] + new[at + 1 :]))
        / 2
        for at in range(len(old))
    ]


def _daily_effects(channels: DataFrame, days: DataFrame, kpi: Kpi) -> DataFrame:
    """Per day: the KPI then and the day before, their variance, and one column for each cause.

    A factor that is undefined on one day is taken as unchanged, except that a channel which is
    absent while others are present has no share of the traffic.
    """
    of_day = {
        "value": kpi.value,
        "variance": kpi.variance,
        "has_channels": kpi.has_channels,
    }
    of_day |= kpi.day_factors
    day_pairs = days.select(
        "day", *[value.alias(f"new_{name}") for name, value in of_day.items()]
    )
    day_pairs = day_pairs.withColumns(
        {f"old_{n}": on_previous_day(f"new_{n}", ()) for n in of_day}
    )
    # Each channel's row serves as the new side of its own day and as the old side of the next.
    channel_pairs = (
        lookup_join(channels, days, "day", "inner")
        .withColumn("age", explode(lit([0, 1])))
        .groupBy(date_add("day", "age").alias("day"), "channel")
        .agg(
            *[
                F.max(when(col("age") == age, factor)).alias(f"{side}_{cause}")
                for age, side in enumerate(("new", "old"))
                for cause, factor in kpi.channel_factors.items()
            ]
        )
    )
    causes = [*kpi.day_factors, *kpi.channel_factors]
    filled = {
        f"{side}_{cause}": coalesce(
            f"{side}_{cause}",
            when(col(f"{side}_has_channels") & lit(cause == TRAFFIC_MIX), 0.0),
            f"{other}_{cause}",
            lit(0.0),
        )
        for side, other in (("old", "new"), ("new", "old"))
        for cause in causes
    }
    old, new = ([col(f"{side}_{cause}") for cause in causes] for side in ("old", "new"))
    return (
        lookup_join(channel_pairs, day_pairs, "day", "inner")
        .withColumns(filled)
        .groupBy(
            "day",
            col("new_value").alias("value"),
            col("old_value").alias("previous_value"),
            (col("old_variance") + col("new_variance")).alias("variance"),
        )
        .agg(
            *[
                F.sum(effect).alias(cause)
                for cause, effect in zip(causes, _decompose_change(old, new))
            ]
        )
    )


def _classify_changes(effects: DataFrame, today: date, z: float) -> DataFrame:
    change = col("value") - col("previous_value")
    is_complete = col("day") < today
    verdict = (
        when(~is_complete | (safe_divide(LOST_EVENTS, change) >= 0.5), DATA_ISSUE)
        .when((change != 0) & (F.abs(change) >= z * sqrt("variance")), REAL)
        .otherwise(NOISE)
    )
    findings = {
        "change": change,
        "z_score": safe_divide(change, sqrt("variance")),
        "day_is_complete": is_complete,
        "verdict": verdict,
    }
    kept = ["day", "value", "previous_value"]
    causes = effects.drop(*kept, "variance").columns
    return effects.withColumns(findings).unpivot(
        [*kept, *findings], causes, "cause", "effect"
    )


def kpi_change_explanation(
    events: DataFrame,
    as_of: datetime,
    days: int = 7,
    z: float = Z_95,
    kpis: Sequence[str] = ("revenue",),
) -> DataFrame:
    """Per KPI of `KPIS` and recent day: its change on the day before, a verdict and ranked causes.

    The `effect`s of a day add up to its `change`. The `verdict` is `data_issue` if the day is not
    over or if lost and unusable events explain at least half of the change, `noise` if the change
    is within `z` standard errors, and otherwise `real`.
    """
    today = to_utc_date(as_of)
    first_day = today - days * DAY
    channels = materialize(
        _daily_channel_counts(events, first_day - DAY), "channel-days"
    )
    calendar = materialize(
        _daily_totals(events, channels, first_day - DAY, as_of), "days"
    )
    judged = {
        name: _classify_changes(
            _daily_effects(channels, calendar, KPIS[name]()), today, z
        )
        for name in kpis
    }
    by_size = Window.partitionBy("kpi", "day").orderBy(
        rounded_abs(col("effect")).desc(), "cause"
    )
    return (
        union_with_labels("kpi", judged)
        .where(col("day") >= first_day)
        .withColumn("rank", row_number().over(by_size))
    )
