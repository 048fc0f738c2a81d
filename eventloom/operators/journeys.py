"""User journey analysis: sessions, visits, funnels and checkouts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from eventloom.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_time,
    follows_within,
    to_micros,
    micros_between,
    add_duration,
    time_bucket,
)
from eventloom.functions.labels import (
    has_event_name,
    event_time_if_named,
    variant_label,
)
from eventloom.functions.payload import with_properties
from eventloom.functions.stats import money_total, safe_divide
from eventloom.operators.joins import find_hot_keys, salted_join
from eventloom.operators.models import is_order
from eventloom.operators.timeline import as_of_join, with_previous
from eventloom.vocabulary import (
    ADD_TO_CART,
    APP_OPEN,
    CHECKOUT_STARTED,
    PRODUCT_VIEW,
    PURCHASE_COMPLETED,
)

FUNNEL = (APP_OPEN, PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_STARTED, PURCHASE_COMPLETED)
PURCHASE_WINDOW = DAY
VISIT_GAP = 30 * MINUTE


def session_facts(events: DataFrame) -> DataFrame:
    """Return the time span, referrer, last event, counts and revenue per user and session id."""
    sort_key = struct("event_ts", "event_id")
    return (
        with_properties(events, "referrer", "order_id", "revenue")
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            max_by("event_name", sort_key).alias("last_event_name"),
            min_by("referrer", when(has_event_name(APP_OPEN), sort_key)).alias(
                "referrer"
            ),
            count("*").alias("events"),
            count_if(has_event_name(PRODUCT_VIEW)).alias("views"),
            count_if(has_event_name(ADD_TO_CART)).alias("cart_adds"),
            count_if(has_event_name(CHECKOUT_STARTED)).alias("checkouts"),
            count_if(is_order()).alias("orders"),
            money_total(when(is_order(), col("revenue"))).alias("revenue"),
        )
    )


def find_double_fired_events(
    events: DataFrame, max_gap: timedelta = SECOND
) -> DataFrame:
    """Find events that repeat an earlier event's user, session, name and payload within `max_gap`.

    Those four fields are shuffled only as a hash. Events are bucketed by time, and those near the
    end of a bucket are replicated to the next, so each bucket can be processed independently.
    """
    bucket_size = 60 * max_gap
    content = to_json(array("user_id", "session_id", "event_name", "properties"))
    event_bucket = time_bucket("event_ts", bucket_size)
    last_bucket = time_bucket(add_duration("event_ts", max_gap), bucket_size)
    fingerprints = events.select(
        unhex(sha2(content, 256)).alias("content"),
        "event_ts",
        "event_id",
        "event_name",
    ).withColumn("stretch", explode(sequence(event_bucket, last_bucket)))
    sort_key = struct("event_ts", "event_id")
    paired = with_previous(
        fingerprints, ["content", "stretch"], sort_key, "previous", brief=True
    )
    gap_micros = micros_between("previous.event_ts", "event_ts")
    return paired.where(
        (col("stretch") == event_bucket) & (gap_micros <= to_micros(max_gap))
    ).select(
        "event_id",
        col("previous.event_id").alias("previous_event_id"),
        "event_name",
        gap_micros.alias("gap_micros"),
    )


def _funnel_report(progress: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute user counts and conversion rates per variant and step from each user's `depth`."""
    user_counts = [count_if(col("depth") > index) for index in range(len(steps))]
    previous_counts = [lit(0), *user_counts]
    step_metrics = [
        struct(
            lit(index + 1).alias("step"),
            lit(name).alias("event_name"),
            user_counts[index].alias("users"),
            safe_divide(user_counts[index], previous_counts[index]).alias(
                "rate_from_previous"
            ),
            safe_divide(user_counts[index], user_counts[0]).alias("rate_from_start"),
        )
        for index, name in enumerate(steps)
    ]
    return (
        progress.groupBy("variant")
        .agg(array(*step_metrics).alias("report"))
        .select("variant", inline("report"))
    )


def ordered_funnel(
    events: DataFrame, steps: Sequence[str] = FUNNEL, horizon: timedelta = 7 * DAY
) -> DataFrame:
    """Count the users per variant who reached each funnel step in order within `horizon`.

    A user enters at their earliest first-step event and reaches each later step at its earliest
    event at or after the previous step. Their variant is the maximum across all their events, as
    in the user model.
    """
    hot_keys = find_hot_keys(events, "user_id")
    first_step_ts = F.min(event_time_if_named(steps[0]))
    progress = (
        events.groupBy("user_id")
        .agg(F.max("variant").alias("variant"), first_step_ts.alias("started_at"))
        .where(col("started_at").isNotNull())
        .withColumns(
            {
                "variant": variant_label(),
                "reached_at": col("started_at"),
                "depth": lit(1),
            }
        )
    )
    is_in_order = col("event_ts") >= col("reached_at")
    is_within_horizon = follows_within("started_at", "event_ts", horizon)
    for name in steps[1:]:
        step_events = events.where(has_event_name(name)).select("user_id", "event_ts")
        progress = (
            salted_join(step_events, progress, "user_id", "right", hot_keys)
            .groupBy("user_id", "variant", "started_at", "depth")
            .agg(
                F.min(when(is_in_order & is_within_horizon, col("event_ts"))).alias(
                    "reached_at"
                )
            )
            .withColumn(
                "depth", col("depth") + col("reached_at").isNotNull().cast("int")
            )
        )
    return _funnel_report(progress, steps)


def with_next_purchase(
    checkouts: DataFrame, purchases: DataFrame, window: timedelta = PURCHASE_WINDOW
) -> DataFrame:
    """Add the user's earliest `purchase` at or after each checkout, or null if none in `window`."""
    purchase = col("purchase")
    is_within_window = follows_within("event_ts", purchase["event_ts"], window)
    paired = as_of_join(checkouts, purchases, "user_id", "purchase", forward=True)
    return paired.withColumn("purchase", when(is_within_window, purchase))


def select_event_timeline(
    events: DataFrame, event_name: str, *properties: str
) -> DataFrame:
    """Select the user id, timestamp, event id and given properties of `event_name` events."""
    return with_properties(
        events.where(has_event_name(event_name)), *properties
    ).select("user_id", "event_ts", "event_id", *properties)


def first_purchases(events: DataFrame) -> DataFrame:
    """Return each user's first purchase timestamp, including purchases without an order id."""
    purchases = events.where(has_event_name(PURCHASE_COMPLETED))
    return purchases.groupBy("user_id").agg(
        F.min("event_ts").alias("first_purchase_ts")
    )


def checkout_next_purchase(
    events: DataFrame, window: timedelta = PURCHASE_WINDOW
) -> DataFrame:
    """Match every checkout to its next purchase, so that repeat buyers are also counted."""
    checkouts = select_event_timeline(events, CHECKOUT_STARTED)
    paired = with_next_purchase(
        checkouts, select_event_timeline(events, PURCHASE_COMPLETED, "revenue"), window
    )
    purchase = col("purchase")
    hot_keys = find_hot_keys(checkouts, "user_id")
    return salted_join(
        paired, first_purchases(events), "user_id", "left", hot_keys
    ).select(
        "event_id",
        "user_id",
        col("event_ts").alias("checkout_ts"),
        purchase["event_id"].alias("purchase_event_id"),
        elapsed_time("event_ts", purchase["event_ts"], SECOND).alias(
            "seconds_to_purchase"
        ),
        purchase["revenue"].alias("revenue"),
        (purchase["event_ts"] > col("first_purchase_ts")).alias("is_repeat"),
    )


def find_abandoned_checkouts(
    events: DataFrame, window: timedelta = PURCHASE_WINDOW
) -> DataFrame:
    """Find checkouts with no purchase in `window`. They count as abandoned after `expired_at`."""
    paired = with_next_purchase(
        select_event_timeline(events, CHECKOUT_STARTED, "cart_value"),
        select_event_timeline(events, PURCHASE_COMPLETED),
        window,
    )
    return paired.where(col("purchase").isNull()).select(
        "event_id",
        "user_id",
        col("event_ts").alias("checkout_ts"),
        add_duration("event_ts", window).alias("expired_at"),
        "cart_value",
    )


def visit_fragments(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Pre-aggregate events to one row per user, session id and time bucket of length `gap`.

    Events in a bucket are at most `gap` apart, so a bucket never spans two visits.
    Fragments from different batches can be unioned directly.
    """
    return events.groupBy(
        "user_id", time_bucket("event_ts", gap).alias("slot"), "session_id"
    ).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        count("*").alias("events"),
        count_if(has_event_name(PURCHASE_COMPLETED)).alias("purchases"),
    )


def with_visit_span(
    fragments: DataFrame, gap: timedelta = VISIT_GAP, by: Sequence[str] = ()
) -> DataFrame:
    """Set the start and end of each `visit_fragments` row to those of its visit, per `by` group.

    A visit ends after more than `gap` of inactivity. The windows that detect visit boundaries
    process one row per time bucket, regardless of the user's event volume.
    """
    user_keys = [*by, "user_id"]
    user_window = Window.partitionBy(user_keys).orderBy("slot")
    visit_window = Window.partitionBy(*user_keys, "visit")
    idle_micros = micros_between(lag("ended_at").over(user_window), "started_at")
    spans = (
        fragments.groupBy(*user_keys, "slot")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
        .withColumn("opens_visit", coalesce(idle_micros > to_micros(gap), lit(True)))
        .withColumn("visit", count_if("opens_visit").over(user_window))
        .select(
            *user_keys,
            "slot",
            F.min("started_at").over(visit_window).alias("started_at"),
            F.max("ended_at").over(visit_window).alias("ended_at"),
        )
    )
    return (
        fragments.drop("started_at", "ended_at")
        .join(spans, [*user_keys, "slot"])
        .drop("slot")
    )


def visit_totals(fragments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the fragments from `with_visit_span` by visit and any additional `keys`."""
    return fragments.groupBy("user_id", "started_at", "ended_at", *keys).agg(
        F.sum("events").alias("events"),
        count_distinct("session_id").alias("session_ids"),
        F.sum("purchases").alias("purchases"),
    )


def user_visits(fragments: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize `visit_fragments` into visits that end after more than `gap` of inactivity."""
    return visit_totals(with_visit_span(fragments, gap))
