"""Propensity models for checkout conversion, user retention and treatment effect.

Features are point-in-time correct: they only use data available at prediction time.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    lead,
    lit,
    log1p,
    row_number,
    when,
)

from eventloom.functions.clock import (
    DAY,
    HOUR,
    elapsed_time,
    follows_within,
    add_duration,
    start_of_day,
    utc_day,
)
from eventloom.functions.labels import (
    in_arm,
    has_event_name,
    event_time_if_named,
    variant_label,
)
from eventloom.functions.payload import may_have_properties, with_properties
from eventloom.learning.classifier import fit_classifier
from eventloom.operators.joins import find_hot_keys, salted_join
from eventloom.operators.journeys import (
    FUNNEL,
    PURCHASE_WINDOW,
    select_event_timeline,
    with_next_purchase,
)
from eventloom.operators.timeline import as_of_join
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import (
    APP_OPEN,
    VARIANTS,
    CHECKOUT_STARTED,
    CONTROL,
    PURCHASE_COMPLETED,
    SIGNUP_COMPLETED,
    TREATMENT,
    UNKNOWN,
)

# A wide prior on the weights, so that each platform and arm is fitted to its own observed rate.
EFFECT_PRIOR_STDDEV = 2.5


def _safe_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def _cart_features() -> dict[str, Column]:
    return {
        "log_cart": _safe_log1p("cart_value"),
        "has_cart": col("cart_value").isNotNull(),
    }


def _strict_as_of_join(
    checkouts: DataFrame, prior_events: DataFrame, output_column: str
) -> DataFrame:
    shifted_events = prior_events.withColumn(
        "event_ts", add_duration("event_ts", timedelta.resolution)
    )
    return as_of_join(checkouts, shifted_events, "user_id", output_column)


def checkout_examples(events: DataFrame) -> DataFrame:
    """Build a conversion label for each checkout, with features from it and earlier events."""
    checkouts = with_properties(
        events.where(has_event_name(CHECKOUT_STARTED)), "cart_value", "promo_id"
    )
    checkout_columns = (
        "user_id",
        "event_ts",
        "event_id",
        "variant",
        "cart_value",
        "promo_id",
    )
    purchases = select_event_timeline(events, PURCHASE_COMPLETED)
    examples = with_next_purchase(checkouts.select(*checkout_columns), purchases)
    examples = _strict_as_of_join(examples, purchases, "last_purchase")
    app_opens = select_event_timeline(events, APP_OPEN, "platform", "referrer")
    examples = _strict_as_of_join(examples, app_opens, "last_open")
    hours_since_purchase = elapsed_time("last_purchase.event_ts", "event_ts", HOUR)
    features = {
        **_cart_features(),
        "has_promo": col("promo_id").isNotNull(),
        "has_bought": col("last_purchase").isNotNull(),
        "log_hours_since_purchase": _safe_log1p(hours_since_purchase),
        "referrer": col("last_open.referrer"),
        "platform_arm": concat_ws(
            ":", "last_open.platform", variant_label() == TREATMENT
        ),
    }
    label = col("purchase").isNotNull().cast("int").alias("label")
    return examples.withColumns(features).select(
        "event_id", "event_ts", label, *features
    )


def checkout_conversion_model(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Score checkouts in the date range, training on those with a known outcome by `first_day`."""
    end = start_of_day(last_day) + DAY
    examples = materialize(
        checkout_examples(events).where(col("event_ts") < end), "checkouts"
    )
    features = examples.drop("event_id", "event_ts", "label").columns
    start = start_of_day(first_day)
    model = fit_classifier(
        examples.where(col("event_ts") < start - PURCHASE_WINDOW), features
    )
    scored = model.score(examples.where(col("event_ts") >= start))
    return scored.select("event_id", "label", "probability")


def return_examples(events: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Build first-day activity features and a retention label for each user who opened the app."""
    event_names = (*FUNNEL, SIGNUP_COMPLETED)
    user_days = events.groupBy("user_id", utc_day("event_ts").alias("cohort_day")).agg(
        count("*").alias("events"),
        *[count_if(has_event_name(name)).alias(name) for name in event_names],
    )
    user_window = Window.partitionBy("user_id").orderBy("cohort_day")
    returned = (
        datediff(lead("cohort_day").over(user_window), "cohort_day") <= horizon_days
    )
    return (
        user_days.where(col(APP_OPEN) > 0)
        .withColumns(
            {
                "label": when(returned, 1).otherwise(0),
                "is_first": row_number().over(user_window) == 1,
            }
        )
        .where("is_first")
        .select(
            "user_id",
            "cohort_day",
            "label",
            *[
                _safe_log1p(column).alias(f"log_{column}")
                for column in ("events", *event_names)
            ],
        )
    )


def return_model(
    events: DataFrame, first_day: date, last_day: date, horizon_days: int = 7
) -> DataFrame:
    """Score cohorts in the date range, training on those with a known outcome by `first_day`."""
    cohort = col("cohort_day")
    examples = materialize(
        return_examples(events, horizon_days).where(cohort <= last_day), "first-days"
    )
    features = examples.drop("user_id", "cohort_day", "label").columns
    model = fit_classifier(
        examples.where(cohort < first_day - horizon_days * DAY), features
    )
    scored = model.score(examples.where(cohort >= first_day))
    return scored.select("user_id", "cohort_day", "label", "probability")


def _first_checkouts(events: DataFrame, experiment_key: str) -> DataFrame:
    """Return single-arm users who checked out in that arm, with the first such time as `anchor`."""
    arm = when(col(CONTROL), CONTROL).otherwise(TREATMENT)
    return (
        events.where((col("experiment_key") == experiment_key) & in_arm())
        .groupBy("user_id")
        .agg(
            *[bool_or(in_arm(variant)).alias(variant) for variant in VARIANTS],
            F.min(event_time_if_named(CHECKOUT_STARTED)).alias("anchor"),
        )
        .where((col(CONTROL) != col(TREATMENT)) & col("anchor").isNotNull())
        .select("user_id", "anchor", arm.alias("variant"))
    )


def treatment_examples(events: DataFrame, experiment_key: str) -> DataFrame:
    """Build features and a first-checkout conversion label for each user in an experiment.

    `device` is the feature version of `platform`. It ignores a purchase with the same timestamp
    as the checkout, which would leak the label.
    """
    is_checkout = has_event_name(CHECKOUT_STARTED)
    is_purchase = has_event_name(PURCHASE_COMPLETED)
    relevant_events = events.where(
        is_checkout | is_purchase | may_have_properties(events, "platform")
    )
    relevant_events = with_properties(relevant_events, "platform", "cart_value").select(
        "user_id", "event_ts", "event_name", "platform", "cart_value"
    )
    ts, anchor = col("event_ts"), col("anchor")

    def resolve_platform(condition: Column) -> Column:
        return coalesce(F.max(when(condition, col("platform"))), lit(UNKNOWN))

    is_conversion = is_purchase & follows_within(anchor, ts, PURCHASE_WINDOW)
    first_checkouts = _first_checkouts(events, experiment_key)
    return (
        salted_join(
            relevant_events,
            first_checkouts,
            "user_id",
            "inner",
            find_hot_keys(events, "user_id"),
        )
        .groupBy("user_id", "variant")
        .agg(
            resolve_platform(ts <= anchor).alias("platform"),
            bool_or(is_conversion).cast("int").alias("label"),
            resolve_platform((ts <= anchor) & ~is_conversion).alias("device"),
            F.max(when(is_checkout & (ts == anchor), col("cart_value"))).alias(
                "cart_value"
            ),
        )
        .withColumns(_cart_features())
    )


def treatment_effect_model(events: DataFrame, experiment_key: str) -> DataFrame:
    """Predict each user's purchase probability under both arms, with the uplift as `effect`."""

    def with_arm_features(arm: Column, users: DataFrame) -> DataFrame:
        return users.withColumns(
            {"arm": arm, "device_arm": concat_ws(":", "device", arm)}
        )

    users = materialize(treatment_examples(events, experiment_key), "experiment-users")
    features = ("device", "arm", "device_arm", *_cart_features())
    model = fit_classifier(
        with_arm_features(col("variant"), users), features, EFFECT_PRIOR_STDDEV
    )
    for arm in VARIANTS:
        users = model.score(with_arm_features(lit(arm), users), f"p_{arm}")
    predictions = users.select(
        "user_id", "variant", "platform", "label", "p_control", "p_treatment"
    )
    return predictions.withColumn("effect", col("p_treatment") - col("p_control"))
