"""Promotion performance, campaign attribution and product rankings."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from eventloom.functions.clock import DAY, to_micros, micros_between, utc_day
from eventloom.functions.labels import has_event_name
from eventloom.functions.payload import filter_by_property, with_properties
from eventloom.functions.stats import money_total, safe_divide
from eventloom.operators.joins import lookup_join
from eventloom.operators.models import order_events
from eventloom.operators.periods import filter_since
from eventloom.operators.timeline import as_of_join
from eventloom.vocabulary import (
    ADD_TO_CART,
    APP_OPEN,
    CHECKOUT_STARTED,
    PRODUCT_VIEW,
    PURCHASE_COMPLETED,
    UNKNOWN,
)


def _aggregate_promo_metrics(events: DataFrame, *keys: str) -> DataFrame:
    """Count distinct viewers, starters and purchasers, and sum purchase revenue, per key.

    Per-user flags give the three distinct counts without shuffling each event three times.
    """
    funnel_steps = {
        "viewers": PRODUCT_VIEW,
        "starters": CHECKOUT_STARTED,
        "purchasers": PURCHASE_COMPLETED,
    }
    return (
        events.groupBy(*keys, "user_id")
        .agg(
            *[
                bool_or(has_event_name(name)).alias(metric)
                for metric, name in funnel_steps.items()
            ],
            F.sum(when(has_event_name(PURCHASE_COMPLETED), col("revenue"))).alias(
                "revenue"
            ),
        )
        .groupBy(*keys)
        .agg(
            *[count_if(metric).alias(metric) for metric in funnel_steps],
            money_total("revenue").alias("revenue"),
        )
    )


def promo_performance(
    events: DataFrame, promo_id: str, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return daily metrics for one promotion. Revenue includes purchases without an order id."""
    tagged = (
        filter_by_property(
            filter_since(events, as_of - days * DAY), "promo_id", "revenue"
        )
        .where(col("promo_id") == promo_id)
        .withColumn("day", utc_day("event_ts"))
    )
    return _aggregate_promo_metrics(tagged, "day", "promo_id").withColumnRenamed(
        "starters", "checkout_starters"
    )


def promo_vs_baseline(events: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Compare each promotion's revenue and checkout conversion with those of untagged events."""
    recent = filter_since(events, as_of - days * DAY)
    tagged = filter_by_property(recent, "promo_id", "revenue")
    checkout_events = recent.where(has_event_name(CHECKOUT_STARTED, PURCHASE_COMPLETED))
    untagged = with_properties(
        checkout_events, "promo_id", "revenue", for_filtering=True
    ).where(col("promo_id").isNull())
    metrics = {name: col(name) for name in ("starters", "purchasers", "revenue")}
    metrics["conversion"] = safe_divide("purchasers", "starters").alias("conversion")
    baseline = (
        _aggregate_promo_metrics(untagged).select(struct(*metrics.values())).scalar()
    )
    return (
        _aggregate_promo_metrics(tagged, "promo_id")
        .withColumn("baseline", baseline)
        .select(
            "promo_id",
            *metrics.values(),
            *[col("baseline")[name].alias(f"baseline_{name}") for name in metrics],
            (100 * (metrics["conversion"] - col("baseline.conversion"))).alias(
                "gap_pp"
            ),
        )
    )


def _promotion_at(periods: Column, ts: Column) -> Column:
    """Return the campaign's promotion valid at `ts`. If periods overlap, use the latest to start."""
    active_periods = F.filter(
        periods,
        lambda period: (period["valid_from"] <= ts)
        & (period["valid_to"].isNull() | (period["valid_to"] > ts)),
    )
    return array_max(active_periods)["promo_id"]


def promo_campaign_attribution(
    events: DataFrame, campaign_map: DataFrame, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Attribute each order to its own promotion tag, falling back to the last-touch campaign.

    The last touch is the buyer's latest app open with a `utm_campaign` within the lookback window.
    `campaign_map` resolves that campaign to the promotion valid at the time of the app open.
    """
    orders = order_events(events, "revenue", "promo_id").select(
        "user_id",
        "event_ts",
        "event_id",
        "order_id",
        "revenue",
        col("promo_id").alias("tag"),
    )
    touches = filter_by_property(
        events.where(has_event_name(APP_OPEN)), "utm_campaign"
    ).select("user_id", "event_ts", "event_id", "utm_campaign")
    touch = col("touch")
    within_lookback = micros_between(touch["event_ts"], "event_ts") <= to_micros(
        lookback
    )
    orders_with_touch = as_of_join(orders, touches, "user_id", "touch").withColumn(
        "utm_campaign", when(within_lookback, touch["utm_campaign"])
    )
    period = struct("valid_from", "mapping_id", "valid_to", "promo_id")
    periods = campaign_map.groupBy("utm_campaign").agg(
        collect_list(period).alias("periods")
    )
    tagged_promo = col("tag")
    mapped_promo = col("mapped")
    return (
        lookup_join(orders_with_touch, periods, "utm_campaign")
        .withColumn("mapped", _promotion_at(col("periods"), touch["event_ts"]))
        .select(
            "event_id",
            "order_id",
            "revenue",
            "utm_campaign",
            coalesce(tagged_promo, mapped_promo).alias("promo_id"),
            when(tagged_promo.isNotNull(), "tag")
            .when(mapped_promo.isNotNull(), "campaign")
            .otherwise("none")
            .alias("attributed_by"),
        )
    )


def top_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products per category, ranked by distinct add-to-cart users.

    A product's category is the most frequent one in its view events; ties go to the smallest value.
    """
    is_view = has_event_name(PRODUCT_VIEW)
    is_cart_add = has_event_name(ADD_TO_CART)
    properties = ("product_id", "category", "price", "quantity")
    interactions = filter_by_property(
        events.where(is_view | is_cart_add), *properties
    ).select(
        "product_id",
        "user_id",
        when(is_view, col("category")).alias("category"),
        is_view.alias("viewed"),
        when(is_cart_add, col("price") * col("quantity")).alias("value"),
    )
    # Two grouping sets share one scan: by user for distinct counts, by category to find the mode.
    partial_aggs = interactions.groupingSets(
        [["product_id", "user_id"], ["product_id", "category"]],
        "product_id",
        "user_id",
        "category",
    ).agg(
        count_if("viewed").alias("views"),
        count_if(~col("viewed")).alias("cart_adds"),
        F.sum("value").alias("value"),
    )
    is_user_row = col("user_id").isNotNull()
    category = col("category")
    category_sort_key = when(category.isNotNull(), struct(-col("views"), category))
    products = partial_aggs.groupBy("product_id").agg(
        coalesce(F.min(category_sort_key)["category"], lit(UNKNOWN)).alias("category"),
        count_if(is_user_row & (col("views") > 0)).alias("viewers"),
        count_if(is_user_row & (col("cart_adds") > 0)).alias("cart_users"),
        money_total(when(is_user_row, col("value"))).alias("cart_value"),
    )
    # Spark applies the rank limit inside every task before it shuffles by category.
    rank_window = Window.partitionBy("category").orderBy(
        desc("cart_users"), desc("viewers"), "product_id"
    )
    return products.select(
        "category",
        row_number().over(rank_window).alias("rank"),
        "product_id",
        "viewers",
        "cart_users",
        "cart_value",
    ).where(col("rank") <= k)
