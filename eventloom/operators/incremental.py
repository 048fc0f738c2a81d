"""Incremental changesets for stored models, computed from newly arrived events.

Each `*_changes` function takes the `stored` rows, the event `history` they were computed from and
the new `arrivals`. It returns the rows to upsert, plus the rows to delete flagged in
`DELETED_COLUMN`. Applying the changeset is equivalent to a full rebuild, however late the events
arrive. Only users with new events are recomputed.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, struct, when

from eventloom.frames import union_by_name
from eventloom.functions.clock import utc_day
from eventloom.functions.labels import has_event_name
from eventloom.operators.joins import lookup_join
from eventloom.operators.marts import (
    RETENTION_OFFSETS,
    activation_daily,
    cohort_counts,
    conversion_daily,
    with_activation_rate,
    with_conversion_rate,
    with_retention_rates,
)
from eventloom.operators.models import (
    merge_user_records,
    fct_orders,
    fct_user_purchases,
    stg_users,
)
from eventloom.schemas import DELETED_COLUMN
from eventloom.vocabulary import (
    APP_OPEN,
    CHECKOUT_STARTED,
    PURCHASE_COMPLETED,
    SIGNUP_COMPLETED,
)


def filter_affected_users(arrivals: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `df` to the users present in `arrivals`."""
    return lookup_join(
        df, arrivals.select("user_id").distinct(), "user_id", "left_semi"
    )


def _compute_count_changes(
    stored: DataFrame,
    history: DataFrame,
    arrivals: DataFrame,
    count_fn: Callable[..., DataFrame],
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the changeset for a mart whose counts are additive across users.

    Affected users are aggregated twice in one pass: without the new events, to subtract their old
    contribution, and with them, to add the new one.
    """
    signed_events = union_by_name(
        filter_affected_users(arrivals, history).withColumn(
            "sign", explode(lit([-1, 1]))
        ),
        arrivals.withColumn("sign", lit(1)),
    )
    has_changed = reduce(
        or_, [F.sum(col("sign") * col(measure)) != 0 for measure in measures]
    )
    weight = coalesce("sign", lit(1))
    return (
        union_by_name(stored, count_fn(signed_events, by=["sign"]))
        .groupBy(*keys)
        .agg(
            has_changed.alias("moved"),
            *[F.sum(weight * col(name)).alias(name) for name in measures],
        )
        .where("moved")
        .select(*keys, *measures, (greatest(*measures) == 0).alias(DELETED_COLUMN))
    )


def _select_step_events(events: DataFrame, *event_names: str) -> DataFrame:
    return events.where(has_event_name(*event_names)).select(
        "user_id", "event_name", "variant", "event_ts"
    )


def activation_changes(
    stored: DataFrame, history: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compute the activation mart changeset. Opens and signups count once per user and day."""
    event_names = (APP_OPEN, SIGNUP_COMPLETED)
    return with_activation_rate(
        _compute_count_changes(
            stored,
            _select_step_events(history, *event_names),
            _select_step_events(arrivals, *event_names),
            activation_daily,
            keys=("event_day", "variant"),
            measures=("users_opened", "users_signed_up"),
        )
    )


def conversion_milestones(events: DataFrame) -> DataFrame:
    """Return each user's first checkout and purchase per day, which determine conversion."""
    return (
        _select_step_events(events, CHECKOUT_STARTED, PURCHASE_COMPLETED)
        .groupBy("user_id", "event_name", "variant", utc_day("event_ts").alias("day"))
        .agg(F.min("event_ts").alias("event_ts"))
    )


def conversion_changes(
    stored: DataFrame, history: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compute the conversion mart changeset.

    A late-arriving first purchase can remove a conversion from any other day.
    """
    event_names = (CHECKOUT_STARTED, PURCHASE_COMPLETED)
    return with_conversion_rate(
        _compute_count_changes(
            stored,
            _select_step_events(history, *event_names),
            _select_step_events(arrivals, *event_names),
            conversion_daily,
            keys=("event_day", "variant"),
            measures=("users_started_checkout", "users_purchased_24h"),
        )
    )


def retention_changes(
    stored: DataFrame, history: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compute the retention mart changeset.

    A late-arriving app open can move a user to an earlier cohort and leave the old one empty.
    """
    return with_retention_rates(
        _compute_count_changes(
            stored,
            _select_step_events(history, APP_OPEN),
            _select_step_events(arrivals, APP_OPEN),
            partial(cohort_counts, offsets=RETENTION_OFFSETS),
            keys=("cohort_day", "variant"),
            measures=(
                "users_in_cohort",
                *[f"users_retained_d{day}" for day in RETENTION_OFFSETS],
            ),
        )
    )


def user_changes(
    stored: DataFrame, _history: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compute the user table changeset. The stored rows already summarize the relevant history."""
    return merge_user_records(
        union_by_name(filter_affected_users(arrivals, stored), stg_users(arrivals))
    )


def order_changes(
    _stored: DataFrame, _history: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compute the changeset for the append-only order table."""
    return fct_orders(arrivals)


def buyer_changes(
    stored: DataFrame, _history: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compute the buyer table changeset. `streamed_orders` counts orders since the last rebuild."""
    new_totals = fct_user_purchases(fct_orders(arrivals))
    stored_totals = filter_affected_users(
        arrivals.where(has_event_name(PURCHASE_COMPLETED)), stored
    )
    sum_columns = ("orders_count", "total_revenue", "streamed_orders")
    return (
        union_by_name(
            stored_totals, new_totals.withColumn("streamed_orders", col("orders_count"))
        )
        .groupBy("user_id")
        .agg(
            F.min("first_purchase_ts").alias("first_purchase_ts"),
            *[F.sum(column).alias(column) for column in sum_columns],
        )
    )


def join_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two table versions into `before` and `after` structs, null where absent."""
    values = struct(*[column for column in after.columns if column not in keys])
    return before.select(*keys, values.alias("before")).join(
        after.select(*keys, values.alias("after")), list(keys), "full"
    )


def compute_changeset(
    stored: DataFrame, recomputed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn `stored` into `recomputed`."""
    return (
        join_versions(stored, recomputed, keys)
        .where(~col("before").eqNullSafe(col("after")))
        .select(*keys, "after.*", col("after").isNull().alias(DELETED_COLUMN))
    )


def conversion_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days and variants whose metrics differ between two conversion mart versions."""
    metric_columns = [
        column
        for version in ("before", "after")
        for column in (
            coalesce(f"{version}.users_started_checkout", lit(0)).alias(
                f"starters_{version}"
            ),
            coalesce(f"{version}.users_purchased_24h", lit(0)).alias(
                f"converters_{version}"
            ),
            col(f"{version}.checkout_to_purchase_rate_24h").alias(f"rate_{version}"),
        )
    ]
    return (
        join_versions(before, after, ["event_day", "variant"])
        .where(~col("before").eqNullSafe(col("after")))
        .select("event_day", "variant", *metric_columns)
    )


def with_merge_outcome(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `after` with an `outcome` column: inserted, updated or unchanged."""
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("updated")
    )
    return (
        join_versions(before, after, keys)
        .where(col("after").isNotNull())
        .select(*keys, "after.*", outcome.alias("outcome"))
    )
