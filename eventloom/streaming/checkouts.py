"""Live checkout tables whose published results are corrected by late-arriving purchases."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, explode, lit

from eventloom.frames import union_by_name
from eventloom.functions.clock import utc_day
from eventloom.functions.labels import has_event_name
from eventloom.functions.payload import with_properties
from eventloom.operators.incremental import (
    conversion_changes,
    conversion_milestones,
    filter_affected_users,
)
from eventloom.operators.journeys import first_purchases, find_abandoned_checkouts
from eventloom.schemas import MONEY_TYPE
from eventloom.sources.scratch import briefly_staged
from eventloom.sources.warehouse import STATE, Warehouse
from eventloom.streaming.live import (
    LedgerIncrement,
    PartitionedLiveTable,
    LiveTable,
    expand_days,
)
from eventloom.vocabulary import CHECKOUT_STARTED, PURCHASE_COMPLETED

FIRST_PURCHASES_SCHEMA = "user_id string, first_purchase_ts timestamp"


def _find_new_first_purchases(
    prior_purchases: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return users whose first purchase is in `new_events`, with any prior timestamp as `replaces`."""
    return (
        first_purchases(new_events)
        .join(prior_purchases.toDF("user_id", "replaces"), "user_id", "left")
        .where(col("replaces").isNull() | (col("first_purchase_ts") < col("replaces")))
    )


def _get_prior_first_purchases(
    warehouse: Warehouse, increment: LedgerIncrement
) -> DataFrame:
    """Return each buyer's first purchase, excluding the current increment.

    The state table is updated one batch behind the mart, so a retried batch sees the same rows.
    """
    state_table = warehouse.state_table(
        STATE, "first_purchases", FIRST_PURCHASES_SCHEMA, ["user_id"]
    )
    if (source_version := state_table.source_version()) < increment.applied:
        pending_events = increment.ledger.read(source_version, increment.applied)
        changes = _find_new_first_purchases(
            filter_affected_users(pending_events, state_table.read()), pending_events
        )
        state_table.merge(changes, increment.applied)
    return state_table.read()


def _collect_affected_days(changes: DataFrame) -> list[date]:
    days = changes.select(
        explode(array(utc_day("first_purchase_ts"), utc_day("replaces")))
    )
    return days.toDF("day").agg(collect_set("day")).first()[0]


class Conversion(LiveTable):
    """The 24-hour conversion mart, maintained from an event stream.

    Each buyer's first purchase is stored by user ID. A batch affects the days of its own events,
    plus the days whose checkouts could be converted by a first purchase that it adds or replaces.
    """

    name = "conversion_daily"
    schema = (
        "event_day timestamp, variant string, users_started_checkout bigint, "
        "users_purchased_24h bigint, checkout_to_purchase_rate_24h double"
    )
    keys = ("event_day", "variant")

    def condense(self, batch: DataFrame) -> DataFrame:
        return conversion_milestones(batch)

    def update(self, warehouse: Warehouse, increment: LedgerIncrement) -> None:
        table = self.table(warehouse)
        new_events = increment.rows()
        prior_purchases = filter_affected_users(
            new_events, _get_prior_first_purchases(warehouse, increment)
        )
        with briefly_staged(prior_purchases, "first-purchases") as staged:
            days = increment.days() | expand_days(
                _collect_affected_days(_find_new_first_purchases(staged, new_events)),
                -1,
            )
            event_columns = {
                "event_ts": staged.first_purchase_ts,
                "event_name": lit(PURCHASE_COMPLETED),
            }
            history = union_by_name(
                increment.history(days), staged.withColumns(event_columns)
            )
            table.merge(
                conversion_changes(table.read(), history, new_events), increment.version
            )


class UnconvertedCheckouts(PartitionedLiveTable):
    """Checkouts with no subsequent purchase, expired or not, maintained from an event stream."""

    name = "unanswered_checkouts"
    schema = (
        f"event_id string, user_id string, checkout_ts timestamp, expired_at timestamp, "
        f"cart_value {MONEY_TYPE}"
    )
    keys = ("event_id", "user_id")

    def condense(self, batch: DataFrame) -> DataFrame:
        funnel_events = with_properties(
            batch.where(has_event_name(CHECKOUT_STARTED, PURCHASE_COMPLETED)),
            "cart_value",
        )
        day = utc_day("event_ts").alias("day")
        return funnel_events.select(
            "event_id", "event_ts", "user_id", "event_name", "cart_value", day
        )

    def update(self, warehouse: Warehouse, increment: LedgerIncrement) -> None:
        table = self.table(warehouse)
        new_events = increment.rows()
        days = increment.days()
        existing_rows = filter_affected_users(
            new_events, table.read(expand_days(days, -1))
        )
        checkouts = existing_rows.withColumns(
            {"event_ts": col("checkout_ts"), "event_name": lit(CHECKOUT_STARTED)}
        )
        purchases = increment.history(expand_days(days, 1)).where(
            has_event_name(PURCHASE_COMPLETED)
        )
        updated_rows = find_abandoned_checkouts(
            union_by_name(
                new_events, checkouts, filter_affected_users(new_events, purchases)
            )
        )
        table.swap(
            existing_rows,
            updated_rows.withColumn("day", utc_day("checkout_ts")),
            increment.version,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return super().read(warehouse).drop("day")

    def abandoned(self, warehouse: Warehouse, as_of: datetime) -> DataFrame:
        """Return the unconverted checkouts whose conversion window had expired by `as_of`."""
        return self.read(warehouse).where(col("expired_at") <= as_of)
