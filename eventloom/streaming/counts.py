"""Live tables of additive counts: activation, the hourly event mix and rule violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from eventloom.functions.clock import HOUR, to_micros, micros_between, utc_day, utc_hour
from eventloom.operators.ingest import validate_deliveries, deduplicate_deliveries
from eventloom.operators.marts import (
    activation_steps,
    count_activation,
    with_activation_rate,
)
from eventloom.operators.tracking import daily_violation_counts
from eventloom.sources.tables import DailyTable
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.live import LedgerIncrement, LiveTable, merge_aggregates


class Activation(LiveTable):
    """The activation mart, maintained from an event stream.

    The ledger is deduplicated to one row per user, day, variant and step.
    """

    name = "activation_daily"
    schema = (
        "event_day timestamp, variant string, users_opened bigint, users_signed_up bigint, "
        "activation_rate double"
    )
    keys = ("event_day", "variant")

    def condense(self, batch: DataFrame) -> DataFrame:
        day = utc_day("event_ts").alias("day")
        return (
            activation_steps(batch)
            .select(*self.keys, "user_id", "event_name", day)
            .distinct()
        )

    def unseen(
        self, warehouse: Warehouse, ledger: DailyTable, rows: DataFrame
    ) -> DataFrame:
        days = rows.agg(collect_set("day")).first()[0]
        return rows.join(ledger.read_days(days), rows.columns, "left_anti")

    def update(self, warehouse: Warehouse, increment: LedgerIncrement) -> None:
        table = self.table(warehouse)
        new_counts = count_activation(increment.rows())
        counts = merge_aggregates(
            table.read(),
            new_counts,
            self.keys,
            users_opened=F.sum,
            users_signed_up=F.sum,
        )
        table.merge(with_activation_rate(counts), increment.version)


class HourlyEventMix(LiveTable):
    """Feed event counts by hour and event name, using only each event's first valid delivery."""

    name = "hourly_event_mix"
    schema = "hour timestamp, event_name string, events bigint, late_events bigint"
    keys = ("hour", "event_name")

    def condense(self, batch: DataFrame) -> DataFrame:
        return deduplicate_deliveries(
            validate_deliveries(batch).select(
                "delivery_id",
                "event_id",
                "reason",
                utc_hour("event_ts").alias("hour"),
                "event_name",
                (micros_between("event_ts", "received_at") > to_micros(HOUR)).alias(
                    "is_late"
                ),
                utc_day("received_at").alias("day"),
            )
        )

    def unseen(
        self, warehouse: Warehouse, ledger: DailyTable, rows: DataFrame
    ) -> DataFrame:
        return warehouse.known_ids(ledger).unknown(rows)

    def update(self, warehouse: Warehouse, increment: LedgerIncrement) -> None:
        table = self.table(warehouse)
        late_flag = col("is_late").cast("int")
        new_counts = increment.rows().withColumns(
            {"events": lit(1), "late_events": late_flag}
        )
        counts = merge_aggregates(
            table.read(), new_counts, self.keys, events=F.sum, late_events=F.sum
        )
        table.merge(counts, increment.version)


class ViolationCounts(LiveTable):
    """Daily violation counts per tracking plan rule, maintained from an event stream."""

    name = "tracking_violations"
    schema = "day date, rule string, violations bigint, events bigint, first_seen_ts timestamp"
    keys = ("day", "rule")

    def __init__(self, plan: DataFrame):
        self._plan = plan

    def condense(self, batch: DataFrame) -> DataFrame:
        return daily_violation_counts(batch, self._plan)

    def update(self, warehouse: Warehouse, increment: LedgerIncrement) -> None:
        table = self.table(warehouse)
        aggregations = {"violations": F.sum, "events": F.sum, "first_seen_ts": F.min}
        table.merge(
            merge_aggregates(table.read(), increment.rows(), self.keys, **aggregations),
            increment.version,
        )
