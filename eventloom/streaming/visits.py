"""Streaming sessionization of events into visits. Late events can extend or merge visits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from eventloom.frames import union_by_name
from eventloom.functions.clock import add_duration, time_bucket, utc_day
from eventloom.operators.incremental import filter_affected_users
from eventloom.operators.journeys import (
    VISIT_GAP,
    user_visits,
    visit_fragments,
    visit_totals,
    with_visit_span,
)
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.live import LedgerIncrement, PartitionedLiveTable


class Visits(PartitionedLiveTable):
    """A live table of each user's visits, which end after 30 minutes of inactivity.

    Visits are computed per day, so a batch recomputes only its own days, even for a shared account
    whose visit never ends. A visit near midnight may cross the day boundary. It is stored as one
    row per session, flagged `at_edge`, and these few rows are merged across days on read.
    """

    name = "user_visits"
    schema = (
        "user_id string, started_at timestamp, part struct<at_edge: boolean, session_id: string>, "
        "ended_at timestamp, events bigint, session_ids bigint, purchases bigint"
    )
    keys = ("user_id", "started_at", "part")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return visit_fragments(batch_df).withColumn("day", utc_day("started_at"))

    def update(self, warehouse: Warehouse, increment: LedgerIncrement) -> None:
        table = self.table(warehouse)
        new_df = increment.rows()
        days = increment.days()
        fragments = union_by_name(
            filter_affected_users(new_df, increment.history(days)), new_df
        )
        earliest = add_duration("started_at", -VISIT_GAP)
        latest = add_duration("ended_at", VISIT_GAP)
        at_edge = utc_day(earliest) < utc_day(latest)
        session_id = when(at_edge, col("session_id"))
        part = struct(at_edge.alias("at_edge"), session_id.alias("session_id"))
        updated_df = visit_totals(
            with_visit_span(fragments, by=["day"]), "day", part.alias("part")
        )
        table.swap(
            filter_affected_users(new_df, table.read(days)),
            updated_df,
            increment.version,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        df = super().read(warehouse)
        at_edge = col("part.at_edge")
        edge_fragments = df.where(at_edge).withColumns(
            {
                "session_id": col("part.session_id"),
                "slot": time_bucket("started_at", VISIT_GAP),
            }
        )
        merged_df = user_visits(edge_fragments)
        return merged_df.union(df.where(~at_edge).select(merged_df.columns))
