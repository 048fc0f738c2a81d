"""Evaluate the experiment and publish the ship decision."""

from datetime import datetime

from pyspark.sql import DataFrame

from eventloom.jobs.reports import render_decision_report
from eventloom.operators.experiments import ship_decision
from eventloom.sources.warehouse import ANALYTICS, Warehouse


def write_decision(
    warehouse: Warehouse,
    conversion: DataFrame,
    orders: DataFrame,
    run_id: str,
    as_of: datetime,
) -> DataFrame:
    """Overwrite `analytics.ship_decision`, write its report and return the stored decision."""
    decision_df = ship_decision(conversion, orders)
    stored_df = warehouse.state_table(
        ANALYTICS, "ship_decision", decision_df.schema
    ).replace(decision_df)
    report = render_decision_report(stored_df.first(), as_of)
    warehouse.reports(run_id).write_text("decision.md", report)
    return stored_df
