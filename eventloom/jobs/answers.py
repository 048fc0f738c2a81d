"""Run analyses using only the published models."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from eventloom.jobs.published import CONVERSION, ORDERS
from eventloom.operators import experiments, kpis
from eventloom.sources.warehouse import Warehouse

# Each analysis takes the conversion mart, the orders and the as-of timestamp.
ANALYSES: dict[str, Callable[[DataFrame, DataFrame, datetime], DataFrame]] = {
    "daily_overview": experiments.daily_overview,
    "experiment_deep_dive": experiments.experiment_deep_dive,
    "ship_decision": lambda conversion, orders, _: experiments.ship_decision(
        conversion, orders
    ),
    "conversion_trend": lambda conversion, _, as_of: experiments.conversion_trend(
        conversion, as_of
    ),
    "variant_coverage": lambda conversion, _, as_of: kpis.variant_coverage(
        conversion, as_of
    ),
}


def run_analysis(warehouse: Warehouse, analysis: str, as_of: datetime) -> DataFrame:
    """Run one of `ANALYSES` on the latest build, without writing data or aggregating raw events.

    Adds a `stale` column indicating whether the event store has received events since that build.
    """
    result_df = ANALYSES[analysis](
        CONVERSION.read(warehouse), ORDERS.read(warehouse), as_of
    )
    is_stale = CONVERSION.is_stale(warehouse) or ORDERS.is_stale(warehouse)
    return result_df.withColumn("stale", lit(is_stale))
