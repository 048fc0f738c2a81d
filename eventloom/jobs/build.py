"""Publish the seven models to a warehouse and run data quality checks on them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from eventloom.frames import union_by_name
from eventloom.functions.stats import total
from eventloom.jobs.published import (
    MODELS,
    ORDERS,
    Model,
    read_renamed_events,
    read_repaired_events,
)
from eventloom.jobs.threads import run_concurrently
from eventloom.operators.model_checks import model_checks, with_quarantine_reason
from eventloom.operators.quality import quality_suite
from eventloom.sources.scratch import materialize
from eventloom.sources.warehouse import OPS, Warehouse
from eventloom.vocabulary import FAIL


def build_model_plans(events: DataFrame) -> dict[str, DataFrame]:
    """Build a lazy DataFrame for each model from the given events, keyed by model name."""
    return {model.name: model.of_events(events) for model in MODELS}


def _run_model_checks(models: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Run the model checks, materializing `stg_users` once because three checks read it."""
    checks = model_checks(as_of)
    users_model = "stg_users"
    columns = sorted({check.column for check in checks if check.model == users_model})
    return quality_suite(
        {
            **models,
            users_model: materialize(models[users_model].select(columns), users_model),
        },
        checks,
    )


def check_events(events: DataFrame, as_of: datetime) -> DataFrame:
    """Run the model checks for the given events without publishing anything."""
    models = build_model_plans(events)
    return _run_model_checks(
        {**models, ORDERS.name: materialize(models[ORDERS.name], ORDERS.name)}, as_of
    )


def failed_checks(results: DataFrame) -> list[str]:
    """Return a short description of each failed check."""
    failed_rows = results.where(col("status") == FAIL).collect()
    return sorted(
        f"{row.model}.{row.column_name} {row.check_name}" for row in failed_rows
    )


class ChecksFailed(Exception):
    """Raised when models fail required data quality checks."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"failed checks: {', '.join(failed)}")


def rebuild_quarantine(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Overwrite the quarantine with all stored events that fail the checks after name remapping."""
    checked_df = with_quarantine_reason(read_renamed_events(warehouse), as_of)
    return warehouse.quarantine.replace(checked_df.where(col("reason").isNotNull()))


def _rebuild_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild all models in dependency order from a single version of the event store."""
    version = warehouse.events.version()
    events = read_repaired_events(warehouse, version)

    def publish_subtree(model: Model, source_df: DataFrame) -> dict[str, DataFrame]:
        published = {model.name: model.materialize(warehouse, source_df, version)}
        for child in MODELS:
            if child.parent is model:
                published |= publish_subtree(child, published[model.name])
        return published

    tasks = [
        partial(publish_subtree, model, events)
        for model in MODELS
        if model.parent is None
    ]
    results = run_concurrently(warehouse.spark, *tasks)
    return {name: df for subtree in results for name, df in subtree.items()}


def _refresh_models_incrementally(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Merge only newly stored events into all models, with the same result as a full rebuild."""
    tasks = [partial(model.refresh, warehouse) for model in MODELS]
    refreshed = run_concurrently(warehouse.spark, *tasks)
    return {model.name: df for model, df in zip(MODELS, refreshed, strict=True)}


def publish_models(
    warehouse: Warehouse, as_of: datetime, incremental: bool
) -> dict[str, DataFrame]:
    """Publish all models. Previously configured repairs also apply to newly added events."""
    if warehouse.quarantine.version():
        rebuild_quarantine(warehouse, as_of)
    return (
        _refresh_models_incrementally(warehouse)
        if incremental
        else _rebuild_models(warehouse)
    )


@dataclass(frozen=True)
class BuildResult:
    """Published models keyed by name, and their check results with one row per check."""

    models: Mapping[str, DataFrame]
    checks: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per model with its layer, kind, row count and check results."""
        model_stats = [
            self.models[model.name].agg(
                lit(model.name).alias("model"),
                lit(model.layer).alias("layer"),
                lit(model.kind).alias("kind"),
                count("*").alias("row_count"),
            )
            for model in MODELS
        ]
        return (
            union_by_name(*model_stats, self.checks)
            .groupBy("model")
            .agg(
                *[
                    F.max(column).alias(column)
                    for column in ("layer", "kind", "row_count")
                ],
                count("status").alias("checks"),
                count_if(col("status") == FAIL).alias("failed_checks"),
                total("failures").alias("failures"),
            )
            .withColumn(
                "build_ok", F.sum("failed_checks").over(Window.partitionBy()) == 0
            )
        )


def build_models(
    warehouse: Warehouse, as_of: datetime, incremental: bool = False
) -> BuildResult:
    """Publish all models unconditionally, then run the checks and save their results."""
    published = publish_models(warehouse, as_of, incremental)
    for model in MODELS:
        published[model.name].createOrReplaceTempView(model.sql_name)
    results = _run_model_checks(published, as_of)
    table = warehouse.state_table(OPS, "check_results", results.schema)
    return BuildResult(published, table.replace(results))
