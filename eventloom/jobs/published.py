"""Published warehouse models and the logic to build, read and refresh them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from eventloom.operators import incremental, marts, models
from eventloom.operators.joins import anti_join
from eventloom.operators.operations import remap_event_names
from eventloom.sources.tables import MergeFunction, StateTable
from eventloom.sources.warehouse import ANALYTICS, STAGING, Warehouse


def has_repairs(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has committed event name fixes or a quarantine table."""
    return bool(warehouse.name_fixes.version() or warehouse.quarantine.version())


def read_renamed_events(warehouse: Warehouse, through: int | None = None) -> DataFrame:
    """Read stored events up to version `through` and apply the warehouse's event name fixes."""
    events = warehouse.events.read(through=through)
    name_fixes = warehouse.name_fixes
    return (
        remap_event_names(events, name_fixes.read()) if name_fixes.version() else events
    )


def read_repaired_events(warehouse: Warehouse, through: int | None = None) -> DataFrame:
    """Return the input to model builds: `read_renamed_events` excluding quarantined events."""
    events = read_renamed_events(warehouse, through)
    quarantine = warehouse.quarantine
    if not quarantine.version():
        return events
    return anti_join(events, quarantine.read(), "event_id")


@dataclass(frozen=True)
class Model:
    """A data model built from the event store or from its `parent` model.

    `changes` computes incremental updates from newly stored events. `keys` are the merge keys.
    """

    layer: str
    name: str
    build: Callable[[DataFrame], DataFrame]
    changes: MergeFunction | None = None
    keys: tuple[str, ...] = ()
    parent: "Model | None" = None

    @property
    def kind(self) -> str:
        """The materialization type: a view for staging models, otherwise a table."""
        return "view" if self.layer == STAGING else "table"

    @property
    def sql_name(self) -> str:
        """The name of the model's temporary view."""
        return f"{self.layer}_{self.name}"

    def of_events(self, events: DataFrame) -> DataFrame:
        """Compute the model directly from `events`, including any parent models."""
        return self.build(self.parent.of_events(events) if self.parent else events)

    def table(self, warehouse: Warehouse) -> StateTable:
        """Return the model's backing table in `warehouse`."""
        schema = self.of_events(warehouse.events.read(through=0)).schema
        return warehouse.state_table(self.layer, self.name, schema, self.keys)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the published model from any session. Raise if its table has not been built."""
        if self.kind == "view":
            return self.of_events(read_repaired_events(warehouse))
        table = self.table(warehouse)
        if not table.version():
            raise FileNotFoundError(
                f"{self.layer}.{self.name} is not built in {warehouse.root}"
            )
        return table.read()

    def is_stale(self, warehouse: Warehouse) -> bool:
        """Return whether the model's table is missing or there are events it has not processed."""
        table = self.table(warehouse)
        return not (
            table.version() and warehouse.events.read(table.source_version()).isEmpty()
        )

    def materialize(
        self, warehouse: Warehouse, source_df: DataFrame, source_version: int
    ) -> DataFrame:
        """Build the model from `source_df` and return it. Tables are replaced atomically.

        `source_version` is the event store version that `source_df` reflects.
        """
        model_df = self.build(source_df)
        if self.kind == "view":
            return model_df
        table = warehouse.state_table(self.layer, self.name, model_df.schema, self.keys)
        return table.replace(model_df, source_version)

    def refresh(self, warehouse: Warehouse) -> DataFrame:
        """Incrementally merge events stored since the last write and return the updated model.

        The result matches a full rebuild, even with late-arriving events. Falls back to a full
        rebuild if the table is missing or the warehouse has repairs, which can affect older events.
        """
        if self.kind == "view":
            return self.read(warehouse)
        table = self.table(warehouse)
        source_version = warehouse.events.version()
        if table.version() and not has_repairs(warehouse):
            table.catch_up(warehouse.events, self.changes)
        else:
            table.replace(
                self.of_events(read_repaired_events(warehouse, source_version)),
                source_version,
            )
        return table.read()


def _build_buyers(orders: DataFrame) -> DataFrame:
    return models.fct_user_purchases(orders).withColumn(
        "streamed_orders", lit(0).cast("long")
    )


USER_KEYS = ("user_id",)
DAILY_KEYS = ("event_day", "variant")
COHORT_KEYS = ("cohort_day", "variant")

ORDERS = Model(ANALYTICS, "fct_orders", models.fct_orders, incremental.order_changes)
USER_PURCHASES = Model(
    ANALYTICS,
    "fct_user_purchases",
    models.fct_user_purchases,
    incremental.buyer_changes,
    USER_KEYS,
    parent=ORDERS,
)
ACTIVATION = Model(
    ANALYTICS,
    "activation_daily",
    marts.activation_daily,
    incremental.activation_changes,
    DAILY_KEYS,
)
CONVERSION = Model(
    ANALYTICS,
    "conversion_daily",
    marts.conversion_daily,
    incremental.conversion_changes,
    DAILY_KEYS,
)
RETENTION = Model(
    ANALYTICS,
    "retention_cohort",
    marts.retention_cohort,
    incremental.retention_changes,
    COHORT_KEYS,
)

# The seven models included in every build.
MODELS = (
    Model(STAGING, "stg_events", models.stg_events),
    Model(STAGING, "stg_users", models.stg_users),
    ORDERS,
    USER_PURCHASES,
    ACTIVATION,
    CONVERSION,
    RETENTION,
)

# Materialized only on demand: the user view as a table, and buyers with their merged order count.
USERS = Model(ANALYTICS, "users", models.stg_users, incremental.user_changes, USER_KEYS)
BUYERS = Model(
    ANALYTICS,
    "buyers",
    _build_buyers,
    incremental.buyer_changes,
    USER_KEYS,
    parent=ORDERS,
)


def read_model(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    """Read one of the published `MODELS` by layer and name."""
    return {(model.layer, model.name): model for model in MODELS}[layer, name].read(
        warehouse
    )


def register_sql_views(warehouse: Warehouse) -> None:
    """Register `<layer>_<name>` temporary views for the raw tables, models and operational logs."""
    views = {
        "raw_events": warehouse.events.read(),
        "raw_invalid_deliveries": warehouse.invalid_deliveries.read(),
        **{model.sql_name: model.read(warehouse) for model in MODELS},
        "raw_quarantined_events": warehouse.quarantine.read(),
        "ops_run_log": warehouse.runs.read(),
        "ops_alert_log": warehouse.alerts.read(),
        "ops_load_audit": warehouse.load_audit.read(),
        "ops_refused_lines": warehouse.refused_lines.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
