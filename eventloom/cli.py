"""The command line: one subcommand for each job, and one that runs any ready-made query."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from inspect import signature
from uuid import uuid4

from pyspark.sql import DataFrame

from eventloom.jobs import build, load, repair
from eventloom.jobs.answers import ANALYSES, run_analysis
from eventloom.jobs.daily import Gate, run_daily
from eventloom.jobs.decide import write_decision
from eventloom.jobs.monitor import run_monitors
from eventloom.jobs.published import (
    CONVERSION,
    ORDERS,
    register_sql_views,
    read_renamed_events,
)
from eventloom.jobs.reports import (
    render_decision_report,
    render_json_report,
    render_monitoring_report,
)
from eventloom.operators.monitors import DEFAULT_THRESHOLDS, Thresholds
from eventloom.operators.operations import summarize_name_remapping
from eventloom.plans.catalog import all_queries
from eventloom.schemas import (
    EVENT_COLUMNS,
    EVENTS_SCHEMA,
    FEED_SCHEMA,
    NAME_FIXES_SCHEMA,
)
from eventloom.session import build_session
from eventloom.sources.exports import list_superseded_exports, write_events_csv
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.checkouts import Conversion, UnconvertedCheckouts
from eventloom.streaming.counts import Activation, HourlyEventMix
from eventloom.streaming.ingest import (
    start_buyer_totals,
    start_csv_ingest,
    start_feed_ingest,
)
from eventloom.streaming.runner import watch_parquet
from eventloom.streaming.visits import Visits

# Each stream, with the schema of the Parquet files that it watches for. The first reads CSV files.
STREAMS = {
    "csv": (start_csv_ingest, None),
    "feed": (start_feed_ingest, FEED_SCHEMA),
    "buyers": (start_buyer_totals, FEED_SCHEMA),
    "event-mix": (HourlyEventMix().start, FEED_SCHEMA),
    "activation": (Activation().start, EVENTS_SCHEMA),
    "conversion": (Conversion().start, EVENTS_SCHEMA),
    "checkouts": (UnconvertedCheckouts().start, EVENTS_SCHEMA),
    "visits": (Visits().start, EVENTS_SCHEMA),
}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(
        **{name: getattr(args, name) for name in vars(DEFAULT_THRESHOLDS)}
    )


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=False)


def _attach(args: Namespace) -> None:
    """Start a new warehouse from an existing Parquet table of events, without copying it."""
    warehouse = _open_warehouse(args)
    missing = set(EVENT_COLUMNS) - set(
        warehouse.spark.read.parquet(args.events).columns
    )
    if missing:
        raise ValueError(f"{args.events} lacks the columns {sorted(missing)}")
    warehouse.events.attach(args.events)


def _daily(args: Namespace) -> None:
    """Load, build, check, monitor and decide, and record the run."""
    warehouse = _open_warehouse(args)
    thresholds = _build_thresholds(args)
    run = run_daily(
        warehouse, args.inbox, args.as_of, args.gate, thresholds, args.incremental
    )
    print(render_json_report(run))


def _load(args: Namespace) -> None:
    """Load a folder of CSV files into the event store, each file all or nothing."""
    print(render_json_report(load.load_events_csv(_open_warehouse(args), args.inbox)))


def _backfill(args: Namespace) -> None:
    """Merge a Parquet feed of replayed events into the store and into all published models."""
    warehouse = _open_warehouse(args)
    added = load.append_new_events(
        warehouse, warehouse.spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    )
    build.publish_models(warehouse, args.as_of, incremental=True)
    print(f"{added.count()} events added")


def _build(args: Namespace) -> None:
    """Publish the seven models and check them."""
    built = build.build_models(_open_warehouse(args), args.as_of, args.incremental)
    _show(built.summary())
    if failed := build.failed_checks(built.checks):
        raise build.ChecksFailed(failed)


def _monitor(args: Namespace) -> None:
    """Run the freshness and conversion monitors, keep their alerts and record the run."""
    summary = run_monitors(
        _open_warehouse(args), args.run_id, args.as_of, _build_thresholds(args)
    )
    print(render_monitoring_report(summary, args.as_of))


def _decide(args: Namespace) -> None:
    """Judge the experiment from the published models."""
    warehouse = _open_warehouse(args)
    conversion = CONVERSION.read(warehouse)
    orders = ORDERS.read(warehouse)
    verdict = write_decision(warehouse, conversion, orders, args.run_id, args.as_of)
    print(render_decision_report(verdict.first(), args.as_of))


def _answer(args: Namespace) -> None:
    """Answer an analysis from the published models, and say whether they lag behind the store."""
    _show(run_analysis(_open_warehouse(args), args.analysis, args.as_of))


def _export(args: Namespace) -> None:
    """Export the event store as time-ordered CSV files, and name the exports that this replaces."""
    warehouse = _open_warehouse(args)
    print(write_events_csv(warehouse.events.read(), args.exports))
    for folder in list_superseded_exports(warehouse.spark, args.exports):
        print(f"superseded, and free to be removed: {folder}", file=sys.stderr)


def _fix_names(args: Namespace) -> None:
    """Correct wrong event names in all later builds, and show what that changes."""
    warehouse = _open_warehouse(args)
    fixes = warehouse.spark.read.schema(NAME_FIXES_SCHEMA).parquet(args.fixes)
    repair.correct_event_names(warehouse, fixes)
    effect = summarize_name_remapping(
        warehouse.events.read(), read_renamed_events(warehouse), fixes
    )
    _show(effect.where("renamed_to > 0"))


def _quarantine(args: Namespace) -> None:
    """Keep the events that fail the model checks out of all later builds, and count them."""
    set_aside = repair.quarantine_failing_events(_open_warehouse(args), args.as_of)
    _show(set_aside.groupBy("reason").count())


def _stream(args: Namespace) -> None:
    """Work off the files that have arrived in a folder; with --every, keep watching it."""
    warehouse = _open_warehouse(args)
    start, schema = STREAMS[args.name]
    source = (
        watch_parquet(warehouse.spark, args.folder, schema) if schema else args.folder
    )
    start(warehouse, source, args.every).awaitTermination()


def _sql(args: Namespace) -> None:
    """Show the first rows of a Spark SQL query on views such as analytics_fct_orders."""
    warehouse = _open_warehouse(args)
    register_sql_views(warehouse)
    _show(warehouse.spark.sql(args.statement))


def _unused(args: Namespace) -> None:
    """List the folders of replaced tables and unfinished writes. Nothing is removed."""
    print(*_open_warehouse(args).unused_folders(), sep="\n")


def _list(_args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _query(args: Namespace) -> None:
    """Run a ready-made query on a data folder or warehouse; show its first rows or write all."""
    query = all_queries()[args.name]
    given = {
        name: getattr(args, name) for name in ("as_of", "experiment_key", "promo_id")
    }
    takes = signature(query).parameters
    options = {name: value for name, value in given.items() if value and name in takes}
    rows = query(build_session(), args.data, **options)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "eventloom", description="Product analytics over an event log."
    )
    commands = parser.add_subparsers(required=True)

    timed, identified, monitored, built = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    built.add_argument(
        "--incremental", action="store_true", help="merge instead of rebuilding"
    )
    timed.add_argument(
        "--as-of", type=_instant, default=datetime.now(UTC), help="default: now"
    )
    identified.add_argument(
        "--run-id", default=str(uuid4()), help="default: a new UUID"
    )
    for name, default in vars(DEFAULT_THRESHOLDS).items():
        option = f"--{name.replace('_', '-')}"
        monitored.add_argument(
            option, type=type(default), default=default, help=f"{default=}"
        )

    def command(
        run: Callable[[Namespace], None], arguments: str = "", *shared: ArgumentParser
    ):
        name = run.__name__.lstrip("_").replace("_", "-")
        text = run.__doc__
        added = commands.add_parser(name, help=text, description=text, parents=shared)
        added.set_defaults(run=run)
        for argument in arguments.split():
            added.add_argument(argument)
        return added

    command(_attach, "warehouse events")
    daily = command(_daily, "warehouse inbox", timed, built, monitored)
    daily.add_argument("--gate", type=Gate, choices=list(Gate), default=Gate.STOP)
    command(_load, "warehouse inbox")
    command(_backfill, "warehouse feed", timed)
    command(_build, "warehouse", timed, built)
    command(_monitor, "warehouse", timed, identified, monitored)
    command(_decide, "warehouse", timed, identified)
    command(_answer, "warehouse", timed).add_argument("analysis", choices=ANALYSES)
    command(_export, "warehouse exports")
    command(_fix_names, "warehouse fixes")
    command(_quarantine, "warehouse", timed)
    stream = command(_stream, "warehouse folder")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='the time between batches, such as "10 minutes"'
    )
    command(_sql, "warehouse statement")
    command(_unused, "warehouse")
    command(_list)
    query = command(_query, "", timed)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data")
    query.add_argument("--experiment-key")
    query.add_argument("--promo-id")
    query.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code, which is 1 if data checks stopped it."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except build.ChecksFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
