"""Command-line interface with one subcommand per job, all operating on a single warehouse."""

import argparse
import logging
import sys
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from driftwell.errors import DriftwellError
from driftwell.operators.frames import report_frame
from driftwell.operators.profile import (
    PREVIEW_LIMITS,
    PREVIEW_ROWS,
    preview,
    profile_columns,
)
from driftwell.plans import bulk, dashboard, feed, ingest, models, retraction
from driftwell.plans.weather import RAW_TABLE
from driftwell.session import build_session
from driftwell.sources.folders import FORMATS
from driftwell.sources.forecast_service import LiveService
from driftwell.sources.parquet_files import read_parquet_tree
from driftwell.sources.uploads import DEFAULT_TABLE
from driftwell.streaming import ingest as streams
from driftwell.streaming import weather as weather_streams
from driftwell.streaming.runner import DEFAULT_INTERVAL, Landing
from driftwell.tables import history, maintenance
from driftwell.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

MAX_DISPLAY_ROWS = 2_000

STREAMS = {
    "forecasts": streams.follow_forecasts,
    "uploads": streams.follow_uploads,
    "feed-health": streams.follow_feed_health,
    "latest-hours": weather_streams.follow_latest_hours,
    "daily": weather_streams.follow_daily_figures,
    "without-repeats": weather_streams.follow_without_repeats,
    "alerts": weather_streams.follow_alerts,
}

type Command = Callable[[Warehouse, argparse.Namespace], int]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, 1 if a file, check or table failed, or 2 on a `DriftwellError`."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("driftwell").setLevel(logging.INFO)
    try:
        return options.command(Warehouse(build_session(), options.warehouse), options)
    except DriftwellError as error:
        print(error, file=sys.stderr)
        return 2


def _cmd_ingest(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load CSV and JSON files into a table, one batch per file."""
    results_df = ingest.load_files(
        warehouse, options.paths, options.namespace, options.table
    )
    return _show_result(options, results_df, failure="status != 'loaded'")


def _cmd_watch(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Continuously ingest CSV and JSON files from a landing directory."""
    streams.start_upload_stream(
        warehouse, _landing_from_options(options), options.namespace, options.table
    ).awaitTermination()
    return 0


def _load(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load a directory of large files as one batch."""
    print(
        bulk.load_folder(
            warehouse.table(_target_table_name(options)), options.path, options.format
        )
    )
    return 0


def _cmd_poll(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Fetch a forecast for each location, then load the responses or write them to a landing directory."""
    locations_df = warehouse.spark.read.parquet(options.locations)
    responses_df = feed.poll(locations_df, LiveService(options.url))
    if options.landing:
        responses_df.write.parquet(f"{options.landing}/{uuid.uuid4().hex}")
    else:
        feed.load_responses(warehouse, responses_df, _target_table_name(options))
    return _show_result(
        options,
        feed.build_poll_report(locations_df, responses_df).groupBy("outcome").count(),
    )


def _cmd_feed(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Continuously ingest polled or landed forecasts, with nightly compaction and snapshot expiry for all tables."""
    target_table = _target_table_name(options)
    schedule = feed.MaintenanceSchedule(options.retention_days, clock=options.clock)
    if options.landing:
        query = streams.follow_forecasts(
            warehouse, _landing_from_options(options), target_table, schedule
        )
    else:
        locations_path, url = options.poll
        poll_args = warehouse.spark.read.parquet(locations_path), LiveService(url)
        query = streams.start_polling_stream(
            warehouse,
            *poll_args,
            options.checkpoint,
            options.interval,
            target_table,
            schedule,
        )
    query.awaitTermination()
    return 0


def _build(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Build the staging view and the daily table, and run the data quality checks."""
    if options.responses:
        feed.load_responses(warehouse, warehouse.spark.read.parquet(options.responses))
    raw_df = (
        read_parquet_tree(warehouse.spark, options.source)
        if options.source
        else warehouse.table(RAW_TABLE).read()
    )
    return _show_result(
        options, models.build_and_check_models(warehouse, raw_df), failure="NOT passed"
    )


def _cmd_retract(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Quarantine raw table loads (by default, those failing data quality checks) and rebuild the models."""
    requested_loads_df = report_frame(
        warehouse.spark,
        [{"snapshot_id": snapshot_id} for snapshot_id in options.loads],
        "snapshot_id long",
    )
    loads_df = (
        requested_loads_df
        if options.loads
        else retraction.find_invalid_loads(warehouse)
    )
    return _show_result(
        options, retraction.retract_loads(warehouse, loads_df), failure="NOT passed"
    )


def _cmd_report(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Show summary metrics or a time series from the daily table."""
    views = {
        "figures": dashboard.headline_figures,
        "temperature": dashboard.highs_and_lows,
        "precipitation": dashboard.precipitation_totals,
    }
    return _show_result(
        options, views[options.view](warehouse.table(models.DAILY_TABLE).read())
    )


def _cmd_maintain(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Compact every table and expire its old snapshots."""
    results_df = maintenance.run_maintenance(
        warehouse, options.clock, options.retention_days
    )
    return _show_result(options, results_df, failure="status = 'failed'")


def _cmd_stream(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run a streaming job on a landing directory of Parquet files."""
    STREAMS[options.job](warehouse, _landing_from_options(options)).awaitTermination()
    return 0


def _cmd_tables(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """List tables, optionally filtered by namespace."""
    for table in warehouse.tables(options.namespace):
        print(table.name)
    return 0


def _cmd_history(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """List a table's snapshots, newest first, with the table size and columns at each snapshot."""
    snapshots_df = history.describe_snapshots(warehouse.table(options.table))
    return _show_result(options, snapshots_df.orderBy("load_no", ascending=False))


def _cmd_preview(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Preview a table, or export all rows with --output, optionally as of a snapshot or timestamp."""
    table = warehouse.table(options.table)
    if options.snapshot is not None:
        df = history.table_as_of_snapshot(table, options.snapshot)
    elif options.at:
        df = history.table_as_of_time(table, options.at)
    else:
        df = table.read()
    return _show_result(options, df if options.output else preview(df, options.limit))


def _cmd_profile(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Profile a table's columns."""
    return _show_result(
        options,
        profile_columns(warehouse.table(options.table).read()).orderBy("column_no"),
    )


def _cmd_sql(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run a Spark SQL query. Reference tables as namespace.name or namespace_name."""
    warehouse.register()
    return _show_result(options, warehouse.spark.sql(options.query))


def _cmd_unused(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """List directories that are no longer referenced by any table."""
    for table in warehouse.tables(options.namespace):
        for directory in maintenance.find_unreferenced_dirs(table):
            print(directory)
    return 0


def _landing_from_options(options: argparse.Namespace) -> Landing:
    return Landing(
        options.landing, options.checkpoint, None if options.once else options.interval
    )


def _target_table_name(options: argparse.Namespace) -> str:
    return f"{options.namespace}.{options.table}"


def _show_result(
    options: argparse.Namespace, rows: DataFrame, failure: str | None = None
) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
    return int(failure is not None and not rows.filter(failure).isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftwell", description=__doc__)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="root folder of the tables, on any Hadoop file system",
    )
    parser.add_argument(
        "--output",
        help="a new Parquet folder for the whole result, which is then not shown",
    )
    subparsers = parser.add_subparsers(required=True)

    def build_target_parser(default_table: str) -> argparse.ArgumentParser:
        target_parser = argparse.ArgumentParser(add_help=False)
        target_parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
        target_parser.add_argument("--table", default=default_table)
        return target_parser

    file_parser = build_target_parser(DEFAULT_TABLE)
    forecast_parser = build_target_parser(RAW_TABLE.partition(".")[2])
    stream_parser, maintenance_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(2)
    )
    stream_parser.add_argument("--checkpoint", required=True)
    stream_parser.add_argument("--interval", default=DEFAULT_INTERVAL)
    stream_parser.add_argument(
        "--once",
        action="store_true",
        help="work off the files that are there, then stop",
    )
    maintenance_parser.add_argument("--clock", type=datetime.fromisoformat)
    maintenance_parser.add_argument(
        "--retention-days", type=float, default=history.RETENTION_DAYS
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("ingest", _cmd_ingest, file_parser).add_argument("paths", nargs="+")
    add_command("watch", _cmd_watch, stream_parser, file_parser).add_argument("landing")

    cmd_parser = add_command("load", _load, file_parser)
    cmd_parser.add_argument("path")
    cmd_parser.add_argument(
        "--format",
        choices=FORMATS,
        help="of all files; by default each file's name tells",
    )

    cmd_parser = add_command("poll", _cmd_poll, forecast_parser)
    cmd_parser.add_argument(
        "locations", help="Parquet with location_id, latitude and longitude"
    )
    cmd_parser.add_argument(
        "--url", required=True, help="address of the forecast service"
    )
    cmd_parser.add_argument(
        "--landing", help="write the responses here instead of loading them"
    )

    source_group = add_command(
        "feed", _cmd_feed, stream_parser, forecast_parser, maintenance_parser
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--poll",
        nargs=2,
        metavar=("LOCATIONS", "URL"),
        help="ask the service, as `poll` does",
    )
    source_group.add_argument("--landing", help="follow a folder of responses")

    cmd_parser = add_command("stream", _cmd_stream, stream_parser)
    cmd_parser.add_argument("landing")
    cmd_parser.add_argument("--job", choices=STREAMS, required=True)

    source_group = add_command("build", _build).add_mutually_exclusive_group()
    source_group.add_argument(
        "--responses", help="Parquet of forecast responses to load first"
    )
    source_group.add_argument(
        "--source",
        help="a tree of Parquet files of any schemas, to use in place of the raw table",
    )
    add_command("retract", _cmd_retract).add_argument(
        "loads", nargs="*", type=int, metavar="snapshot_id"
    )
    add_command("report", _cmd_report).add_argument(
        "view", choices=["figures", "temperature", "precipitation"]
    )
    add_command("maintain", _cmd_maintain, maintenance_parser)

    add_command("tables", _cmd_tables).add_argument("namespace", nargs="?")
    add_command("unused", _cmd_unused).add_argument("namespace", nargs="?")
    add_command("sql", _cmd_sql).add_argument("query")
    add_command("history", _cmd_history).add_argument("table")
    add_command("profile", _cmd_profile).add_argument("table")

    cmd_parser = add_command("preview", _cmd_preview)
    cmd_parser.add_argument("table")
    cmd_parser.add_argument(
        "--limit",
        type=int,
        choices=PREVIEW_LIMITS,
        default=PREVIEW_ROWS,
        metavar="50..2000",
    )
    time_travel_group = cmd_parser.add_mutually_exclusive_group()
    time_travel_group.add_argument("--snapshot", type=int)
    time_travel_group.add_argument("--at", type=datetime.fromisoformat)
    return parser
