"""Command-line interface for schedulers and spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.catalog import discover_queries
from spokemart.plans.dashboard.board import answer_cards
from spokemart.plans.mart.export import export
from spokemart.plans.mart.queries import build_mart_from_database
from spokemart.plans.quality.gate import select_gated_values, offenders
from spokemart.plans.quality.profiles import profile_files
from spokemart.plans.refresh.daily import DailyRun, RunSettings, read_run_log
from spokemart.plans.warehouse import Warehouse
from spokemart.session import build_session
from spokemart.sources import snapshots
from spokemart.sources.database import Database


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokemart").setLevel(logging.INFO)
    return args.command(spark or build_session(), args) or 0


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load snapshots and publish the mart. Exit with 1 if the latest day finishes unpublished."""
    warehouse = Warehouse(spark, args.warehouse, args.view)
    settings = RunSettings(retry_delay=timedelta(seconds=args.retry_delay))
    log_entry = None
    for snapshot in _find_snapshots(spark, args):
        log_entry = DailyRun(warehouse, snapshot, settings).run(
            args.stop_after, args.redo
        )
        print(
            json.dumps(
                log_entry or {"snapshot_date": str(snapshot.day), "status": "paused"}
            )
        )
        if log_entry is None:
            break
    return 0 if log_entry is None or log_entry["status"] == "published" else 1


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the latest published version of the mart."""
    _open_existing_warehouse(spark, args).mart.roll_back()


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the live mart to a fixed folder as plain Parquet files for other engines."""
    export(_open_existing_warehouse(spark, args).mart.live(), args.folder)


def _show_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the final status of each daily run, newest first."""
    run_log = read_run_log(_open_existing_warehouse(spark, args))
    _save_or_show(run_log.sort(F.desc("snapshot_date")), "run_log", args)


def _show_violations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the stored values that fail the quality gate and block publishing."""
    warehouse = _open_existing_warehouse(spark, args)
    violations = offenders(
        warehouse.networks.read(), select_gated_values(warehouse.stations.read())
    )
    _save_or_show(violations, "offenders", args)


def _list_unused_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of superseded table versions, for a retention job to remove."""
    for folder in _open_existing_warehouse(spark, args).unused_folders(args.keep):
        print(folder)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the thirteen dashboard cards from the live mart."""
    live_mart = _open_existing_warehouse(spark, args).mart.live()
    for name, result in answer_cards(live_mart, args.country).items():
        _save_or_show(result, name, args)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the raw JSON fields, most frequent first, and list corrupt files."""
    daily_snapshots = _find_snapshots(spark, args)
    profile = profile_files(
        snapshots.read_directory_files(spark, daily_snapshots),
        snapshots.read_station_files(spark, daily_snapshots),
    )
    fields = profile.fields.sort("snapshot_date", "dataset", F.desc("records"), "field")
    _save_or_show(fields, "fields", args)
    _save_or_show(profile.damaged_files, "damaged_files", args)


def _build_from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the mart's files from base tables in a relational database."""
    database = Database(**json.loads(args.connection.read_text()))
    build_mart_from_database(spark, database, args.warehouse)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of Parquet tables."""
    query = discover_queries()[args.name]
    cli_options = {"output_dir": args.warehouse, "countries": args.country}
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}.")
    _save_or_show(query(spark, args.data, **options), args.name, args)


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Open the warehouse or exit if it is missing, so a mistyped path is not read as empty."""
    warehouse = Warehouse(spark, args.warehouse, getattr(args, "view", None))
    if not warehouse.exists():
        raise SystemExit(f"There is no warehouse at {args.warehouse}.")
    return warehouse


def _find_snapshots(
    spark: SparkSession, args: argparse.Namespace
) -> list[snapshots.Snapshot]:
    if args.day:
        return [snapshots.Snapshot(args.day, args.snapshots)]
    daily_snapshots = snapshots.find_snapshots(spark, args.snapshots)
    if not daily_snapshots:
        raise SystemExit(
            f"{args.snapshots} has no yyyy-MM-dd folder. For one snapshot, add --day."
        )
    return daily_snapshots


def _save_or_show(result: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(f"{args.save}/{name}")
    else:
        print(name)
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    snapshot_args = argparse.ArgumentParser(add_help=False)
    snapshot_args.add_argument(
        "snapshots", help="folder with one yyyy-MM-dd folder per snapshot"
    )
    snapshot_args.add_argument(
        "--day",
        type=date.fromisoformat,
        help="take the folder itself as this day's snapshot",
    )
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "warehouse", help="folder of the base tables and the mart"
    )
    view_args = argparse.ArgumentParser(add_help=False)
    view_args.add_argument(
        "--view", help="catalog view that follows the live mart from now on"
    )
    filter_args = argparse.ArgumentParser(add_help=False)
    filter_args.add_argument(
        "--country", action="append", help="the cards' filter; may be repeated"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save", help="write results as Parquet under this folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=40, help="rows to print if not saving"
    )

    parser = argparse.ArgumentParser(prog="spokemart")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=list(parents), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command(
        "refresh", _run_refresh, snapshot_args, warehouse_args, view_args
    )
    refresh_parser.add_argument(
        "--stop-after", choices=["load", "publish"], help="pause the run there"
    )
    refresh_parser.add_argument(
        "--redo", action="store_true", help="run finished days again"
    )
    refresh_parser.add_argument(
        "--retry-delay", type=float, default=60, metavar="SECONDS"
    )

    add_command("rollback", _run_rollback, warehouse_args, view_args)
    add_command("history", _show_history, warehouse_args, output_args)
    add_command("offenders", _show_violations, warehouse_args, output_args)
    add_command("dashboard", _run_dashboard, warehouse_args, filter_args, output_args)
    add_command("profile", _run_profile, snapshot_args, output_args)

    add_command("export", _run_export, warehouse_args).add_argument(
        "folder", help="where readers find the files"
    )

    unused_parser = add_command("unused", _list_unused_versions, warehouse_args)
    unused_parser.add_argument(
        "--keep", type=int, default=1, help="versions to spare of each table"
    )

    database_parser = add_command("from-database", _build_from_database, warehouse_args)
    database_parser.add_argument(
        "connection", type=Path, help="JSON file with the fields of a Database"
    )

    query_parser = add_command("query", _run_query, filter_args, output_args)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data", help="folder with the input tables")
    query_parser.add_argument(
        "--warehouse", help="keep the tables that the query stores in this folder"
    )
    return parser
