"""CLI entry point: ``python -m tillflow --config FILE COMMAND``. Every command is safe to rerun if interrupted."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillflow.config import ConfigError, EnvironmentConfig
from tillflow.feeds import FEEDS
from tillflow.jobs.replay import REPLAY_SPECS
from tillflow.jobs.stock import PROCESSES, MissingMarkError
from tillflow.master.dimensions import DIMENSIONS
from tillflow.plans.catalog import QUERIES
from tillflow.session import build_session
from tillflow.streaming.flows import LostCheckpointError, StreamJob
from tillflow.streaming.periods import OverlappingPeriodError
from tillflow.streaming.store import PartitionLayoutError, UnfinishedCommitError
from tillflow.warehouse import MissingMasterError

# Errors that the user can fix, reported without a traceback.
_USER_ERRORS = (
    AnalysisException,
    ConfigError,
    PartitionLayoutError,
    LostCheckpointError,
    MissingMarkError,
    MissingMasterError,
    OverlappingPeriodError,
    UnfinishedCommitError,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return
    if args.config is None:
        parser.error(f"{args.command} needs --config")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    try:
        _run_command(EnvironmentConfig.load(args.config), args)
    except _USER_ERRORS as exc:
        parser.exit(1, f"tillflow: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Keeps a retail warehouse up to date."
    )
    parser.add_argument("--config", help="the environment's TOML file")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    trigger_options = argparse.ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--every",
        help="keep running, and look for input at this interval, such as '5 minutes'",
    )
    day_options = argparse.ArgumentParser(add_help=False)
    day_options.add_argument(
        "--day",
        type=dt.date.fromisoformat,
        help="only this day (yyyy-mm-dd) rather than all",
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    def add_command(
        name: str, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )

    add_command(
        "refresh",
        "run master, feed, profits and stock for everything, in dependency order",
        day_options,
    )
    backfill = add_command(
        "backfill", "refresh from the recorded input that arrived before a day"
    )
    backfill.add_argument("before", type=dt.date.fromisoformat)
    advance = add_command(
        "advance",
        "refresh from the recorded input of one day, and publish only that day",
    )
    advance.add_argument("day", type=dt.date.fromisoformat)
    master = add_command(
        "master", "stage new workbooks and merge all changes into a version history"
    )
    master.add_argument("dataset", choices=DIMENSIONS)
    feed = add_command(
        "feed",
        "load new files into bronze, silver, quarantine, gold and the monitors",
        trigger_options,
    )
    feed.add_argument("feed", choices=FEEDS)
    add_command("profits", "store the profit per day, product and store", day_options)
    stock = add_command(
        "stock",
        "hand the inventory system the movements since its high-water mark",
        day_options,
    )
    stock.add_argument("process", choices=PROCESSES)
    add_command(
        "sheets", "export an order sheet per supplier and order date", day_options
    )
    replay = add_command(
        "replay", "recover quarantined rows that pass against today's master data"
    )
    replay.add_argument("feed", choices=REPLAY_SPECS)
    backout = add_command(
        "backout", "take the files that were loaded twice out of a feed's tables"
    )
    backout.add_argument("feed", choices=FEEDS)
    compact = add_command(
        "compact", "rewrite a feed's many small files into few clustered ones"
    )
    compact.add_argument("feed", choices=FEEDS)
    compact.add_argument(
        "--since", type=dt.date.fromisoformat, help="only the days from this one on"
    )
    current = add_command(
        "current",
        "keep each key's newest state, for readers that need no history",
        trigger_options,
    )
    current.add_argument("dataset", choices=DIMENSIONS)
    add_command("windows", "keep the sales totals per hour of arrival", trigger_options)
    add_command(
        "as-loaded",
        "keep gold sales as named by the product master at the time of each load",
        trigger_options,
    )
    add_command(
        "dedup",
        "keep each sales transaction once, however often it is resent",
        trigger_options,
    )
    add_command(
        "inventory", "keep the stock on hand per store and product", trigger_options
    )
    add_command(
        "matching",
        "keep whether each ordered item came on time, late or not at all",
        trigger_options,
    )
    add_command(
        "manifest",
        "list every dropped file and workbook, and mark the copies",
        trigger_options,
    )
    add_command(
        "changes",
        "log the inserts and updates that each finished day's load made in gold sales",
        day_options,
    )
    add_command("tables", "list the tables that sql can read")
    sql = add_command(
        "sql", "run a SQL statement over the warehouse's tables", output_options
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="fills :NAME",
    )
    add_command("queries", "list the ready-made queries")
    query = add_command(
        "query",
        "run a ready-made query over the folder of input tables",
        output_options,
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    return parser


def _run_command(config: EnvironmentConfig, args: argparse.Namespace) -> None:
    warehouse = config.open(build_session(f"tillflow {args.command}", config.spark))
    match args.command:
        case "refresh":
            warehouse.refresh(args.day)
        case "backfill":
            warehouse.backfill(args.before)
        case "advance":
            warehouse.advance(args.day)
        case "master":
            warehouse.update_master(DIMENSIONS[args.dataset])
        case "feed":
            _run_streaming_job(warehouse.feed_job(FEEDS[args.feed]), args.every)
        case "profits":
            warehouse.store_profits(args.day)
        case "stock":
            warehouse.stage_movements(args.process, args.day)
        case "sheets":
            warehouse.export_sheets(args.day)
        case "replay":
            warehouse.replay(FEEDS[args.feed])
        case "backout":
            warehouse.back_out(FEEDS[args.feed])
        case "compact":
            warehouse.compact(FEEDS[args.feed], args.since)
        case "current":
            _run_streaming_job(
                warehouse.current_job(DIMENSIONS[args.dataset]), args.every
            )
        case "windows":
            _run_streaming_job(warehouse.load_windows_job(), args.every)
        case "as-loaded":
            _run_streaming_job(warehouse.changing_master_job(), args.every)
        case "dedup":
            _run_streaming_job(warehouse.dedup_job(), args.every)
        case "inventory":
            _run_streaming_job(warehouse.inventory_job(), args.every)
        case "matching":
            _run_streaming_job(warehouse.order_matching_job(), args.every)
        case "manifest":
            _run_streaming_job(warehouse.manifest_job(), args.every)
        case "changes":
            warehouse.publish_changes(args.day)
        case "tables":
            print("\n".join(warehouse.table_names()))
        case "sql":
            _write_or_show(warehouse.sql(args.statement, **dict(args.set)), args)
        case "query":
            if config.tables is None:
                raise ConfigError(
                    "ready-made queries read the folder named by tables, which is not set"
                )
            _write_or_show(QUERIES[args.name](warehouse.spark, config.tables), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_streaming_job(job: StreamJob, trigger_interval: str | None) -> None:
    """Process the available input once or, given a trigger interval, run until any streaming query terminates."""
    if trigger_interval is None:
        job.run()
        return
    queries = job.start(trigger_interval)
    try:
        job.store.spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
