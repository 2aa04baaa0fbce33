"""Half-hourly electricity settlement analytics on Spark.

The exit status is 1 if `build` or `check` finds a failed check or `daily --strict` finds a broken,
dead or absent feed, and 2 for invalid arguments.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from gridtally import catalog
from gridtally.daily import run_daily
from gridtally.ingestion import loaders
from gridtally.ingestion.compaction import compact
from gridtally.ingestion.ledger import IncrementalLoader
from gridtally.ingestion.runs import RunValidationResult
from gridtally.publishing.dashboard import refresh_views
from gridtally.publishing.editions import publish_tabs
from gridtally.publishing.exports import EXPORTED_MARTS, export_marts
from gridtally.session import build_session
from gridtally.sources.csv_files import write_csv
from gridtally.sources.dates import LOOKBACK_DAYS, DateRange
from gridtally.sources.responses import FEEDS, READINGS, UNITS
from gridtally.sources.stores import list_partition_dates
from gridtally.streaming.marts import (
    StreamingMarketValue,
    StreamingNationalPeriod,
    StreamingOperatorPeriod,
)
from gridtally.streaming.readings import FeedMonitor, LatestReadings, RestatementLog
from gridtally.streaming.responses import ResponseIngest
from gridtally.warehouse.build import CheckReport, build, check_stored_marts
from gridtally.warehouse.gated import build_gated
from gridtally.warehouse.refresh import refresh
from gridtally.warehouse.store import Warehouse

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

STREAMING_JOBS = {
    "responses": ResponseIngest,
    "latest_readings": LatestReadings,
    "operator_period": StreamingOperatorPeriod,
    "national_period": StreamingNationalPeriod,
    "market_value": StreamingMarketValue,
    "restatement_log": RestatementLog,
    "feed_monitor": FeedMonitor,
}

FOLDER_HELP = {
    "landing": "folder of the landed responses",
    "source": "a data folder, or another tool's store with a settlement_date=... folder per date",
    "data": "folder of the input tables",
    "warehouse": "folder of the marts",
    "tabs": "folder of the published tabs",
    "out": "folder to write to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status, creating a session if `spark` is not given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.dates = _dates(args)
        if "settings" in args:
            args.options = catalog.parse_query_options(
                catalog.queries()[args.name], args.settings
            )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    result = args.run(spark or build_session(args.local), args)
    return 0 if result is None or result.passed else 1


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a feed's latest complete pulls into its raw store."""
    if args.feed == UNITS.name:
        loaders.load_units(spark, args.landing, args.data)
    else:
        loaders.load_dates(
            spark, args.landing, args.data, FEEDS_BY_NAME[args.feed], args.dates
        )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Load every pull of readings not yet recorded in the ledger, oldest first."""
    IncrementalLoader(spark, args.landing, args.data).run()


def _import(spark: SparkSession, args: Namespace) -> None:
    """Backfill a raw store's missing dates from another data folder or an external store."""
    import_fn = (
        loaders.import_store
        if list_partition_dates(spark, args.source)
        else loaders.import_history
    )
    import_fn(spark, args.source, args.data, FEEDS_BY_NAME[args.feed])


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Keep only the latest pull of each date in the raw store of readings."""
    compact(loaders.get_raw_store(spark, args.data, READINGS)).where("pulls > 1").show(
        truncate=False
    )


def _build(spark: SparkSession, args: Namespace) -> CheckReport:
    """Rebuild and check the marts."""
    return (build_gated if args.gated else build)(spark, args.data, args.warehouse)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts only for the dates whose raw rows have changed."""
    refresh(spark, args.data, args.warehouse)


def _check(spark: SparkSession, args: Namespace) -> CheckReport:
    """Check the live prices and the stored marts."""
    return check_stored_marts(spark, args.data, args.warehouse)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored half-hourly marts as CSV."""
    export_marts(spark, Warehouse(spark, args.warehouse).read(EXPORTED_MARTS), args.out)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Merge the stored marts into the published tabs."""
    publish_tabs(Warehouse(spark, args.warehouse), args.tabs, args.sheets)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's views for a range of dates from the stored marts."""
    refresh_views(spark, args.warehouse, args.out, args.dates.first, args.dates.last)


def _daily(spark: SparkSession, args: Namespace) -> RunValidationResult | None:
    """Load, refresh, check and publish. Failures are reported but do not abort the run."""
    folders = (args.landing, args.data, args.warehouse, args.tabs, args.sheets)
    result = run_daily(
        spark, *folders, lookback_days=args.lookback_days, today=args.today
    )
    return result.ingestion if args.strict else None


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = STREAMING_JOBS[args.job](spark, args.data, args.out, args.files_per_batch)
    job.start(args.every).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data folder, and write its result or show the first rows."""
    result_df = catalog.queries()[args.name](spark, args.data, **args.options)
    if args.out is None:
        result_df.show(truncate=40)
    elif args.format == "csv":
        write_csv(result_df, args.out, mode="error")
    else:
        result_df.write.parquet(args.out)


def _dates(args: Namespace) -> DateRange | None:
    if "from_date" not in args or getattr(args, "feed", None) == UNITS.name:
        return None
    return DateRange.chosen(
        args.from_date, args.to_date, args.lookback_days, args.today
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridtally", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *folders: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, metavar="DIR", help=FOLDER_HELP[folder]
            )
        return subparser

    subparser = _add_date_options(add_command("load", _load, "landing", "data"))
    subparser.add_argument("feed", choices=FEEDS_BY_NAME)
    add_command("replay", _replay, "landing", "data")
    subparser = add_command("import", _import, "source", "data")
    subparser.add_argument("feed", choices=["readings", "prices"])
    add_command("compact", _compact, "data")

    subparser = add_command("build", _build, "data", "warehouse")
    subparser.add_argument(
        "--gated", action="store_true", help="skip what follows a failed check"
    )
    add_command("refresh", _refresh, "data", "warehouse")
    add_command("check", _check, "data", "warehouse")

    add_command("export", _export, "warehouse", "out")
    _add_date_options(add_command("dashboard", _dashboard, "warehouse", "out"))
    _add_sheets_options(add_command("publish", _publish, "warehouse", "tabs"))
    subparser = _add_sheets_options(
        add_command("daily", _daily, "landing", "data", "warehouse", "tabs")
    )
    _add_lookback_options(subparser, LOOKBACK_DAYS)
    subparser.add_argument(
        "--strict", action="store_true", help="end with 1 if a feed has failed"
    )

    subparser = add_command("stream", _stream, "data", "out")
    subparser.add_argument("job", choices=STREAMING_JOBS)
    subparser.add_argument(
        "--every", help='poll at this interval, such as "5 minutes", and go on'
    )
    subparser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="limit a batch's size"
    )

    subparser = add_command("report", _report, "data")
    queries = catalog.queries()
    subparser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    subparser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    subparser.add_argument("--out", metavar="DIR", help="new folder for the result")
    subparser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="an option of the query, such as moment=2026-10-28T06:00; times are UTC",
    )
    subparser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return parser


def _add_date_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--from", dest="from_date", type=date.fromisoformat, help="first date"
    )
    parser.add_argument(
        "--to", dest="to_date", type=date.fromisoformat, help="last date"
    )
    return _add_lookback_options(parser, None)


def _add_lookback_options(
    parser: ArgumentParser, default: int | None
) -> ArgumentParser:
    parser.add_argument(
        "--lookback-days",
        type=int,
        default=default,
        metavar="N",
        help="the N dates up to today",
    )
    parser.add_argument(
        "--today", type=date.fromisoformat, help="last date of the lookback"
    )
    return parser


def _add_sheets_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--sheets", metavar="DIR", help="history that new tabs start from"
    )
    return parser
