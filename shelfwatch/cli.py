"""The command line: one command for each scheduled job, and one that runs any query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfwatch.plans import (
    chains,
    ingest,
    lossless,
    merge,
    rebuild,
    reconcile,
    refresh,
)
from shelfwatch.queries.catalog import all_queries
from shelfwatch.session import build_session, materialize
from shelfwatch.sources import landed, tables
from shelfwatch.sources.csv_files import read_merged_prices
from shelfwatch.sources.large_files import scan_archive
from shelfwatch.sources.store import list_unused_paths
from shelfwatch.streaming.ingest import start_price_ingest
from shelfwatch.streaming.medians import start_weekly_medians
from shelfwatch.streaming.monitor import start_load_monitor
from shelfwatch.streaming.offers import start_current_prices, start_price_changes
from shelfwatch.streaming.runner import await_all, read_inbox

# Each streaming job with the schema of the files that it follows.
STREAMING_JOBS = {
    "price-ingest": (start_price_ingest, tables.FETCH_SCHEMA),
    "weekly-medians": (start_weekly_medians, tables.DAILY_SCHEMA),
    "current-prices": (start_current_prices, tables.DAILY_SCHEMA),
    "price-changes": (start_price_changes, tables.DAILY_SCHEMA),
    "load-monitor": (start_load_monitor, tables.DAILY_SCHEMA),
}


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    """The price table that a merge has stored in the folder `path`, or else the merged CSV files there."""
    merges = (
        merge.merged_prices(spark, path, file_format)
        for file_format in ("parquet", "csv")
    )
    stored = [table for table in merges if table.version]
    if len(stored) > 1:
        raise ValueError(
            f"{path} holds merges in both formats, and either may be out of date"
        )
    return stored[0].read() if stored else read_merged_prices(spark, path)


# Each kind of input with its schema as a Parquet table, and its reader for raw files.
INPUTS: dict[str, tuple[str, Callable[[SparkSession, str], DataFrame]]] = {
    "fetches": (tables.FETCH_SCHEMA, landed.read_fetches),
    "archive": (tables.ARCHIVE_SCHEMA, scan_archive),
    "daily": (tables.DAILY_SCHEMA, landed.read_daily_files),
    "history": (tables.OBSERVATION_SCHEMA, _read_history),
}


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _trigger_options(args: argparse.Namespace) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(args.batch_files)} if args.batch_files else {}


def _read(kind: str, path: str) -> DataFrame:
    """A path that ends in `.parquet` is a table; any other holds raw JSON or CSV files, or the output of a merge."""
    spark = build_session()
    schema, read_files = INPUTS[kind]
    return (
        spark.read.schema(schema).parquet(path)
        if _is_parquet_path(path)
        else read_files(spark, path)
    )


def _ingest(args: argparse.Namespace) -> None:
    """Turn the fetched documents of both feeds into stored snapshots."""
    prices = _read("fetches", args.prices)
    baskets = _read("fetches", args.baskets)
    snapshots = ingest.run_daily_ingest(prices, baskets, args.output, args.run_date)
    snapshots.orderBy("first_day", "feed", ascending=False).show(truncate=False)


def _merge(args: argparse.Namespace) -> None:
    """Merge the CSV archive, and the ingested snapshots, into one price table and the two basket tables."""
    files = _read("archive", args.archive)
    prices, baskets = (
        feed.snapshots(build_session(), args.ingested).read() if args.ingested else None
        for feed in (ingest.PRICE_FEED, ingest.BASKET_FEED)
    )
    print(merge.merge_price_archive(files, args.output, args.format, prices).summary)
    print(merge.merge_basket_archive(files, args.output, baskets).summary)
    print(merge.merge_basket_history(files, args.output, baskets).summary)


def _chain(args: argparse.Namespace) -> None:
    """Ingest both feeds, merge them with the archive, and build the report and the yearly and basket analyses."""
    files = _read("archive", args.archive)
    chains.run_price_pipeline(
        _read("fetches", args.prices), files, args.output, args.run_date
    )
    chains.run_basket_pipeline(_read("fetches", args.baskets), files, args.output)


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the report from the merged price table."""
    print(
        rebuild.rebuild_report(
            _read("history", args.history), args.report, args.run_date
        )
    )


def _publish(args: argparse.Namespace) -> None:
    """Merge the CSV archive, rebuild the report from it and publish the report."""
    print(
        rebuild.rebuild_from_archive(
            _read("archive", args.archive), args.output, args.publish_to, args.run_date
        )
    )


def _refresh(args: argparse.Namespace) -> None:
    """Update the stored series and report from the daily files."""
    spark = build_session()
    if args.history:
        start = lossless.add_history if args.lossless else refresh.start_from_history
        start(_read("history", args.history), args.state)
    if args.lossless:
        print(_refresh_lossless(spark, args))
    else:
        daily = (
            _read("daily", args.daily)
            if args.daily
            else ingest.snapshots_as_daily_files(spark, args.ingested)
        )
        print(refresh.refresh_report(daily, args.state, args.run_date))


def _refresh_lossless(
    spark: SparkSession, args: argparse.Namespace
) -> lossless.LosslessSummary:
    if args.ingested:
        daily = ingest.stream_snapshots(spark, args.ingested, **_trigger_options(args))
    elif _is_parquet_path(args.daily):
        # A stream takes a folder or a pattern, and only a pattern also matches a table that is a single file.
        pattern = args.daily.rstrip("/").removesuffix(".parquet") + "{.parquet}"
        daily = read_inbox(
            spark, pattern, tables.DAILY_SCHEMA, **_trigger_options(args)
        )
    else:
        return lossless.refresh_from_csv(
            spark, args.daily, args.state, args.run_date, **_trigger_options(args)
        )
    return lossless.refresh_lossless(daily, args.state, args.run_date)


def _reconcile(args: argparse.Namespace) -> None:
    """Show which weekly medians of a report a rebuild from the merged price table would revise or add."""
    cells = materialize(
        reconcile.audit_report(args.report, _read("history", args.history))
    )
    if args.output:
        cells.write.parquet(args.output)
    largest = F.max(F.abs("revision_pct")).alias("largest_revision_pct")
    cells.groupBy("status").agg(count("*").alias("cells"), largest).orderBy(
        "status"
    ).show()


def _stream(args: argparse.Namespace) -> None:
    """Follow the Parquet files that land in a folder with a streaming job."""
    start, schema = STREAMING_JOBS[args.job]
    await_all(
        start(
            read_inbox(build_session(), args.inbox, schema, **_trigger_options(args)),
            args.output,
            args.interval,
        )
    )


def _query(args: argparse.Namespace) -> None:
    """Run a query on a folder of input tables."""
    result = all_queries()[args.name](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _unused(args: argparse.Namespace) -> None:
    """List the folders that earlier runs have left in a stored table and that it no longer needs."""
    for path in list_unused_paths(build_session(), args.table.rstrip("/")):
        print(path)


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="shelfwatch", epilog=inspect.getdoc(_read))
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[argparse.Namespace], None], *paths: str, dated: bool = False
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path, required=True, metavar="PATH")
        if dated:
            options.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        return options

    command(_ingest, "--prices", "--baskets", "--output", dated=True)
    options = command(_merge, "--archive", "--output")
    options.add_argument(
        "--ingested", metavar="PATH", help="the output folder of the ingest command"
    )
    options.add_argument("--format", choices=("csv", "parquet"), default="csv")
    command(_chain, "--prices", "--baskets", "--archive", "--output", dated=True)
    command(_rebuild, "--history", "--report", dated=True)
    command(_publish, "--archive", "--output", "--publish-to", dated=True)

    options = command(_refresh, "--state", dated=True)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--daily", metavar="PATH", help="daily price files")
    source.add_argument(
        "--ingested", metavar="PATH", help="the output folder of the ingest command"
    )
    options.add_argument(
        "--history", metavar="PATH", help="a merged price table to start the state from"
    )
    options.add_argument(
        "--lossless",
        action="store_true",
        help="also count late rows and same-date corrections",
    )
    options.add_argument(
        "--batch-files",
        type=int,
        metavar="N",
        help="with --lossless, the most files in one batch",
    )

    options = command(_reconcile, "--report", "--history")
    options.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for all cells; default: only show a summary",
    )

    options = command(_stream, "--inbox", "--output")
    options.add_argument("job", choices=STREAMING_JOBS)
    options.add_argument(
        "--interval",
        help="such as '5 minutes'; default: work off what is there, then stop",
    )
    options.add_argument(
        "--batch-files",
        type=int,
        metavar="N",
        help="the most files in one batch; default: all",
    )

    options = command(_query, "--tables")
    options.add_argument("name", choices=all_queries(), metavar="name")
    options.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for the result; default: show its first rows",
    )

    command(_unused, "--table")
    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    args.run(args)
