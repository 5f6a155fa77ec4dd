"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pricelake.jobs import backfill, collect, compact, dashboard, etl, explore, staged
from pricelake.jobs.curated import CuratedLayer
from pricelake.schemas import FEED_SCHEMAS
from pricelake.session import build_session
from pricelake.settings import DEFAULT_CATALOG
from pricelake.sources.bar_files import read_downloads
from pricelake.sources.database import JDBC_CONF_PREFIX, Database
from pricelake.sources.raw import RawLayer
from pricelake.sources.star import Star
from pricelake.sources.warehouse import Warehouse
from pricelake.streaming import facts, monitors, quotes, snapshots
from pricelake.streaming.inbox import Inbox

Arguments = argparse.Namespace

OPTIONS = {
    "catalog": {
        "help": "Parquet table of commodity and ticker; eight farm futures if left out"
    },
    "bars": {"help": "Parquet table of the vendor's daily bars"},
    "downloads": {"help": "folder of the vendor's <ticker>.csv files"},
    "staged": {"help": "Parquet table of staged fact rows"},
    "raw": {"help": "folder of the raw layer"},
    "processed": {"help": "folder of the processed layer"},
    "warehouse": {"help": "folder of the star schema"},
    "database": {"help": "name to declare the tables under in Spark's catalog"},
    "months": {"nargs": "+", "type": int, "help": "such as 202403; all if left out"},
    "curated": {"help": "folder of the curated layer"},
    "data": {"help": "folder of the tables to read"},
    "output": {"help": "folder to write the result to"},
    "inbox": {"help": "folder in which files arrive"},
    "checkpoint": {"help": "shared folder for the stream's progress and state"},
    "interval": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "name": {"help": "the query, such as reports.monthly_change"},
    "run-date": {"type": date.fromisoformat, "help": "yyyy-mm-dd; today if left out"},
    "byte-order-mark": {"action": "store_true", "help": "start each CSV file with one"},
    "commodities": {
        "nargs": "+",
        "help": "names to show; the opening view if left out",
    },
    "period": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FROM", "TO")},
    "histogram": {"help": "the commodity to draw the histogram of"},
}


def collect_bars(spark: SparkSession, args: Arguments) -> None:
    """Write the day's raw snapshot from a table of daily bars."""
    catalog = _load_catalog(spark, args)
    bars = spark.read.parquet(args.bars)
    collect.collect(
        catalog, bars, args.run_date, args.raw, byte_order_mark=args.byte_order_mark
    )


def collect_downloads(spark: SparkSession, args: Arguments) -> None:
    """Write the day's raw snapshot from the vendor's CSV downloads and report their status."""
    catalog = _load_catalog(spark, args)
    downloads = read_downloads(spark, args.downloads)
    collect.collect_downloads(
        catalog,
        downloads,
        args.run_date,
        args.raw,
        byte_order_mark=args.byte_order_mark,
    )


def run_etl(spark: SparkSession, args: Arguments) -> None:
    """Clean the raw snapshots and load new rows into the warehouse."""
    layer_dirs = args.raw, args.processed, args.warehouse
    etl.run_etl(spark, args.run_date, *layer_dirs, database=args.database)


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Load the snapshots not yet recorded in the ledger."""
    warehouse = Warehouse(spark, args.warehouse).create()
    backfill.backfill(warehouse, RawLayer(spark, args.raw).read()).orderBy(
        "snapshot_date"
    ).show()


def load_staged(spark: SparkSession, args: Arguments) -> None:
    """Insert the new facts from a staged batch."""
    batch = spark.read.schema(FEED_SCHEMAS["staged_facts"]).parquet(args.staged)
    staged.load_staged(Warehouse(spark, args.warehouse), batch).groupBy(
        "outcome"
    ).count().show()


def apply_corrections(spark: SparkSession, args: Arguments) -> None:
    """Upsert a staged batch and refresh the affected months of the curated layer."""
    warehouse = Warehouse(spark, args.warehouse)
    batch = spark.read.schema(FEED_SCHEMAS["staged_facts"]).parquet(args.staged)
    staged.upsert_staged(warehouse, batch).groupBy("outcome").count().show()
    if args.curated:
        CuratedLayer(spark, args.curated).refresh(warehouse)


def compact_facts(spark: SparkSession, args: Arguments) -> None:
    """Compact the fact table's monthly partitions into fewer, sorted files."""
    compact.compact_facts(Warehouse(spark, args.warehouse), args.months)


def publish_curated(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the curated monthly table as Parquet and CSV."""
    CuratedLayer(spark, args.curated).publish(Star(spark, args.warehouse))


def refresh_curated(spark: SparkSession, args: Arguments) -> None:
    """Update the months of the curated layer whose facts have changed."""
    CuratedLayer(spark, args.curated).refresh(Warehouse(spark, args.warehouse))


def run_exploration(spark: SparkSession, args: Arguments) -> None:
    """Write descriptive statistics, outliers and chart data."""
    explore.explore(Star(spark, args.warehouse), args.output).show()


def write_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the data for every dashboard panel."""
    star = Star(spark, args.warehouse)
    base_filter = (
        dashboard.Filter(()) if args.commodities else dashboard.default_filter(star)
    )
    selected_filter = dashboard.Filter(
        tuple(args.commodities or base_filter.commodities),
        *(args.period or (base_filter.date_from, base_filter.date_to)),
        args.histogram,
    )
    dashboard.Dashboard(star, selected_filter).write(args.output, args.run_date).show()


def send_to_database(spark: SparkSession, args: Arguments) -> None:
    """Export the rows that are missing from the configured database."""
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(f"Set {JDBC_CONF_PREFIX}url in Spark's configuration.")
    database.send_star(Star(spark, args.warehouse))


def stream_bars(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming bars into the raw layer."""
    catalog = _load_catalog(spark, args)
    quotes.collect_bars(
        _create_inbox(spark, args), catalog, args.today, args.raw
    ).awaitTermination()


def stream_cleaning(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a processed table from incoming raw quotes."""
    quotes.clean_quotes(_create_inbox(spark, args), args.output).awaitTermination()


def stream_raw_cleaning(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a processed table from new CSV snapshots in a raw layer."""
    snapshots.clean_snapshots(
        _create_inbox(spark, args), args.output
    ).awaitTermination()


def stream_etl(spark: SparkSession, args: Arguments) -> None:
    """Clean and load CSV snapshots as they arrive in a raw layer."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots.load_snapshots(_create_inbox(spark, args), warehouse).awaitTermination()


def stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Maintain counts of data quality issues in incoming raw quotes."""
    quotes.monitor_quality(_create_inbox(spark, args), args.output).awaitTermination()


def stream_staged(spark: SparkSession, args: Arguments) -> None:
    """Load incoming staged rows and write a load receipt for each."""
    warehouse = Warehouse(spark, args.warehouse)
    facts.load_facts(
        _create_inbox(spark, args), warehouse, args.output
    ).awaitTermination()


def stream_monthly(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the monthly aggregates from incoming facts."""
    facts.curate_monthly(
        _create_inbox(spark, args), args.warehouse, args.output
    ).awaitTermination()


def stream_board(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the price board from incoming facts."""
    monitors.maintain_price_board(
        _create_inbox(spark, args), args.warehouse, args.output
    ).awaitTermination()


def stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Emit price alerts for incoming facts."""
    monitors.emit_price_alerts(
        _create_inbox(spark, args), args.warehouse, args.output
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a query from pricelake.plans and show its first rows or write the result as Parquet."""
    module_name, _, query_name = args.name.rpartition(".")
    try:
        query_fn = getattr(import_module(f"pricelake.plans.{module_name}"), query_name)
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"There is no query {args.name} in pricelake.plans.") from None
    accepts_run_date = "run_date" in inspect.signature(query_fn).parameters
    result = query_fn(
        spark, args.data, **({"run_date": args.run_date} if accepts_run_date else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


# Maps each command handler to its (required, optional) options.
COMMANDS: dict[Callable[[SparkSession, Arguments], None], tuple[str, str]] = {
    collect_bars: ("bars raw", "catalog run-date byte-order-mark"),
    collect_downloads: ("downloads raw", "catalog run-date byte-order-mark"),
    run_etl: ("raw processed warehouse", "run-date database"),
    run_backfill: ("raw warehouse", ""),
    load_staged: ("staged warehouse", ""),
    apply_corrections: ("staged warehouse", "curated"),
    compact_facts: ("warehouse", "months"),
    publish_curated: ("warehouse curated", ""),
    refresh_curated: ("warehouse curated", ""),
    run_exploration: ("warehouse output", ""),
    write_dashboard: ("warehouse output", "commodities period histogram run-date"),
    send_to_database: ("warehouse", ""),
    stream_bars: ("inbox checkpoint raw", "catalog run-date interval"),
    stream_cleaning: ("inbox checkpoint output", "interval"),
    stream_raw_cleaning: ("inbox checkpoint output", "interval"),
    stream_etl: ("inbox checkpoint warehouse", "interval"),
    stream_quality: ("inbox checkpoint output", "interval"),
    stream_staged: ("inbox checkpoint warehouse output", "interval"),
    stream_monthly: ("inbox checkpoint warehouse output", "interval"),
    stream_board: ("inbox checkpoint warehouse output", "interval"),
    stream_alerts: ("inbox checkpoint warehouse output", "interval"),
    query: ("name data", "output run-date"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments. The selected command's handler is stored in `run`."""
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, (required, optional) in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(run=handler, run_date=None)
    args = parser.parse_args(argv)
    fixed_date = args.run_date
    args.today = lambda: fixed_date or date.today()
    args.run_date = args.today()
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    with build_session() as spark:
        args.run(spark, args)


def _load_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.catalog:
        return spark.read.parquet(args.catalog)
    return spark.createDataFrame(DEFAULT_CATALOG, FEED_SCHEMAS["instruments"])


def _create_inbox(spark: SparkSession, args: Arguments) -> Inbox:
    return Inbox(spark, args.inbox, args.checkpoint, args.interval)
