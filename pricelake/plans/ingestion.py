"""Collection and cleaning: from the vendor's files to the processed layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from pricelake.jobs import collect, etl
from pricelake.operators import cleaning
from pricelake.operators.collection import to_raw_quotes, filter_recent_bars
from pricelake.operators.joins import lookup_join
from pricelake.runtime import run_concurrently, new_scratch_path
from pricelake.settings import DEFAULT_RUN_DATE
from pricelake.sources.bar_files import summarize_downloads, flatten_bars
from pricelake.sources.feeds import read_feed, read_text_feed
from pricelake.sources.processed import ProcessedLayer
from pricelake.sources.raw import RawLayer


def flatten_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendor's downloads into a flat, typed table of daily bars."""
    return flatten_bars(read_text_feed(spark, data_dir, "bar_files"))


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download status and bar count for each commodity in the catalog."""
    catalog = read_feed(spark, data_dir, "instruments")
    counts = summarize_downloads(read_text_feed(spark, data_dir, "bar_files"))
    download_count = read_feed(spark, data_dir, "bar_files").count()
    return (
        lookup_join(catalog, counts, ["ticker"], "left", max_rows=download_count)
        .fillna(0)
        .selectExpr("commodity", *counts.columns, "bars > 0 AS ok")
    )


def collect_quotes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the collector in a scratch directory and return the raw snapshot it writes."""
    catalog = read_feed(spark, data_dir, "instruments")
    bars = read_feed(spark, data_dir, "daily_bars")
    return collect.collect(
        catalog, bars, run_date, new_scratch_path(spark, "raw")
    ).snapshot


def collect_downloads(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Ingest vendor files into a scratch directory and return landed bars and download issues."""
    catalog = read_feed(spark, data_dir, "instruments")
    downloads = read_text_feed(spark, data_dir, "bar_files")
    return collect.collect_downloads(
        catalog, downloads, run_date, new_scratch_path(spark, "raw")
    )


def preview_rows(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the first five rows of the collector's snapshot without writing it."""
    recent_bars = filter_recent_bars(read_feed(spark, data_dir, "daily_bars"), run_date)
    catalog = read_feed(spark, data_dir, "instruments")
    return collect.preview_snapshot(to_raw_quotes(recent_bars, catalog, run_date))


def extract_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract all raw snapshot records as strings, aligning columns by name across schemas."""
    snapshots = read_text_feed(spark, data_dir, "snapshot_files")
    return etl.extract_records(
        snapshots, new_scratch_path(spark, "processed"), run_date
    )


def clean_quotes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run cleaning in a scratch directory and return the processed snapshot.

    The snapshot has one quote per commodity and date, each with an anomaly flag.
    """
    raw = read_text_feed(spark, data_dir, "raw_quotes")
    quotes, _ = etl.process_quotes(raw, new_scratch_path(spark, "processed"), run_date)
    return quotes.select(*cleaning.CLEAN_COLUMNS)


def rejected_quotes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Quarantine and return the raw rows dropped by cleaning, with their rejection reasons."""
    raw = read_text_feed(spark, data_dir, "raw_quotes")
    return etl.quarantine_rejections(
        raw, new_scratch_path(spark, "processed"), run_date
    )


def etl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with counts of the raw rows that cleaning would drop, keep and flag."""
    snapshot_count = read_feed(spark, data_dir, "raw_quotes").agg(
        count_distinct("snapshot_date")
    )
    quotes_with_counts = cleaning.with_delivery_counts(
        read_text_feed(spark, data_dir, "raw_quotes")
    )
    per_commodity = quotes_with_counts.groupBy("commodity").agg(
        *cleaning.cleaning_counters()
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in per_commodity.columns[1:]
    ]
    return per_commodity.agg(count("commodity").alias("commodities"), *totals).select(
        snapshot_count.scalar().alias("snapshots"),
        "rows_read",
        "rows_invalid",
        "rows_duplicate",
        "rows_clean",
        "commodities",
        "anomalies",
    )


def lake_by_month(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 15),
    end: date = date(2024, 9, 16),
) -> DataFrame:
    """Write scratch raw and processed layers partitioned by month, then read back a date range."""
    lake_dir = new_scratch_path(spark, "lake")
    processed_layer = ProcessedLayer(spark, f"{lake_dir}/processed")
    deduplicated_quotes = cleaning.deduplicate_quotes(
        read_text_feed(spark, data_dir, "raw_quotes")
    )
    run_concurrently(
        spark,
        lambda: RawLayer(spark, f"{lake_dir}/raw").archive(
            read_feed(spark, data_dir, "raw_quotes")
        ),
        lambda: processed_layer.write_months(deduplicated_quotes),
    )
    return processed_layer.read_period(start, end).select(
        "commodity", "data_ref", "preco", "volume", "ano", "mes"
    )
