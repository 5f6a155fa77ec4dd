"""Ingest the vendor's bars as the day's raw snapshot."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit, spark_partition_id

from pricelake.functions.dates import subtract_years
from pricelake.operators.collection import (
    HISTORY_YEARS,
    to_raw_quotes,
    filter_recent_bars,
    with_ingestion_metadata,
)
from pricelake.operators.joins import many_to_many_join, union_by_name
from pricelake.runtime import run_concurrently
from pricelake.sources.bar_files import classify_downloads
from pricelake.sources.files import write_parquet
from pricelake.sources.raw import RawLayer

logger = logging.getLogger(__name__)

# Deduplication keeps the first row per name and date, so the snapshot's sort order determines which
# duplicate bar is kept. Sorting by every field makes that deterministic.
SNAPSHOT_ORDER = ("ticker", "data_ref", "preco_raw", "volume", "commodity")
PREVIEW_ROWS = 5
STATUSES = ["landed", "failed", "empty", "missing"]


@dataclass(frozen=True)
class CollectionResult:
    """The snapshot written by a collection run, with its counts and preview."""

    snapshot: DataFrame
    rows_per_commodity: DataFrame
    rows: int
    commodities: int
    preview: list[Row]


def collect(
    catalog: DataFrame,
    bars: DataFrame,
    run_date: date,
    raw_dir: str,
    *,
    byte_order_mark: bool = False,
) -> CollectionResult:
    """Write two years of bars for every commodity in the catalog to `commodities_<run date>.csv`.

    A rerun for the same date overwrites only that snapshot. Row counts per commodity are written
    under `reports` in the raw directory.
    """
    raw_layer = RawLayer(bars.sparkSession, raw_dir)
    quotes = to_raw_quotes(filter_recent_bars(bars, run_date), catalog, run_date)
    raw_layer.write_snapshot(
        _sort_snapshot(quotes), run_date, byte_order_mark=byte_order_mark
    )

    snapshot = raw_layer.read_snapshot(run_date)
    counts = snapshot.groupBy("commodity").agg(count("*").alias("rows"))
    counts, preview = run_concurrently(
        raw_layer.spark,
        lambda: write_parquet(
            counts, f"{raw_dir}/reports/rows_{run_date.isoformat()}.parquet"
        ),
        lambda: preview_snapshot(snapshot).collect(),
    )
    row_count, commodity_count = counts.selectExpr(
        "coalesce(sum(`rows`), 0)", "count(*)"
    ).first()
    logger.info(
        "Collected %d rows of %d commodities, beginning with:",
        row_count,
        commodity_count,
    )
    for row in preview:
        logger.info("  %s", ", ".join(str(value) for value in row))
    return CollectionResult(snapshot, counts, row_count, commodity_count, preview)


def collect_downloads(
    catalog: DataFrame,
    downloads: DataFrame,
    run_date: date,
    raw_dir: str,
    *,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Like `collect`, but read from the vendor's files, any of which may be unreadable or missing.

    For each catalog row, returns its bars with `status` 'landed', one row per 'failed' or 'empty'
    file, or a single 'missing' row if it has no download. Status counts per ticker are logged and
    written under `reports` in the raw directory.
    """
    instruments = catalog.select("commodity", "ticker")
    classified = classify_downloads(
        downloads, subtract_years(run_date, HISTORY_YEARS), run_date
    )
    missing = instruments.join(downloads.select("ticker").distinct(), "ticker", "anti")
    outcomes = union_by_name(
        many_to_many_join(
            classified, instruments, ["ticker"], max_rows=catalog.count()
        ),
        missing.withColumn("status", lit("missing")),
    ).select(
        "commodity", "ticker", "file_id", "status", "data_ref", "preco_raw", "volume"
    )

    landed = _sort_snapshot(
        with_ingestion_metadata(outcomes.where(col("status") == "landed"), run_date)
    )
    raw_layer = RawLayer(catalog.sparkSession, raw_dir)
    raw_layer.write_snapshot(landed, run_date, byte_order_mark=byte_order_mark)
    counts = (
        outcomes.groupBy("commodity", "ticker")
        .pivot("status", STATUSES)
        .count()
        .fillna(0)
    )
    _log_statuses(
        write_parquet(
            counts, f"{raw_dir}/reports/status_{run_date.isoformat()}.parquet"
        )
    )
    return outcomes


def preview_snapshot(quotes: DataFrame) -> DataFrame:
    """Return the first five quotes in snapshot order."""
    return quotes.orderBy(*SNAPSHOT_ORDER).limit(PREVIEW_ROWS)


def _sort_snapshot(quotes: DataFrame) -> DataFrame:
    # The input partition id salts the sort key, spreading a heavily duplicated bar across tasks.
    return quotes.withColumn("input", spark_partition_id()).orderBy(
        *SNAPSHOT_ORDER, "input"
    )


def _log_statuses(counts: DataFrame) -> None:
    failed_or_empty_count = counts.where("landed = 0 OR failed > 0").count()
    if failed_or_empty_count:
        logger.warning(
            "%d commodities have a failed download or no bars.", failed_or_empty_count
        )
    if logger.isEnabledFor(logging.INFO):
        for row in counts.toLocalIterator():
            logger.info(
                "%s (%s): %d rows; downloads failed %d, empty %d, missing %d", *row
            )
