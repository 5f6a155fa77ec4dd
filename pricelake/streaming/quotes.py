"""Streaming jobs that ingest the vendor's bars and raw quotes into the data lake."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.cleaning import (
    ARRIVAL_ORDER,
    QUOTE_KEY,
    count_quality_issues,
    deduplicate_quotes,
)
from pricelake.operators.collection import to_raw_quotes, filter_recent_bars
from pricelake.runtime import checkpoint, run_concurrently
from pricelake.schemas import FEED_SCHEMAS
from pricelake.sources import files
from pricelake.sources.processed import QUOTE_SCHEMA
from pricelake.sources.raw import RawLayer
from pricelake.sources.table import Table
from pricelake.streaming.inbox import Inbox

LANDED_SCHEMA = (
    "ticker STRING, data_ref DATE, preco_raw DOUBLE, volume BIGINT, batch BIGINT"
)
EARLY_BARS_STATE_NAME = "early-bars"

QUALITY_KEY = ("snapshot_date", "fonte")
QUALITY_SCHEMA = (
    "snapshot_date DATE, fonte STRING, rows_read BIGINT, no_commodity BIGINT, bad_date BIGINT, "
    "bad_price BIGINT, bad_volume BIGINT, rows_valid BIGINT, latest_date DATE"
)


def processed_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the processed quotes table maintained by `clean_quotes`."""
    return Table(
        spark, f"{output_dir}/precos.parquet", QUOTE_SCHEMA, "data_ref"
    ).create()


def quality_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the data quality metrics table maintained by `monitor_quality`."""
    return Table(
        spark, f"{output_dir}/quality.parquet", QUALITY_SCHEMA, "snapshot_date"
    ).create()


def collect_bars(
    inbox: Inbox, catalog: DataFrame, today: Callable[[], date], raw_dir: str
) -> StreamingQuery:
    """Deduplicate incoming bars across batches and land them in the run date's raw snapshot.

    Each batch calls `today` for its run date and reuses that date on retry. Future-dated bars are
    deferred to the first batch whose run date reaches them. Deduplication state is partitioned by
    month and a batch reads only its own months, so state over two years old is never read again.
    """
    spark = inbox.spark
    raw = RawLayer(inbox.spark, raw_dir)
    landed = Table(
        spark, f"{inbox.checkpoint_dir}/landed", LANDED_SCHEMA, "data_ref"
    ).create()

    def process_batch(bars: DataFrame, batch_id: int) -> None:
        run_date = _get_or_record_run_date(inbox, batch_id, today)
        if batch_id:
            bars = bars.union(
                spark.read.parquet(
                    inbox.state_path(EARLY_BARS_STATE_NAME, batch_id - 1)
                )
            )
        future_bars = bars.where(col("bar_date") > run_date)
        recent_bars = filter_recent_bars(bars, run_date)
        existing = landed.read(landed.folders_of(recent_bars)).where(
            col("batch") < batch_id
        )
        new_bars = checkpoint(recent_bars.distinct().subtract(existing.drop("batch")))
        quotes = to_raw_quotes(new_bars, catalog, run_date)
        run_concurrently(
            spark,
            lambda: files.write_parquet(
                future_bars, inbox.state_path(EARLY_BARS_STATE_NAME, batch_id)
            ),
            lambda: raw.write_snapshot(quotes, run_date, part=f"batch-{batch_id}"),
            lambda: landed.insert_missing(
                new_bars.withColumn("batch", lit(batch_id).cast("bigint")),
                new_bars.columns,
            ),
        )

    return inbox.start(inbox.read(FEED_SCHEMAS["daily_bars"]), process_batch)


def clean_quotes(inbox: Inbox, output_dir: str) -> StreamingQuery:
    """Maintain one processed quote per commodity and date as raw rows arrive in Parquet files."""
    table = processed_table(inbox.spark, output_dir)
    return inbox.start(
        inbox.read(FEED_SCHEMAS["raw_quotes"]), lambda raw, _: upsert_quotes(table, raw)
    )


def upsert_quotes(
    table: Table, raw: DataFrame, order_by: tuple[str, ...] = ARRIVAL_ORDER
) -> None:
    """Deduplicate and upsert quotes, replacing a stored quote only with one earlier by `order_by`.

    The target table serves as the deduplication state. Only month partitions with an updated quote
    are rewritten, so redelivered rows cause no writes.
    """
    incoming = checkpoint(deduplicate_quotes(raw))
    existing = table.read(table.folders_of(incoming)).select(
        *QUOTE_KEY, struct(*order_by).alias("held")
    )
    joined = incoming.join(existing, list(QUOTE_KEY), "left")
    changes = checkpoint(
        joined.where(isnull("held") | (struct(*order_by) < col("held")))
    )
    num_updates, num_inserts = changes.agg(
        count("held"), count_if(isnull("held"))
    ).first()
    if num_updates:
        table.upsert(changes.where("held IS NOT NULL"), QUOTE_KEY)
    if num_inserts:
        table.append(changes.where("held IS NULL"))


def monitor_quality(inbox: Inbox, output_dir: str) -> StreamingQuery:
    """Maintain running counts of rows and data quality issues per snapshot and source."""
    table = quality_table(inbox.spark, output_dir)
    counters = count_quality_issues(
        inbox.read(FEED_SCHEMAS["raw_quotes"]), *QUALITY_KEY
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(checkpoint(updates), QUALITY_KEY)

    return inbox.start(counters, upsert_batch, mode="update")


def _get_or_record_run_date(
    inbox: Inbox, batch_id: int, today: Callable[[], date]
) -> date:
    """Return the date a batch was first processed, stored as the name of an empty marker file."""
    marker_dir = f"{inbox.checkpoint_dir}/run-dates/{batch_id}"
    if not files.list_dir(inbox.spark, marker_dir):
        files.touch(inbox.spark, f"{marker_dir}/{today().isoformat()}")
    return date.fromisoformat(files.list_dir(inbox.spark, marker_dir)[0])
