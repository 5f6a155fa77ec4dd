"""Streaming jobs that load the fact table and aggregate it into the curated layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from pricelake.jobs.curated import CURATED_KEY, CURATED_SCHEMA
from pricelake.jobs.staged import (
    classify_staged_rows,
    facts_to_insert,
    quarantine_rejected,
)
from pricelake.operators.monthly import monthly_summary
from pricelake.runtime import checkpoint, run_concurrently
from pricelake.schemas import FACTS, FEED_SCHEMAS
from pricelake.sources import files
from pricelake.sources.star import Star
from pricelake.sources.table import Table
from pricelake.sources.warehouse import Warehouse
from pricelake.streaming.inbox import Inbox

RECEIPT_SCHEMA = f"{FEED_SCHEMAS['staged_facts']}, reason STRING, outcome STRING"
MONTHLY_SCHEMA = f"{CURATED_SCHEMA}, registros BIGINT"


def receipts_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table where `load_facts` records each staged row's outcome, by batch."""
    return Table(spark, f"{output_dir}/receipts.parquet", RECEIPT_SCHEMA).create()


def monthly_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the monthly aggregate table maintained by `curate_monthly`."""
    return Table(
        spark, f"{output_dir}/live_monthly.parquet", MONTHLY_SCHEMA, "mes"
    ).create()


def load_facts(inbox: Inbox, warehouse: Warehouse, output_dir: str) -> StreamingQuery:
    """Stream staged rows into the fact table (insert-only) and quarantine invalid rows.

    Each batch's outcomes are saved to the receipts table before any facts are written. A retried
    batch reuses the saved outcomes and inserts only the missing facts, so retries are idempotent.
    """
    spark = inbox.spark
    receipts = receipts_table(spark, output_dir)

    def process_batch(staged: DataFrame, batch_id: int) -> None:
        receipt_path = f"{receipts.path}/batch={batch_id}"
        if files.is_complete(spark, receipt_path):
            outcomes = spark.read.schema(RECEIPT_SCHEMA).parquet(receipt_path)
            facts = warehouse.not_stored(FACTS, facts_to_insert(outcomes))
        else:
            outcomes = files.write_parquet(
                classify_staged_rows(warehouse, staged), receipt_path
            )
            facts = facts_to_insert(outcomes)
        run_concurrently(
            spark,
            lambda: quarantine_rejected(warehouse, outcomes),
            lambda: warehouse.append(FACTS, facts),
        )

    return inbox.start(inbox.read(FEED_SCHEMAS["staged_facts"]), process_batch)


def curate_monthly(inbox: Inbox, warehouse_dir: str, output_dir: str) -> StreamingQuery:
    """Maintain monthly aggregates per commodity. Late facts update the month they belong to.

    Running sums are kept in Spark's state store; each batch rewrites only the changed months.
    """
    table = monthly_table(inbox.spark, output_dir)
    facts = inbox.read(FACTS.schema)
    monthly = monthly_summary(facts, ["id_commodity"], count("*").alias("registros"))

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(
            Star(inbox.spark, warehouse_dir).named(checkpoint(updates)), CURATED_KEY
        )

    return inbox.start(monthly, upsert_batch, mode="update")
