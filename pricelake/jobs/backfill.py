"""Backfill missed runs, oldest snapshot first, recording each one's row counts in a ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from pricelake.jobs.etl import prepare_facts
from pricelake.operators.cleaning import count_quality_issues, deduplicate_quotes
from pricelake.runtime import checkpoint
from pricelake.schemas import FACTS
from pricelake.sources.table import Table
from pricelake.sources.warehouse import Warehouse

LEDGER_SCHEMA = (
    "snapshot_date DATE, rows_read BIGINT, rows_valid BIGINT, winners BIGINT, inserted BIGINT, "
    "facts_after BIGINT"
)

# A snapshot covers two years, so each commit adds a file to about 24 monthly partitions.
# Batching several snapshots per commit produces fewer, larger files.
SNAPSHOTS_PER_COMMIT = 4


def backfill(
    warehouse: Warehouse,
    raw_df: DataFrame,
    snapshots_per_commit: int = SNAPSHOTS_PER_COMMIT,
) -> DataFrame:
    """Load the snapshots in `raw_df` not yet recorded in the ledger, and return the ledger.

    Quotes are deduplicated once across all snapshots, so the result matches a single full load.
    Each snapshot's counts go to a write-ahead log before any fact is written, and are copied to
    the ledger once its facts are committed. A failure between the two leaves the ledger correct.
    """
    ledger = warehouse.side_table("backfill_ledger", LEDGER_SCHEMA)
    wal = warehouse.side_table("backfill_intended", LEDGER_SCHEMA)

    is_pending = ~col("snapshot_date").isin(_collect_snapshot_dates(ledger.read()))
    counts = count_quality_issues(raw_df.where(is_pending), "snapshot_date")
    counts = checkpoint(counts.select("snapshot_date", "rows_read", "rows_valid"))
    pending_dates = _collect_snapshot_dates(counts)
    if not pending_dates:
        return ledger.read()

    deduped = checkpoint(deduplicate_quotes(raw_df).where(is_pending))
    facts = prepare_facts(warehouse, deduped, "snapshot_date").new_facts
    new_facts = warehouse.with_new_ids(FACTS, facts, "snapshot_date").rows
    wal.insert_missing(
        _build_ledger_rows(warehouse.facts, counts, deduped, new_facts),
        ["snapshot_date"],
    )

    for start in range(0, len(pending_dates), snapshots_per_commit):
        in_commit = col("snapshot_date").isin(
            pending_dates[start : start + snapshots_per_commit]
        )
        warehouse.append_facts(new_facts.where(in_commit), arranged=False)
        ledger.append(wal.read().where(in_commit), arranged=True)
    return ledger.read()


def _collect_snapshot_dates(df: DataFrame) -> list:
    return sorted(df.agg(collect_set("snapshot_date")).first()[0])


def _build_ledger_rows(
    fact_table: Table, counts: DataFrame, deduped: DataFrame, new_facts: DataFrame
) -> DataFrame:
    def count_by_snapshot(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("snapshot_date").agg(count("*").alias(name))

    # There is only one row per snapshot date, so this unpartitioned window stays small.
    running_total = F.sum("inserted").over(Window.orderBy("snapshot_date"))
    return (
        counts.join(count_by_snapshot(deduped, "winners"), "snapshot_date", "left")
        .join(count_by_snapshot(new_facts, "inserted"), "snapshot_date", "left")
        .fillna(0)
        .withColumn(
            "facts_after", fact_table.read().agg(count("*")).scalar() + running_total
        )
    )
