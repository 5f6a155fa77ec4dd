"""Compact the small files that incremental loads leave in the fact table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from pricelake.operators.monthly import by_month
from pricelake.runtime import checkpoint
from pricelake.sources.table import MAX_ROWS_PER_WRITER
from pricelake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def compact_facts(
    warehouse: Warehouse,
    months: list[int] | None = None,
    rows_per_file: int = MAX_ROWS_PER_WRITER,
) -> DataFrame:
    """Rewrite `months` (default: all) as full-size files sorted by commodity, then date descending.

    Files in a partition have non-overlapping key ranges, so a lookup by commodity opens one of
    them. Facts are unchanged, and an interrupted run neither loses nor duplicates any. Returns
    each month's file and row counts before and after compaction.
    """

    def count_files_and_rows(suffix: str) -> DataFrame:
        return checkpoint(
            by_month(warehouse.facts.placed_rows(months)).agg(
                count_if(col("row_no") == 0).alias(f"files_{suffix}"),
                count("*").alias(f"rows_{suffix}"),
            )
        )

    counts_before = count_files_and_rows("before")
    warehouse.facts.compact(rows_per_file, months)
    warehouse.update_catalog()
    report = checkpoint(
        counts_before.join(count_files_and_rows("after"), "mes").orderBy("mes")
    )
    for row in report.collect():
        logger.info("Compacted %s: %d files of %d rows became %d of %d", *row)
    return report
