"""Recovery drill: simulate two load failures and show that a rerun recovers from them."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pricelake.jobs.etl import load_quotes, prepare_facts, process_quotes
from pricelake.plans.loads import create_scratch_warehouse
from pricelake.runtime import run_concurrently, new_scratch_path
from pricelake.schemas import FACTS
from pricelake.settings import DEFAULT_RUN_DATE
from pricelake.sources.feeds import read_text_feed

logger = logging.getLogger(__name__)


def etl_restart(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the drill on a scratch copy and return fact counts per commodity before and after.

    The three attempts share no state except the persisted processed snapshot and warehouse.
    """
    warehouse = create_scratch_warehouse(spark)
    raw = read_text_feed(spark, data_dir, "raw_quotes")
    (quotes, _), initial_max_id = run_concurrently(
        spark,
        lambda: process_quotes(raw, new_scratch_path(spark, "processed"), run_date),
        lambda: warehouse.copy_from(data_dir).highest_id(FACTS),
    )
    prepare_facts(warehouse, quotes)
    logger.warning("The load failed after the dimensions, and will be run again.")

    new_facts = warehouse.with_new_ids(
        FACTS, prepare_facts(warehouse, quotes).new_facts
    )
    warehouse.changes.announce(new_facts.rows)
    partial_batch = new_facts.rows.where(
        col("id_preco") <= initial_max_id + new_facts.size // 2
    )
    warehouse.facts.append(partial_batch, arranged=True)
    logger.warning(
        "The load failed amid its %d facts, and will be run again.", new_facts.size
    )

    load_quotes(warehouse, quotes)

    star = warehouse.read()
    return star.named(
        star.series.summarize(
            count_if(col("id_preco") <= initial_max_id).alias("facts_before"),
            count("*").alias("facts_after"),
            F.max("data_ref").alias("last_date"),
        )
    )
