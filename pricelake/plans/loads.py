"""Dry runs of the jobs that modify the warehouse.

Each runs on an isolated copy in the shared scratch directory and returns the resulting data.
To run a job in place, call it from `pricelake.jobs` or the command line.
"""

import uuid
from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from pricelake.jobs import etl
from pricelake.jobs.backfill import backfill
from pricelake.jobs.collect import collect
from pricelake.jobs.compact import compact_facts
from pricelake.jobs.curated import CURATED_KEY, CuratedLayer
from pricelake.jobs.staged import load_staged, upsert_staged
from pricelake.jobs.views import AnalysisView
from pricelake.operators.cleaning import get_valid_quotes
from pricelake.operators.constraints import cast_to_stored_types
from pricelake.operators.joins import hash_join
from pricelake.plans.reports import monthly_change
from pricelake.runtime import checkpoint, run_concurrently, new_scratch_path
from pricelake.schemas import COMMODITIES, FACTS, REGIONS, TableSpec
from pricelake.settings import DEFAULT_RUN_DATE, FUTURES_REGION
from pricelake.sources.database import open_database
from pricelake.sources.feeds import read_feed, read_text_feed
from pricelake.sources.raw import RawLayer
from pricelake.sources.star import Star
from pricelake.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return a warehouse at a unique scratch path for a dry run, without creating its tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def etl_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Dry-run the daily ETL on a copy of the warehouse and return all facts, flagging inserts."""
    warehouse = create_scratch_warehouse(spark)
    raw, max_id = run_concurrently(
        spark,
        lambda: _create_raw_layer(spark, data_dir),
        lambda: warehouse.copy_from(data_dir).highest_id(FACTS),
    )
    is_inserted = (col("id_preco") > max_id).alias("inserted")
    return _run_etl_and_read_facts(raw, warehouse, run_date).select(
        "commodity", "regiao", "data_ref", "preco", "volume", "fonte", is_inserted
    )


def etl_first_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Dry-run the daily ETL on a new, empty warehouse and return the facts with their IDs."""
    raw = _create_raw_layer(spark, data_dir)
    database = f"pricelake_trial_{uuid.uuid4().hex}"
    id_columns = ("id_preco", "id_commodity", "id_regiao")
    return _run_etl_and_read_facts(
        raw, create_scratch_warehouse(spark), run_date, database
    ).select("commodity", "data_ref", "regiao", *id_columns, "preco", "volume", "fonte")


def bars_to_monthly_change(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Ingest, clean and load the vendor's bars, then return the monthly change report.

    The raw, processed and warehouse directories are created under `lake_dir`, which defaults to a
    scratch path.
    """
    lake_root = lake_dir or new_scratch_path(spark, "lake")
    raw_dir = f"{lake_root}/raw"
    processed_dir = f"{lake_root}/processed"
    warehouse_dir = f"{lake_root}/warehouse"
    catalog = read_feed(spark, data_dir, "instruments")
    collect(catalog, read_feed(spark, data_dir, "daily_bars"), run_date, raw_dir)
    etl.run_etl(
        spark,
        run_date,
        raw_dir,
        processed_dir,
        warehouse_dir,
        blank_oversized_volume=True,
    )
    return monthly_change(spark, warehouse_dir)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill and return the load statistics for each snapshot."""
    warehouse = create_scratch_warehouse(spark).copy_from(data_dir)
    return backfill(warehouse, read_text_feed(spark, data_dir, "raw_quotes"))


def load_dim_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run loading new commodities from the raw layer and return the updated dimension."""
    return _load_and_read_dimension(spark, data_dir, COMMODITIES, etl.add_commodities)


def load_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run loading new regions from the raw layer and return the updated dimension."""
    return _load_and_read_dimension(spark, data_dir, REGIONS, etl.add_regions)


def load_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the insert-only load and return each staged row's outcome and inserted values."""
    warehouse = create_scratch_warehouse(spark).copy_from(data_dir)
    outcomes = load_staged(warehouse, read_feed(spark, data_dir, "staged_facts"))
    is_inserted = col("outcome") == "inserted"
    inserted_values = [
        when(is_inserted, value).alias(name)
        for name, value in cast_to_stored_types().items()
    ]
    return outcomes.select("stage_id", "outcome", *inserted_values)


def upsert_revised_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert of staged corrections and return all facts with their outcomes."""
    warehouse = create_scratch_warehouse(spark).copy_from(data_dir)
    changes = upsert_staged(warehouse, read_feed(spark, data_dir, "staged_facts"))
    facts = warehouse.facts.read()
    return hash_join(
        facts, changes, ["id_preco"], "left", max_rows=changes.count()
    ).selectExpr(
        "if(outcome = 'inserted', NULL, id_preco) AS stored_id",
        *FACTS.columns[1:],
        "coalesce(outcome, 'unchanged') AS outcome",
    )


def view_refresh_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and analysis view refresh, summarizing each commodity before and after."""
    warehouse = create_scratch_warehouse(spark).copy_from(data_dir)
    view = AnalysisView(warehouse)

    def summarize_view(suffix: str) -> DataFrame:
        return view.rows.groupBy("commodity").agg(
            count("*").alias(f"rows_{suffix}"),
            F.max("data_ref").alias(f"last_{suffix}"),
        )

    before = checkpoint(summarize_view("before"))
    load_staged(warehouse, read_feed(spark, data_dir, "staged_facts"))
    view.refresh()
    return (
        summarize_view("after")
        .join(before, "commodity", "left")
        .fillna(0)
        .select("commodity", "rows_before", "rows_after", "last_before", "last_after")
    )


def curated_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a staged load and incremental refresh, returning the recomputed curated rows."""
    warehouse, curated = _create_published_copy(spark, data_dir)
    load_staged(warehouse, read_feed(spark, data_dir, "staged_facts"))
    return curated.refresh(warehouse)


def curated_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert and refresh, returning the curated rows that were 'added' or 'updated'."""
    warehouse, curated = _create_published_copy(spark, data_dir)
    measures = struct(
        *(name for name in curated.table.columns if name not in CURATED_KEY)
    )
    before, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            curated.table.read().select(*CURATED_KEY, measures.alias("before"))
        ),
        lambda: upsert_staged(warehouse, read_feed(spark, data_dir, "staged_facts")),
    )
    return (
        curated.refresh(warehouse)
        .join(before, list(CURATED_KEY), "left")
        .where(~measures.eqNullSafe(col("before")))
        .selectExpr(
            *curated.table.columns, "if(before IS NULL, 'added', 'updated') AS outcome"
        )
    )


def compact_fact_table(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Dry-run compaction of facts appended in `num_batches` and return each row's location."""
    warehouse = create_scratch_warehouse(spark).create()
    facts = Star(spark, data_dir).facts
    min_id, max_id = facts.agg(F.min("id_preco"), F.max("id_preco")).fillna(0).first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(boundaries):
        warehouse.facts.append(facts.where(col("id_preco").between(start, end - 1)))
    compact_facts(warehouse)
    return warehouse.facts.placed_rows()


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to a database twice, then read back the analysis view."""
    star = Star(spark, data_dir)
    with open_database(spark) as database:
        database.send_star(star)
        database.send_star(star)
        return checkpoint(database.read_view())


def _create_published_copy(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, CuratedLayer]:
    warehouse = create_scratch_warehouse(spark)
    curated = CuratedLayer(spark, new_scratch_path(spark, "curated"))
    run_concurrently(
        spark,
        lambda: warehouse.copy_from(data_dir),
        lambda: curated.publish(Star(spark, data_dir)),
    )
    return warehouse, curated


def _create_raw_layer(spark: SparkSession, data_dir: str) -> RawLayer:
    raw = RawLayer(spark, new_scratch_path(spark, "raw"))
    raw.archive(read_feed(spark, data_dir, "raw_quotes"), compression="snappy")
    return raw


def _run_etl_and_read_facts(
    raw: RawLayer, warehouse: Warehouse, run_date: date, database: str | None = None
) -> DataFrame:
    layer_dirs = (
        raw.location,
        new_scratch_path(raw.spark, "processed"),
        warehouse.location,
    )
    etl.run_etl(raw.spark, run_date, *layer_dirs, database=database)
    star = warehouse.read()
    return star.with_both_names(star.facts)


def _load_and_read_dimension(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    load_fn: Callable[[Warehouse, DataFrame], int],
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark).copy_from(data_dir, [spec])
    is_inserted = col(spec.id_column) > warehouse.highest_id(spec)
    quotes = get_valid_quotes(read_text_feed(spark, data_dir, "raw_quotes"))
    load_fn(warehouse, quotes.withColumn("regiao", lit(FUTURES_REGION)))
    other_columns = [name for name in spec.columns if name != "nome"]
    return (
        warehouse.table(spec)
        .read()
        .select("nome", *other_columns, is_inserted.alias("inserted"))
    )
