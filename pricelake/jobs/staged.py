"""Validate staged fact rows from other feeds and merge them into the warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pricelake.functions.dates import year_month
from pricelake.operators.constraints import (
    first_violated_rule,
    size_rules,
    cast_to_stored_types,
)
from pricelake.operators.joins import (
    estimate_hot_key_sizes,
    lookup_join,
    repartition_by_size,
    drop_existing_keys,
)
from pricelake.operators.ordering import first_per_key
from pricelake.runtime import checkpoint, run_concurrently
from pricelake.schemas import FACTS, FEED_SCHEMAS
from pricelake.sources.table import Table
from pricelake.sources.warehouse import Warehouse

KEY_COLUMNS = list(FACTS.key)
VALUE_COLUMNS = ("preco", "volume", "fonte")


class ValidatedBatch(NamedTuple):
    """Deduplicated staged rows with a rejection `reason`, which is null for valid rows."""

    rows: DataFrame
    size: int
    months: list[int]


def load_staged(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert the valid rows with a new key, and return every staged row with its `outcome`.

    If several rows share a key, the one with the lowest `stage_id` is inserted. Existing facts
    are never updated, so reloading a batch is idempotent.
    """
    outcomes = checkpoint(classify_staged_rows(warehouse, staged))
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rejected(warehouse, outcomes),
        lambda: warehouse.append(
            FACTS, facts_to_insert(outcomes), at_most=outcomes.count()
        ),
    )
    return outcomes


def upsert_staged(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Apply corrections by upserting the latest valid row for each key.

    Only the affected monthly partitions are rewritten, and an interrupted run loses no data.
    Returns the `id_preco` of every changed fact, with an `outcome` of 'updated' or 'inserted'.
    """
    batch = validate_staged(warehouse, staged)
    valid = batch.rows.where("reason IS NULL").withColumns(cast_to_stored_types())
    versions = valid.select(
        *KEY_COLUMNS,
        bitwise_not("stage_id").alias("age"),
        struct(*VALUE_COLUMNS).alias("new"),
    )
    latest = checkpoint(first_per_key(versions, KEY_COLUMNS, ["age"]).drop("age"))

    existing = warehouse.facts.read(batch.months)
    hot_key_sizes = estimate_hot_key_sizes(existing, KEY_COLUMNS)
    to_update = (
        lookup_join(
            existing,
            latest,
            KEY_COLUMNS,
            max_rows=batch.size,
            sizes=hot_key_sizes,
            hashed=True,
        )
        .where(~struct(*VALUE_COLUMNS).eqNullSafe(col("new")))
        .select("id_preco", *KEY_COLUMNS, "new.*")
    )
    to_insert = drop_existing_keys(
        latest, existing, KEY_COLUMNS, max_rows=batch.size
    ).select(*KEY_COLUMNS, "new.*")
    _, updated, inserted = run_concurrently(
        warehouse.spark,
        lambda: quarantine_rejected(warehouse, batch.rows),
        lambda: checkpoint(to_update),
        lambda: warehouse.with_new_ids(FACTS, to_insert, at_most=batch.size),
    )
    changes = updated.withColumn("outcome", lit("updated")).unionByName(
        inserted.rows.withColumn("outcome", lit("inserted"))
    )
    with warehouse.changing(changes):
        warehouse.facts.upsert(changes, ["id_preco"])
    return changes.select("id_preco", "outcome")


def validate_staged(warehouse: Warehouse, staged: DataFrame) -> ValidatedBatch:
    """Drop exact duplicates and validate the rest against the dimensions and fact column types."""
    deduped = repartition_by_size(staged, staged.count(), "stage_id").distinct()
    enriched = warehouse.read().with_both_names(deduped)
    rules = {
        "unknown_commodity": isnull("commodity"),
        "unknown_region": isnull("regiao"),
        "data_ref_null": isnull("data_ref"),
        **size_rules(),
    }
    validated = checkpoint(
        enriched.select(*staged.columns, first_violated_rule(rules).alias("reason"))
    )
    month_if_valid = when(isnull("reason"), year_month("data_ref"))
    return ValidatedBatch(
        validated, *validated.agg(count("*"), collect_set(month_if_valid)).first()
    )


def classify_staged_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return each distinct staged row with the `outcome` a load would give it, without loading it."""
    batch = validate_staged(warehouse, staged)
    valid = repartition_by_size(
        batch.rows.where("reason IS NULL"), batch.size, *KEY_COLUMNS
    )
    first_ids = valid.groupBy(*KEY_COLUMNS).agg(F.min("stage_id").alias("first_id"))
    new_keys = drop_existing_keys(
        first_ids, warehouse.facts.read(batch.months), KEY_COLUMNS, max_rows=batch.size
    )
    outcome = (
        when(isnotnull("reason"), "rejected")
        .when(isnull("first_id"), "already_stored")
        .when(col("stage_id") > col("first_id"), "duplicate")
        .otherwise("inserted")
    )
    hot_key_sizes = estimate_hot_key_sizes(batch.rows, KEY_COLUMNS)
    return lookup_join(
        batch.rows,
        new_keys,
        KEY_COLUMNS,
        "left",
        max_rows=batch.size,
        sizes=hot_key_sizes,
        hashed=True,
    ).select(*batch.rows.columns, outcome.alias("outcome"))


def facts_to_insert(outcomes: DataFrame) -> DataFrame:
    """Return the rows that `classify_staged_rows` marks 'inserted', cast to the fact table's types."""
    inserted = outcomes.where(col("outcome") == "inserted")
    return inserted.select(*KEY_COLUMNS, *VALUE_COLUMNS).withColumns(
        cast_to_stored_types()
    )


def get_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected rows, which holds their staged values and rejection reason."""
    return warehouse.side_table(
        "quarantine_staged", f"{FEED_SCHEMAS['staged_facts']}, reason STRING"
    )


def quarantine_rejected(warehouse: Warehouse, validated: DataFrame) -> None:
    """Write rejected rows to the quarantine table, skipping any `stage_id` already there."""
    get_quarantine_table(warehouse).insert_missing(
        validated.where("reason IS NOT NULL"), ["stage_id"]
    )
