"""Database-style constraint checks, since Parquet does not enforce constraints itself."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    length,
    lit,
    raise_error,
    row_number,
    when,
)

from pricelake.functions.numbers import to_decimal, overflows_decimal
from pricelake.schemas import FACTS, PRICE_TYPE, VOLUME_TYPE, TableSpec


def exceeds_max_length(
    spec: TableSpec, field: str, column: str | None = None
) -> Column:
    """Check whether `column`, which defaults to `field`, exceeds the field's maximum length."""
    return length(column or field) > spec.field(field).max_length


def size_rules() -> dict[str, Column]:
    """Return the fact table's length and overflow checks for incoming source, price and volume."""
    return {
        "fonte_too_long": exceeds_max_length(FACTS, "fonte"),
        "preco_overflow": overflows_decimal("preco", PRICE_TYPE),
        "volume_overflow": overflows_decimal("volume", VOLUME_TYPE),
    }


def cast_to_stored_types() -> dict[str, Column]:
    """Return expressions that cast price and volume to the fact table's decimal types."""
    return {
        "preco": to_decimal("preco", PRICE_TYPE),
        "volume": to_decimal("volume", VOLUME_TYPE),
    }


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all of them."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add missing optional columns with their default values. Existing nulls are preserved."""
    return df.withColumns(
        {
            field.name: lit(field.default).cast(field.storage_type)
            for field in spec.fields
            if not field.required and field.name not in df.columns
        }
    )


def enforce_constraints(
    df: DataFrame, spec: TableSpec, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the same rows with a lazy check that raises on any table constraint violation.

    Keys must be non-null and unique, and strings must not exceed their maximum length. A failed
    dimension lookup yields a null id, so this also covers foreign keys. `partition_cols` holds the
    key and any columns functionally dependent on it. Input that is already partitioned by these
    columns is not shuffled again.
    """
    rules = {f"{name} is missing": isnull(name) for name in spec.key}
    rules["a key is repeated"] = col("_copies") > 1
    for field in spec.fields:
        if field.max_length:
            rules[f"{field.name} is too long"] = exceeds_max_length(spec, field.name)
    violation = first_violated_rule(rules)
    error = raise_error(concat(lit(f"Cannot add rows to {spec.name}: "), violation))
    key_window = Window.partitionBy(*partition_cols).orderBy(partition_cols[-1])
    return (
        df.withColumn("_copies", row_number().over(key_window))
        .where(when(violation.isNull(), True).otherwise(error))
        .drop("_copies")
    )


def count_length_violations(df: DataFrame, spec: TableSpec, *fields: str) -> DataFrame:
    """Count the rows that exceed the maximum length, for each of the string `fields`."""
    counts = [
        count_if(exceeds_max_length(spec, name)).alias(f"{name}_too_long")
        for name in fields
    ]
    return unpivot_violations(df.agg(*counts), spec.name)


def unpivot_violations(counts_df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot a single row of violation counts into one row per rule."""
    return counts_df.unpivot([], counts_df.columns, "rule", "violations").select(
        lit(table_name).alias("table_name"),
        "rule",
        coalesce("violations", lit(0)).alias("violations"),
    )
