"""Row numbers, running totals and top-N, without sorting a table or hot key in a single task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from pricelake.operators.joins import lookup_join
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores a row's index within its partition in the lowest 33 bits.
INDEX_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """A DataFrame with a position column, and its row count."""

    rows: DataFrame
    size: int


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus any `aggregates` over all rows of that key.

    Partial aggregation deduplicates each key before the shuffle, however many rows it has.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first_row = F.min(struct(*order_by, *value_cols)).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *aggregates)
        .select("*", "_first.*")
        .drop("_first")
    )


def top_n_per_key(
    df: DataFrame,
    keys: SortOrder,
    order_by: SortOrder,
    limit: int,
    position_col: str = "posicao",
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1.

    Spark pushes a `row_number` limit down to each input partition, so a hot key shuffles
    only `limit` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, rank).where(col(position_col) <= limit)


def top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, position_col: str = "posicao"
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. Only these rows go to a single partition."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(position_col, row_number().over(Window.orderBy(*order_by)))


def number_rows(df: DataFrame, position_col: str, start: int = 1) -> NumberedRows:
    """Assign consecutive row numbers in the current order. Sort `df` first to control the order."""
    indexed_df = _with_partition_index(df)
    with_offsets = _with_partition_offsets(indexed_df, indexed_df)
    numbered_df = with_offsets.rows.withColumn(
        position_col, col("_rows_before") + col("_row") + start
    )
    return NumberedRows(
        numbered_df.drop("_block", "_row", "_rows_before"), with_offsets.size
    )


def rank_with_running_total(
    df: DataFrame,
    order_by: SortOrder,
    value_col: str,
    total_col: str,
    position_col: str = "posicao",
) -> DataFrame:
    """Number all rows by `order_by` and add a running total of `value_col`, which must be non-null."""
    indexed_df = _with_partition_index(df.orderBy(*order_by))
    partition_running_total = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy("_row")
    )
    partial_totals_df = indexed_df.withColumn("_within", partition_running_total)
    return _with_partition_offsets(
        partial_totals_df, indexed_df, _before=col(value_col)
    ).rows.select(
        *df.columns,
        (col("_rows_before") + col("_row") + 1).alias(position_col),
        (col("_before") + col("_within")).alias(total_col),
    )


def with_running_totals(
    series: Series, order_by: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total per series for each of `values`, which must be non-null.

    Dense series are range-partitioned. Each partition is summed independently, then offset by the
    total of the preceding partitions.
    """
    keys = series.keys

    def add_window_totals(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )

    regular_df, dense_df = series.split()
    result_df = add_window_totals(regular_df, keys)
    if dense_df is None:
        return result_df

    partition_keys = [*keys, "_block"]
    indexed_df = _with_partition_index(dense_df.orderBy(*keys, *order_by))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        F.sum(F.sum(value)).over(preceding_window).alias(name)
        for name, value in values.items()
    ]
    offsets_df = checkpoint(
        indexed_df.groupBy(*partition_keys).agg(struct(*offset_exprs).alias("_carry"))
    )
    joined_df = lookup_join(
        add_window_totals(indexed_df, partition_keys),
        offsets_df,
        partition_keys,
        max_rows=offsets_df.count(),
    )
    dense_totals_df = joined_df.withColumns(
        {name: col(name) + coalesce(f"_carry.{name}", lit(0)) for name in values}
    )
    cast_exprs = [col(field.name).cast(field.dataType) for field in result_df.schema]
    return result_df.unionByName(dense_totals_df.select(*cast_exprs))


def _with_partition_index(df: DataFrame) -> DataFrame:
    """Materialize each row's partition ID (`_block`) and index within that partition (`_row`).

    The checkpoint is required because a sort resamples its partition bounds on every evaluation.
    """
    index = monotonically_increasing_id().bitwiseAND(INDEX_MASK)
    return checkpoint(df.withColumns({"_block": spark_partition_id(), "_row": index}))


def _with_partition_offsets(
    df: DataFrame, indexed_df: DataFrame, **values: Column
) -> NumberedRows:
    """Add `_rows_before` and the sums of `values` over the preceding partitions of `indexed_df`.

    The unpartitioned window processes only one row per input partition.
    """
    preceding_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = (
        coalesce(F.sum(F.sum(value)).over(preceding_window), lit(0)).alias(name)
        for name, value in {"_rows_before": lit(1), **values}.items()
    )
    offsets_df = checkpoint(
        indexed_df.groupBy("_block").agg(count("*").alias("count"), *offset_exprs)
    )
    partition_count, row_count = offsets_df.agg(count("*"), F.sum("count")).first()
    joined_df = lookup_join(
        df,
        offsets_df.drop("count"),
        ["_block"],
        max_rows=partition_count,
        sizes=offsets_df,
    )
    return NumberedRows(joined_df, row_count or 0)
