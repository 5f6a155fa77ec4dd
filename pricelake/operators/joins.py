"""Skew-resistant joins.

Each join takes an upper bound on the row count of its smaller side. Within the broadcast limit,
that side is broadcast and the large side is not shuffled. Above it, hot keys are salted across as
many tasks as needed, and only their matching rows on the other side are replicated.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_date,
    xxhash64,
)

from pricelake.runtime import checkpoint
from pricelake.settings import (
    get_max_broadcast_rows,
    get_max_group_rows,
    compute_task_count,
    get_rows_per_task,
)

# Salt only the most frequent keys to bound the size of the hot key list. Any other key holds less
# than 1/100,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 100_000

# A many-to-many join multiplies row counts, so right-side salt buckets are smaller by this factor.
FAN_OUT_RATIO = 100

# Number of hash buckets each task counts when detecting hot keys in high-cardinality data.
KEY_BUCKETS = 2**17


def can_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether a DataFrame with at most `max_rows` rows is within the broadcast limit."""
    return max_rows <= get_max_broadcast_rows(df.sparkSession)


def repartition_by_size(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition up to `max_rows` rows by key into bounded partitions, unless they fit in one."""
    spark = df.sparkSession
    return (
        df
        if max_rows <= get_rows_per_task(spark)
        else df.repartition(compute_task_count(spark, max_rows), *keys)
    )


def hash_join(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int,
) -> DataFrame:
    """Hash join `df` to a `build_df` of at most `max_rows` narrow rows, avoiding a sort.

    Each task holds a bounded partition of `build_df`, which must have no hot keys, and streams `df`.
    """
    spark, keys = df.sparkSession, list(keys)
    if can_broadcast(build_df, max_rows):
        return df.join(broadcast(build_df), keys, how)
    if compute_task_count(spark, max_rows) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        df, build_df = (
            repartition_by_size(side, max_rows, *keys) for side in (df, build_df)
        )
    return df.join(build_df.hint("shuffle_hash"), keys, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int,
    sizes: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join `df` to a `lookup_df` with unique keys and at most `max_rows` rows.

    `how` is inner, left, semi or anti. Pass precomputed row counts per key as `sizes`, in a column
    named `count`, to avoid an extra scan of `df`. Set `hashed` to use `hash_join`.
    """
    keys = list(keys)
    if can_broadcast(lookup_df, max_rows):
        return df.join(broadcast(lookup_df), keys, how)
    salt_col = unique_column_name("_salt", df, lookup_df)
    df, lookup_df = _salt(
        df, lookup_df, keys, salt_col, get_max_group_rows(df.sparkSession), sizes
    )
    if hashed:
        return hash_join(df, lookup_df, [*keys, salt_col], how, max_rows=max_rows).drop(
            salt_col
        )
    return df.join(lookup_df, [*keys, salt_col], how).drop(salt_col)


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], *, max_rows: int
) -> DataFrame:
    """Inner join to a `right_df` of at most `max_rows` rows, allowing hot keys on both sides."""
    keys = list(keys)
    if can_broadcast(right_df, max_rows):
        return left_df.join(broadcast(right_df), keys)
    rows_per_salt = get_max_group_rows(left_df.sparkSession)
    right_sizes = right_df.groupBy(*keys).count()
    left_df, right_df = _salt(left_df, right_df, keys, "_salt", rows_per_salt)
    right_df, left_df = _salt(
        right_df,
        left_df,
        keys,
        "_table_salt",
        max(1, rows_per_salt // FAN_OUT_RATIO),
        right_sizes,
    )
    return left_df.join(right_df, [*keys, "_salt", "_table_salt"]).drop(
        "_salt", "_table_salt"
    )


def estimate_hot_key_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `sizes` for `lookup_join` when there are too many distinct keys to count them all.

    Rows are first counted by hash bucket, since only an oversized bucket can contain a hot key.
    """
    bucket_col = unique_column_name("_bucket", df)
    is_hot = col("count") > get_max_group_rows(df.sparkSession)
    bucketed_df = df.select(
        *keys, pmod(xxhash64(*keys), lit(KEY_BUCKETS)).alias(bucket_col)
    )
    hot_buckets_df = (
        bucketed_df.groupBy(bucket_col).count().where(is_hot).select(bucket_col)
    )
    return (
        bucketed_df.join(broadcast(hot_buckets_df), bucket_col, "semi")
        .groupBy(*keys)
        .count()
        .where(is_hot)
    )


def find_existing_keys(
    existing_df: DataFrame, keys_df: DataFrame, *, max_rows: int
) -> DataFrame:
    """Return the distinct keys in `keys_df` (at most `max_rows` rows) that occur in `existing_df`.

    A small batch is broadcast so the large table is filtered during its scan, without a shuffle.
    The last key column must be a date.
    """
    keys = keys_df.columns
    if can_broadcast(keys_df, max_rows):
        return (
            existing_df.select(*keys).join(broadcast(keys_df), keys, "semi").distinct()
        )
    return filter_by_date_bitmap(keys_df.distinct(), existing_df, keys, present=True)


def drop_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], *, max_rows: int
) -> DataFrame:
    """Anti join `df` (at most `max_rows` rows) to `existing_df`. The last key must be a date."""
    if can_broadcast(df, max_rows):
        matched_keys_df = find_existing_keys(
            existing_df, df.select(*keys), max_rows=max_rows
        )
        return df.join(matched_keys_df, list(keys), "anti")
    return filter_by_date_bitmap(df, existing_df, keys, present=False)


def filter_by_date_bitmap(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], *, present: bool
) -> DataFrame:
    """Keep rows whose key is in `existing_df` if `present` is true, otherwise the unmatched rows.

    The last key column must be a date. Existing dates are packed into 64-day bitmaps, so no task
    holds or shuffles individual existing keys, and duplicates are allowed. Keys with a null never match.
    """
    *series_keys, date_col = keys
    bucket_col, bitmap_col = (
        unique_column_name(name, df, existing_df) for name in ("_span", "_days")
    )
    date_bucket = shiftright(unix_date(date_col), 6)
    day_mask = expr(f"shiftleft(1L, unix_date(`{date_col}`) & 63)")
    bitmaps_df = existing_df.groupBy(*series_keys, date_bucket.alias(bucket_col)).agg(
        bit_or(day_mask).alias(bitmap_col)
    )
    key_exists = coalesce(col(bitmap_col).bitwiseAND(day_mask) != 0, lit(False))
    return (
        df.withColumn(bucket_col, date_bucket)
        .join(bitmaps_df.hint("shuffle_hash"), [*series_keys, bucket_col], "left")
        .where(key_exists if present else ~key_exists)
        .select(*df.columns)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: list[str],
    salt_col: str,
    rows_per_salt: int,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed_df` and repeat matching `replicated_df` rows once per salt."""
    sizes = skewed_df.groupBy(*keys).count() if sizes is None else sizes
    key_col, salt_count_col = (
        unique_column_name(name, skewed_df, replicated_df)
        for name in ("_key", "_pieces")
    )
    hot_keys_df = checkpoint(
        sizes.where(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(
            struct(*keys).alias(key_col),
            ceil(col("count") / rows_per_salt).alias(salt_count_col),
        )
    )
    salt_count = coalesce(salt_count_col, lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        # Struct comparison is null-safe, so null keys are salted like any other hot key.
        joined_df = df.withColumn(key_col, struct(*keys)).join(
            broadcast(hot_keys_df), key_col, "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(key_col, salt_count_col)

    # Hash the row's content so the salt is deterministic across task retries. Exclude floating-point
    # columns, since a recomputed sum may differ in its last digit, and maps, which can't be hashed.
    # Rows that match on all remaining columns share a salt; AQE skew join handling splits those.
    hash_cols = [
        f"`{name}`"
        for name, dtype in skewed_df.dtypes
        if not re.search("double|float|map<", dtype)
    ]
    return (
        add_salt(skewed_df, pmod(xxhash64(*hash_cols), salt_count)),
        add_salt(
            replicated_df, explode(sequence(lit(0).cast("bigint"), salt_count - 1))
        ),
    )
