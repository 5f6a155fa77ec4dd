"""Exact price quantiles per series, interpolated linearly at sorted position (n - 1) * p."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array

from pricelake.functions.numbers import to_cents
from pricelake.operators.ordering import with_running_totals
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint

QUARTILES = {"q1_cents": 0.25, "median_cents": 0.5, "q3_cents": 0.75}

# Distance of the fences below Q1 and above Q3, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def select_non_null_prices(series: Series) -> Series:
    """Select the non-null prices of each series as `cents`."""
    return series.where(col("preco").isNotNull()).select(
        to_cents("preco").alias("cents")
    )


def count_distinct_prices(prices_df: DataFrame, keys: Sequence[str]) -> Series:
    """Count rows per series and `cents` value. Even dense series rarely have many distinct prices."""
    return Series(checkpoint(prices_df.groupBy(*keys, "cents").count()), *keys)


def compute_quantiles(series: Series, probabilities: Mapping[str, float]) -> DataFrame:
    """Return one row per series with prices, and a quantile column in cents per named probability.

    Regular series are sorted within a single task. Dense series are reduced to counts per distinct
    price, which are then accumulated in price order across multiple tasks.
    """
    keys = series.keys
    regular_df, dense_df = select_non_null_prices(series).split()
    arrays_df = regular_df.groupBy(*keys).agg(
        sort_array(collect_list("cents")).alias("sorted")
    )
    result_df = with_sorted_quantiles(arrays_df, probabilities).drop("sorted")
    if dense_df is None:
        return result_df
    return result_df.unionByName(
        compute_quantiles_from_counts(
            count_distinct_prices(dense_df, keys), probabilities
        )
    )


def with_sorted_quantiles(
    arrays_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Add quantile columns computed from `sorted`, a non-empty sorted array of cents per series."""
    return arrays_df.select(
        "*",
        *_build_quantile_columns(probabilities, "size(sorted)", "sorted[{}]".format),
    )


def compute_quantiles_from_counts(
    price_counts: Series, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles per series from a frequency table of distinct `cents` and their `count`."""
    cumulative_counts = price_counts.derive(
        with_running_totals(price_counts, ["cents"], {"reached": col("count")})
    )
    return (
        cumulative_counts.attach(price_counts.summarize(F.sum("count").alias("n")))
        .groupBy(*price_counts.keys, "n")
        .agg(
            *_build_quantile_columns(
                probabilities, "n", "min(if(reached > {}, cents, NULL))".format
            )
        )
        .drop("n")
    )


def compute_quartile_fences(
    series: Series, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the quartiles and IQR fences of each series with prices. See `with_fences`."""
    return with_fences(compute_quantiles(series, QUARTILES), iqr_multiplier)


def with_fences(
    quartiles_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add `low_fence` and `high_fence`. As multiples of 1/8 cent, they are exact as doubles."""
    margin = (col("q3_cents") - col("q1_cents")) * iqr_multiplier
    return quartiles_df.withColumns(
        {"low_fence": col("q1_cents") - margin, "high_fence": col("q3_cents") + margin}
    )


def _build_quantile_columns(
    probabilities: Mapping[str, float], count_sql: str, value_at: Callable[[str], str]
) -> list[Column]:
    """Build quantile columns from SQL for the price count and for the price at a sorted index."""
    columns = []
    for name, probability in probabilities.items():
        position = f"(({count_sql} - 1) * {probability}D)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        columns.append(
            expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)").alias(name)
        )
    return columns
