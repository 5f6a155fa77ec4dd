"""Daily prices and log returns per series.

After aggregation each series has at most one row per day, regardless of its fact count, so windows
and per-series models on the result are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    log,
    sort_array,
    struct,
    unix_date,
    when,
)

from pricelake.functions.numbers import to_cents

# An absolute daily log return above this threshold is treated as a data error.
MAX_PLAUSIBLE_RETURN = 0.1

COMMODITY_KEYS = ("id_commodity",)


def daily_window(keys: Sequence[str] = COMMODITY_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("data_ref")


def daily_prices(facts: DataFrame, keys: Sequence[str] = COMMODITY_KEYS) -> DataFrame:
    """Compute the daily mean (`price`), sum (`cents`) and count (`quotes`) of positive prices.

    The mean is a single division of whole numbers, so days with equal means get identical prices.
    """
    return (
        facts.where(col("preco") > 0)
        .groupBy(*keys, "data_ref")
        .agg(
            F.sum(to_cents("preco")).cast("double").alias("cents"),
            count("*").alias("quotes"),
        )
        .withColumn("price", expr("cents / (100 * quotes)"))
    )


def with_returns(
    daily_df: DataFrame, keys: Sequence[str] = COMMODITY_KEYS
) -> DataFrame:
    """Add `ret`, the log return since the previous available day; null on a series' first day."""
    window = daily_window(keys)
    price_ratio = (col("cents") * lag("quotes").over(window)) / (
        lag("cents").over(window) * col("quotes")
    )
    return daily_df.withColumn("ret", log(price_ratio))


def compute_daily_returns(
    facts: DataFrame, keys: Sequence[str] = COMMODITY_KEYS
) -> DataFrame:
    """Compute daily log returns, each dated at the end of its period."""
    returns_df = with_returns(daily_prices(facts, keys), keys)
    return returns_df.where(col("ret").isNotNull()).select(*keys, "data_ref", "ret")


def compute_plausible_returns(
    facts: DataFrame, keys: Sequence[str] = COMMODITY_KEYS
) -> DataFrame:
    """Compute daily log returns, excluding those large enough to indicate a data error."""
    return compute_daily_returns(facts, keys).where(
        F.abs("ret") <= MAX_PLAUSIBLE_RETURN
    )


def collect_series_arrays(
    daily_df: DataFrame, value_col: str, keys: Sequence[str] = COMMODITY_KEYS
) -> DataFrame:
    """Collect each series into date-ordered arrays: epoch `days`, and `value_col` as `values`."""
    point = struct(unix_date("data_ref").alias("day"), col(value_col).alias("value"))
    return (
        daily_df.groupBy(*keys)
        .agg(sort_array(collect_list(point)).alias("points"))
        .selectExpr(*keys, "points.day AS days", "points.value AS values")
    )


def smooth_spikes(
    daily_df: DataFrame, keys: Sequence[str] = COMMODITY_KEYS
) -> DataFrame:
    """Replace `price` with its centred five-day rolling median when implausibly far from it.

    This removes data errors lasting one or two days while preserving level shifts.
    """
    window_prices = sort_array(
        collect_list("price").over(daily_window(keys).rowsBetween(-2, 2))
    )
    # Edge windows may have an even size, where any value between the middle two is a valid median.
    lower = "_around[(size(_around) - 1) DIV 2]"
    upper = "_around[size(_around) DIV 2]"
    median = expr(f"least(greatest(price, {lower}), {upper})")
    is_spike = F.abs(log(col("price") / median)) > MAX_PLAUSIBLE_RETURN
    return daily_df.withColumn("_around", window_prices).select(
        *keys, "data_ref", when(is_spike, median).otherwise(col("price")).alias("price")
    )
