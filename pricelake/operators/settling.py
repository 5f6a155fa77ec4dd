"""Iterative algorithms that update a price interval until the set of prices inside it converges.

Sigma clipping and two-means regime splitting both follow this pattern, and each iteration needs
only the moments of the prices inside the interval. Update rules use whole cents stored as Python
integers, so they are exact at any size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from decimal import Decimal
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pandas_udf,
    struct,
)

from pricelake.operators.moments import SIGMAS, with_sigma_band
from pricelake.operators.quantiles import count_distinct_prices, select_non_null_prices
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint

# Count, sum and sum of squares of prices in cents.
Moments = tuple[int, int, int]
# Inclusive lower and upper price bounds in cents.
Interval = tuple[int, int]
# Maps (current interval, moments inside it, moments of all prices) to the next interval.
IntervalUpdateRule = Callable[[Interval, Moments, Moments], Interval]

UNBOUNDED_INTERVAL = (-(10**18), 10**18)

_MOMENTS_TYPE = "ARRAY<DECIMAL(34,0)>"


def clip_outliers(series: Series) -> DataFrame:
    """Apply three-sigma clipping to each series until no more outliers are removed.

    `rounds` counts iterations that removed prices; `media` and `desvio` describe the remaining ones.
    """
    moments_df = iterate_until_converged(series, _sigma_clip_step).selectExpr(
        *series.keys,
        "steps AS rounds",
        "bigint(whole[0] - inside[0]) AS removed",
        "bigint(inside[0]) AS n",
        "inside[1] * 0.01 AS total",
        "inside[2] * 0.0001 AS squares",
    )
    return with_sigma_band(moments_df).selectExpr(
        *series.keys,
        "rounds",
        "removed",
        "n AS kept",
        "mean_cents / 100 AS media",
        "sd_cents / 100 AS desvio",
    )


def split_regimes(series: Series) -> DataFrame:
    """Cluster each series' prices into low and high regimes by two-means, starting at the mean.

    Series with a constant price cannot be split and are omitted.
    """
    return (
        iterate_until_converged(series, _two_means_step)
        .where("inside[0] < whole[0]")
        .selectExpr(
            *series.keys,
            "bigint(inside[0]) AS low_count",
            "double(inside[1]) / double(100 * inside[0]) AS low_mean",
            "bigint(whole[0] - inside[0]) AS high_count",
            "double(whole[1] - inside[1]) / double(100 * (whole[0] - inside[0])) AS high_mean",
        )
        .withColumn("threshold", (col("low_mean") + col("high_mean")) / 2)
    )


def iterate_until_converged(
    series: Series, update_rule: IntervalUpdateRule
) -> DataFrame:
    """Iterate `update_rule` to convergence for each series with prices, starting from all of them.

    Returns the number of `steps` that changed the result, and the moments `inside` the final
    interval and of the `whole` series. Regular series, and dense series with few distinct prices,
    converge in a single task. The rest need one distributed pass over their distinct prices per step.
    """
    keys = series.keys
    regular_df, dense_df = select_non_null_prices(series).split()
    small_df = regular_df.withColumn("count", lit(1).cast("bigint"))
    large_df = None
    if dense_df is not None:
        low_cardinality_df, large_df = count_distinct_prices(dense_df, keys).split()
        small_df = small_df.unionByName(low_cardinality_df)
    converged_df = _converge_per_group(small_df, keys, update_rule)
    return (
        converged_df
        if large_df is None
        else converged_df.unionByName(
            _converge_distributed(large_df, keys, update_rule)
        )
    )


def _sigma_clip_step(interval: Interval, inside: Moments, whole: Moments) -> Interval:
    n, total, sum_squares = inside
    if n < 2:
        return interval
    # |price - mean| <= SIGMAS * sd, multiplied by n so that both sides are integers.
    half_width = isqrt(SIGMAS**2 * n * (n * sum_squares - total**2) // (n - 1))
    return max(interval[0], -((half_width - total) // n)), min(
        interval[1], (total + half_width) // n
    )


def _two_means_step(interval: Interval, inside: Moments, whole: Moments) -> Interval:
    low_n, low_total = inside[:2]
    high_n = whole[0] - low_n
    high_total = whole[1] - low_total
    if not high_n:
        return interval[0], low_total // low_n
    return interval[0], (low_total * high_n + high_total * low_n) // (
        2 * low_n * high_n
    )


def _converge_per_group(
    counts_df: DataFrame, keys: list[str], update_rule: IntervalUpdateRule
) -> DataFrame:
    def converge_series(
        cents: np.ndarray, counts: np.ndarray
    ) -> tuple[int, list, list]:
        order = np.argsort(cents)
        # Object dtype uses Python integers, which can't overflow.
        cents, counts = cents[order].astype(object), counts[order].astype(object)
        prefix_sums = [[0, *np.cumsum(counts * cents**power)] for power in range(3)]

        def get_moments(interval: Interval) -> Moments:
            start = bisect_left(cents, interval[0])
            end = bisect_right(cents, interval[1])
            return tuple(sums[end] - sums[start] for sums in prefix_sums)

        steps, inside = 0, get_moments(UNBOUNDED_INTERVAL)
        whole = inside
        interval = update_rule(UNBOUNDED_INTERVAL, inside, whole)
        while get_moments(interval) != inside:
            steps, inside = steps + 1, get_moments(interval)
            interval = update_rule(interval, inside, whole)
        return steps, list(map(Decimal, inside)), list(map(Decimal, whole))

    @pandas_udf(f"steps INT, inside {_MOMENTS_TYPE}, whole {_MOMENTS_TYPE}")
    def converge_batch(cents: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(converge_series, cents, counts), columns=["steps", "inside", "whole"]
        )

    return (
        counts_df.groupBy(*keys)
        .agg(collect_list(struct("cents", "count")).alias("levels"))
        .select(*keys, inline(array(converge_batch("levels.cents", "levels.count"))))
    )


def _converge_distributed(
    counts_df: DataFrame, keys: list[str], update_rule: IntervalUpdateRule
) -> DataFrame:
    @pandas_udf("ARRAY<BIGINT>")
    def update_interval(
        interval: pd.Series, inside: pd.Series, whole: pd.Series
    ) -> pd.Series:
        int_args = [
            [tuple(map(int, row)) for row in column]
            for column in (interval, inside, whole)
        ]
        return pd.Series(
            [list(new_interval) for new_interval in map(update_rule, *int_args)]
        )

    state_df = checkpoint(
        counts_df.groupBy(*keys)
        .agg(_weighted_moments().alias("whole"))
        .withColumns(
            {
                "interval": lit(list(UNBOUNDED_INTERVAL)),
                "inside": col("whole"),
                "steps": lit(0),
                "moving": lit(True),
            }
        )
    )
    price_counts = Series(counts_df, *keys, at_most=state_df.count())
    while not state_df.where("moving").isEmpty():
        active_df = state_df.where("moving").withColumn(
            "interval", update_interval("interval", "inside", "whole")
        )
        updated_df = (
            price_counts.attach(active_df.withColumnRenamed("inside", "before"))
            .where("cents BETWEEN `interval`[0] AND `interval`[1]")
            .groupBy(*keys, "whole", "interval", "before", "steps")
            .agg(_weighted_moments().alias("inside"))
            .withColumn("moving", col("inside") != col("before"))
            .withColumn("steps", expr("steps + int(moving)"))
            .drop("before")
        )
        state_df = checkpoint(state_df.where("NOT moving").unionByName(updated_df))
    return state_df.select(*keys, "steps", "inside", "whole")


def _weighted_moments() -> Column:
    weighted_cents = "decimal(cents) * CAST(`count` AS DECIMAL(14,0))"
    moments = f"array(sum(`count`), sum({weighted_cents}), sum(decimal(cents) * {weighted_cents}))"
    return expr(moments).cast(_MOMENTS_TYPE)
