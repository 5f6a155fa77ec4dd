"""Approximate statistics from mergeable sketches, for data too large to sort or count exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from pricelake.operators.monthly import by_month
from pricelake.operators.quantiles import IQR_MULTIPLIER, select_non_null_prices
from pricelake.operators.series import Series
from pricelake.schemas import PRICE_TYPE

# Quartile rank error is at most 0.1% of a series' rows.
QUARTILE_ACCURACY = 1000
# A KLL sketch of this size retains about 2,400 prices and has a rank error of about 0.3%.
KLL_K = 800
# A theta sketch with 2^14 entries is exact up to that cardinality, with about 0.8% error above it.
THETA_LG_NOM_ENTRIES = 14


def approximate_boxplots(series: Series) -> DataFrame:
    """Compute approximate quartiles, the resulting outlier count and exact min/max per series."""
    prices = select_non_null_prices(series)
    quartiles = percentile_approx("cents", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    quartiles_df = prices.summarize(quartiles.alias("q")).selectExpr(
        *series.keys, "q[0] AS q1", "q[1] AS q2", "q[2] AS q3"
    )
    stats_in_cents = {
        "minimo": "min(cents)",
        "q1": "max(q1)",
        "mediana": "max(q2)",
        "q3": "max(q3)",
        "maximo": "max(cents)",
    }
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        prices.attach(quartiles_df)
        .withColumn("outside", expr(f"cents < q1 - {margin} OR cents > q3 + {margin}"))
        .groupBy(*series.keys)
        .agg(
            count("*").alias("n_prices"),
            *(
                expr(f"CAST({sql} * 0.01 AS {PRICE_TYPE}) AS {name}")
                for name, sql in stats_in_cents.items()
            ),
            count_if("outside").alias("outliers"),
        )
    )


def build_monthly_price_sketches(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bounded-size KLL quantile `sketch` of non-null prices per key and month."""
    return by_month(facts.where(isnotnull("preco")), *keys).agg(
        count("*").alias("n_prices"),
        kll_sketch_agg_double(col("preco").cast("double"), KLL_K).alias("sketch"),
    )


def estimate_yearly_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge `build_monthly_price_sketches` output by year and estimate the named quantiles."""
    ranks = lit(list(probabilities.values()))
    return (
        sketches_df.groupBy(*keys, year("mes").alias("ano"))
        .agg(
            F.sum("n_prices").alias("n_prices"),
            count("*").cast("int").alias("n_months"),
            kll_merge_agg_double("sketch", KLL_K).alias("sketch"),
        )
        .withColumn("found", kll_sketch_get_quantile_double("sketch", ranks))
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(probabilities)}
        )
        .drop("sketch", "found")
    )


def estimate_distinct_quote_counts(valid_df: DataFrame) -> DataFrame:
    """Estimate distinct commodities, quotes and cumulative quotes per snapshot of valid quotes.

    A theta sketch retains the lowest hashes, so duplicates and row order don't affect estimates.
    """
    sketches_df = valid_df.groupBy("snapshot_date").agg(
        count("*").alias("rows_valid"),
        theta_sketch_agg(xxhash64("commodity"), THETA_LG_NOM_ENTRIES).alias(
            "commodities"
        ),
        theta_sketch_agg(xxhash64("commodity", "data_ref"), THETA_LG_NOM_ENTRIES).alias(
            "quotes"
        ),
    )
    # The unpartitioned window is safe because there is only one row per snapshot date.
    cumulative_sketch = theta_union_agg("quotes", THETA_LG_NOM_ENTRIES).over(
        Window.orderBy("snapshot_date")
    )
    return sketches_df.withColumn("quotes_so_far", cumulative_sketch).withColumns(
        {
            name: theta_sketch_estimate(name)
            for name in ("commodities", "quotes", "quotes_so_far")
        }
    )
