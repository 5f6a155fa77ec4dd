"""Single-pass approximate aggregations with known error bounds and fixed memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from pricelake.functions.parsing import normalize_name
from pricelake.operators import sketches
from pricelake.operators.cleaning import get_valid_quotes
from pricelake.operators.monthly import by_month
from pricelake.operators.returns import compute_daily_returns
from pricelake.runtime import new_scratch_path
from pricelake.sources.feeds import read_feed, read_text_feed
from pricelake.sources.files import write_parquet
from pricelake.sources.star import Star

YEARLY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
RETURN_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of the monthly return percentiles is at most 1 / RETURN_ACCURACY.
RETURN_ACCURACY = 5000


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles per commodity and the exact outlier count based on them."""
    star = Star(spark, data_dir)
    return star.named(sketches.approximate_boxplots(star.series))


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price quantiles per commodity using only stored monthly sketches."""
    star = Star(spark, data_dir)
    monthly_sketches = star.named(
        sketches.build_monthly_price_sketches(star.facts, ["id_commodity"])
    )
    stored_sketches = write_parquet(
        monthly_sketches, new_scratch_path(spark, "price-sketches")
    )
    return sketches.estimate_yearly_quantiles(
        stored_sketches, ["commodity"], YEARLY_QUANTILES
    )


def approx_return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return percentiles per month across all commodities, for alert thresholds."""
    star = Star(spark, data_dir)
    percentiles = percentile_approx(
        "ret", list(RETURN_PERCENTILES.values()), RETURN_ACCURACY
    )
    return by_month(star.named(compute_daily_returns(star.facts))).agg(
        count("*").alias("n_returns"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(RETURN_PERCENTILES)
        ),
    )


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commodity and quote counts, per raw snapshot and cumulatively."""
    raw = read_text_feed(spark, data_dir, "raw_quotes")
    return sketches.estimate_distinct_quote_counts(get_valid_quotes(raw))


def approx_frequent_commodities(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters in the raw layer: commodities with at least 1 / `one_in` of the rows.

    No sketch is needed. Raw names are pre-aggregated before the shuffle and normalized afterwards,
    which is just as cheap and gives exact counts.
    """
    quotes = read_feed(spark, data_dir, "raw_quotes").where("commodity IS NOT NULL")
    return (
        quotes.groupBy("commodity")
        .count()
        .groupBy(normalize_name("commodity").alias("commodity"))
        .agg(F.sum("count").alias("rows_estimate"))
        .withColumn("total_rows", quotes.agg(count("*")).scalar())
        .where(col("rows_estimate") * one_in >= col("total_rows"))
    )
