"""Commodity return correlations and portfolio diversification queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    size,
    when,
)

from pricelake.functions.dates import subtract_years
from pricelake.functions.statistics import pearson
from pricelake.models import baskets
from pricelake.operators.components import with_connected_components
from pricelake.operators.correlation import (
    find_correlated_pairs,
    compute_correlation_matrix,
)
from pricelake.operators.joins import lookup_join
from pricelake.operators.liquidity import most_traded_first
from pricelake.operators.ordering import top_n_per_key
from pricelake.operators.returns import collect_series_arrays, compute_plausible_returns
from pricelake.runtime import checkpoint
from pricelake.settings import DEFAULT_RUN_DATE
from pricelake.sources.feeds import read_feed
from pricelake.sources.star import Star

# Correlations based on fewer overlapping days are too unreliable to report.
MIN_SHARED_DAYS = 30


def correlation_matrix(
    spark: SparkSession, data_dir: str, leaders: int = 50
) -> DataFrame:
    """Return pairwise correlations of daily returns for the most traded commodities."""
    star = Star(spark, data_dir)
    pairs = _compute_top_volume_correlations(
        star, _get_top_by_volume(star, leaders), leaders
    )
    masked_correlation = when(col("n_days") >= MIN_SHARED_DAYS, col("correlation"))
    return pairs.withColumn("correlation", masked_correlation)


def correlation_groups(
    spark: SparkSession,
    data_dir: str,
    leaders: int = 200,
    min_correlation: float = 0.4,
    min_days: int = 100,
) -> DataFrame:
    """Group the most traded commodities into connected components of strongly correlated pairs."""
    star = Star(spark, data_dir)
    top_commodities = _get_top_by_volume(star, leaders)
    edges = checkpoint(
        _compute_top_volume_correlations(star, top_commodities, leaders)
        .where((col("n_days") >= min_days) & (col("correlation") >= min_correlation))
        .select("commodity_a", "commodity_b")
    )
    endpoints = edges.select(explode(array(*edges.columns)).alias("commodity"))
    degrees = (
        endpoints.unionByName(top_commodities.select("commodity"))
        .groupBy("commodity")
        .agg((count("*") - 1).alias("links"))
    )
    return with_connected_components(degrees, "commodity", edges)


def cross_hedge_candidates(
    spark: SparkSession, data_dir: str, leaders: int = 5
) -> DataFrame:
    """Match each commodity to the top-volume commodity with the highest return correlation."""
    star = Star(spark, data_dir)
    top_volume_returns = _compute_top_volume_returns(
        star, _get_top_by_volume(star, leaders), leaders
    ).selectExpr("commodity AS leader", "data_ref", "ret AS leader_ret")
    candidates = (
        compute_plausible_returns(star.facts)
        # One row per top commodity and date, so the date range bounds the broadcast size.
        .join(broadcast(top_volume_returns), "data_ref")
        .groupBy("id_commodity", "leader")
        .agg(
            count("*").alias("n_days"),
            pearson("ret", "leader_ret").alias("correlation"),
        )
        .where((col("n_days") >= MIN_SHARED_DAYS) & isnotnull("correlation"))
    )
    non_self_pairs = star.named(candidates).where(col("commodity") != col("leader"))
    # Round to ignore floating-point noise, then break ties by name.
    order_by = [F.round("correlation", 12).desc(), "leader"]
    return top_n_per_key(non_self_pairs, ["commodity"], order_by, 1).drop("posicao")


def approx_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    min_correlation: float = 0.9,
    min_days: int = 200,
) -> DataFrame:
    """Find highly correlated pairs among all commodities over the trailing year.

    Returned correlations are exact, but about 1% of pairs near the threshold may be missed.
    """
    star = Star(spark, data_dir)
    recent_returns = compute_plausible_returns(star.facts).where(
        col("data_ref") >= subtract_years(run_date, 1)
    )
    return find_correlated_pairs(
        star.named(collect_series_arrays(recent_returns, "ret")),
        min_correlation,
        min_days,
    )


def min_variance_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that minimize daily return variance for each dashboard selection."""
    star = Star(spark, data_dir)
    vectors = collect_series_arrays(compute_plausible_returns(star.facts), "ret")
    vectors = checkpoint(star.named(vectors.where(size("days") >= baskets.MIN_DAYS)))
    constituents = read_feed(spark, data_dir, "selections").select(
        "selection_id", explode(array_distinct("commodities")).alias("commodity")
    )
    # Count each day in a vector as one row when estimating the lookup size.
    return_count = vectors.agg(F.sum(size("days"))).first()[0] or 0
    return baskets.min_variance_weights(
        lookup_join(constituents, vectors, ["commodity"], max_rows=return_count)
    )


def _get_top_by_volume(star: Star, top_n: int) -> DataFrame:
    """Return the IDs and names of the `top_n` commodities by all-time volume."""
    volumes = star.series.summarize(F.sum("volume").alias("volume_total"))
    traded = volumes.where("volume_total IS NOT NULL").join(
        star.names(), "id_commodity"
    )
    return checkpoint(
        traded.orderBy(*most_traded_first()).limit(top_n).drop("volume_total")
    )


def _compute_top_volume_returns(
    star: Star, top_commodities: DataFrame, top_n: int
) -> DataFrame:
    facts = lookup_join(
        star.series.rows, top_commodities, ["id_commodity"], max_rows=top_n
    )
    return compute_plausible_returns(facts, ["commodity"])


def _compute_top_volume_correlations(
    star: Star, top_commodities: DataFrame, top_n: int
) -> DataFrame:
    return compute_correlation_matrix(
        _compute_top_volume_returns(star, top_commodities, top_n), top_commodities
    )
