"""Exploratory analysis of each commodity's full history: distributions, outliers and regimes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from pricelake.jobs import explore
from pricelake.jobs.dashboard import default_period_start
from pricelake.operators.distributions import boxplots, histograms, profile
from pricelake.operators.moments import is_outside_band, compute_sigma_bands
from pricelake.operators.outliers import is_outside_fences
from pricelake.operators.quantiles import compute_quartile_fences
from pricelake.operators.settling import clip_outliers, split_regimes
from pricelake.runtime import checkpoint, new_scratch_path
from pricelake.sources.star import Star, open_star_schema


def eda_report(spark: SparkSession, source: str | Star) -> DataFrame:
    """Run the EDA job in a scratch directory and return descriptive statistics per commodity."""
    return explore.explore(
        open_star_schema(spark, source), new_scratch_path(spark, "exploration")
    )


def boxplot_stats(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return quartiles, whiskers and outlier counts per commodity, and log the outlier total."""
    star = open_star_schema(spark, source)
    stats = checkpoint(
        star.named(boxplots(star.series, compute_quartile_fences(star.series)))
    )
    explore.report_outliers(stats)
    return stats


def histogram_by_commodity(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each commodity's mean price and a 30-bin histogram over its own price range."""
    star = open_star_schema(spark, source)
    return explore.with_chart_titles(
        star.named(histograms(star.series, explore.HISTOGRAM_BINS))
    )


def normalized_prices(spark: SparkSession, source: str | Star) -> DataFrame:
    """Min-max scale each commodity's prices to the range 0 to 100."""
    series = open_star_schema(spark, source).named_series
    return explore.build_rescaled_table(series, profile(series))


def outlier_bounds(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the outlier bounds for each commodity: its three-sigma band and IQR fences."""
    star = open_star_schema(spark, source)
    bounds = compute_sigma_bands(star.series).join(
        compute_quartile_fences(star.series), "id_commodity"
    )
    return star.named(bounds).selectExpr(
        "commodity",
        "n AS n_prices",
        "mean_cents / 100 AS media",
        "sd_cents / 100 AS desvio",
        "low_cents / 100 AS sigma_low",
        "high_cents / 100 AS sigma_high",
        "low_fence / 100 AS fence_low",
        "high_fence / 100 AS fence_high",
    )


def iqr_outliers(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return prices more than 1.5 * IQR below Q1 or above Q3 for their commodity."""
    star = open_star_schema(spark, source)
    return explore.build_outlier_table(
        star.named_series, compute_quartile_fences(star.series)
    )


def iqr_outlier_counts(spark: SparkSession, source: str | Star) -> DataFrame:
    """Count facts and IQR outliers per commodity, and append a grand total row."""
    star = open_star_schema(spark, source)
    counts = star.named(
        star.series.attach(compute_quartile_fences(star.series), "left")
        .groupBy("id_commodity")
        .agg(
            count("*").alias("registros"),
            count_if(is_outside_fences()).alias("outliers"),
        )
    )
    counts = checkpoint(counts)
    return counts.selectExpr(
        "commodity", "false AS is_total", "registros", "outliers"
    ).unionByName(
        counts.selectExpr(
            "string(NULL) AS commodity",
            "true AS is_total",
            "coalesce(sum(registros), 0) AS registros",
            "coalesce(sum(outliers), 0) AS outliers",
        )
    )


def anomaly_rule_comparison(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return prices flagged by any of the four anomaly rules, with one flag column per rule."""
    star = open_star_schema(spark, source)
    series, join_key = star.series, "id_commodity"
    in_period = col("data_ref") >= default_period_start(star)
    period_bands = compute_sigma_bands(series.where(in_period)).selectExpr(
        join_key, "low_cents AS period_low", "high_cents AS period_high"
    )
    bounds = (
        compute_sigma_bands(series)
        .select(join_key, "low_cents", "high_cents")
        .join(
            compute_quartile_fences(series).select(join_key, "low_fence", "high_fence"),
            join_key,
        )
        .join(period_bands, join_key, "left")
    )
    flags = {
        "is_negative": col("preco") < 0,
        "sigma_history": is_outside_band(),
        "sigma_period": in_period & is_outside_band("period_low", "period_high"),
        "outside_iqr": is_outside_fences(),
    }
    flagged = (
        star.named_series.attach(bounds).withColumns(flags).where(" OR ".join(flags))
    )
    return flagged.select("id_preco", "commodity", "data_ref", "preco", *flags)


def sigma_clipping(spark: SparkSession, source: str | Star) -> DataFrame:
    """Summarize each commodity's prices after iterating three-sigma clipping to convergence.

    A large outlier widens the band and masks smaller ones, which only later iterations detect.
    """
    star = open_star_schema(spark, source)
    return star.named(clip_outliers(star.series))


def price_regimes(spark: SparkSession, source: str | Star) -> DataFrame:
    """Split each commodity's positive prices into a low and a high regime."""
    star = open_star_schema(spark, source)
    return star.named(split_regimes(star.series.where(col("preco") > 0))).select(
        "commodity", "threshold", "low_count", "low_mean", "high_count", "high_mean"
    )
