"""Exploratory analysis of each commodity's price distribution and outliers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from pricelake.operators import distributions
from pricelake.operators.outliers import filter_iqr_outliers
from pricelake.operators.quantiles import compute_quartile_fences
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint, run_concurrently
from pricelake.sources.files import write_csv, write_parquet
from pricelake.sources.star import Star

logger = logging.getLogger(__name__)

HISTOGRAM_BINS = 30


def explore(star: Star, output_dir: str) -> DataFrame:
    """Write descriptive statistics, outliers and the data for three charts; return the statistics.

    The statistics are written as CSV, and the outliers, box plots, histograms and rescaled prices
    as Parquet. The box plots include each commodity's outlier count. The facts are scanned five
    times: for the profile, the quartiles, the price levels shared by the box plots and histograms,
    the outliers and the rescaled prices.
    """
    summary = checkpoint(distributions.profile(star.series))
    series = star.series.measured(summary)
    named_series = star.named_series.measured(summary)
    fences = checkpoint(compute_quartile_fences(series))

    def export(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{output_dir}/{name}.parquet")

    def export_statistics() -> DataFrame:
        stats_df = distributions.describe(summary, fences, series.keys)
        stats_df = checkpoint(star.named(stats_df).orderBy("commodity"))
        write_csv(stats_df.drop("registros"), f"{output_dir}/statistics.csv")
        return stats_df

    def export_charts() -> DataFrame:
        price_levels = distributions.telling_levels(
            series, summary, fences, HISTOGRAM_BINS
        )
        histograms = distributions.level_histograms(
            price_levels, HISTOGRAM_BINS, summary
        )
        return run_concurrently(
            star.spark,
            lambda: export(
                "boxplots",
                star.named(distributions.level_boxplots(price_levels, fences)),
            ),
            lambda: export("histograms", with_chart_titles(star.named(histograms))),
        )[0]

    statistics, boxplots, *_ = run_concurrently(
        star.spark,
        export_statistics,
        export_charts,
        lambda: export("outliers", build_outlier_table(named_series, fences)),
        lambda: export("rescaled_prices", build_rescaled_table(named_series, summary)),
    )
    logger.info("Read %d facts", statistics.agg(F.sum("registros")).first()[0] or 0)
    report_outliers(boxplots)
    return statistics.drop("registros")


def report_outliers(boxplots: DataFrame) -> int:
    """Log and return the total number of outliers across all box plots."""
    total = boxplots.agg(F.sum("outliers")).first()[0] or 0
    logger.info("Found %d prices beyond their commodity's interquartile fences", total)
    return total


def build_outlier_table(named_series: Series, fences: DataFrame) -> DataFrame:
    """Return the facts in `named_series` priced outside their commodity's IQR fences."""
    return filter_iqr_outliers(named_series, fences).select(
        "id_preco",
        "commodity",
        "data_ref",
        "preco",
        "volume",
        "limite_inf",
        "limite_sup",
    )


def with_chart_titles(histograms: DataFrame) -> DataFrame:
    """Add the uppercased commodity name to each histogram as its chart title."""
    return histograms.select(
        "commodity",
        "bin",
        upper("commodity").alias("titulo"),
        "bin_low",
        "bin_high",
        "frequencia",
        "media",
    )


def build_rescaled_table(named_series: Series, summary: DataFrame) -> DataFrame:
    """Rescale the prices in `named_series` to a 0-100 range per commodity."""
    rescaled = distributions.rescaled(named_series, summary)
    return rescaled.select("id_preco", "commodity", "data_ref", "preco_norm")
