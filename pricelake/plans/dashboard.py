"""Queries for the dashboard's default view, filter options and metrics across all commodities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, date_sub

from pricelake.functions.numbers import exact_mean
from pricelake.jobs.dashboard import (
    DEFAULT_PERIOD_DAYS,
    PRESELECTED_COMMODITIES,
    Dashboard,
    default_period_start,
)
from pricelake.operators.ordering import number_rows
from pricelake.operators.rolling import latest_prices, with_moving_average
from pricelake.runtime import new_scratch_path
from pricelake.settings import DEFAULT_RUN_DATE
from pricelake.sources.star import Star, open_star_schema


def dashboard_default_view(
    spark: SparkSession, source: str | Star, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Dry run: compute every panel of the default view and return its summary metrics."""
    return Dashboard(open_star_schema(spark, source)).write(
        new_scratch_path(spark, "dashboard"), run_date
    )


def default_slice(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the default view's chart data: prices by date with their 30-row moving average."""
    return Dashboard(open_star_schema(spark, source)).timeline()


def filter_options(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the filter options: sorted commodities, date bounds and default selections."""
    date_ranges_df = open_star_schema(spark, source).spans("ticker")
    options_df = number_rows(date_ranges_df.orderBy("commodity"), "posicao").rows
    bounds_df = options_df.selectExpr(
        "struct(min(first_date) AS data_min, max(last_date) AS data_max)"
    )
    return options_df.withColumn("bounds", bounds_df.scalar()).select(
        "commodity",
        "ticker",
        "posicao",
        (col("posicao") <= PRESELECTED_COMMODITIES).alias("preselected"),
        "bounds.*",
        date_sub("bounds.data_max", DEFAULT_PERIOD_DAYS).alias("default_from"),
    )


def price_timeline(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return every fact with its commodity and ticker, numbered in chart order."""
    view_df = open_star_schema(spark, source).view()
    numbered = number_rows(
        view_df.orderBy("data_ref", "commodity", "id_preco"), "posicao"
    )
    return numbered.rows.select("posicao", *view_df.columns)


def moving_average(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return every fact with its commodity's 30-row moving average price."""
    star = open_star_schema(spark, source)
    named_series = star.series.derive(
        star.with_commodity(star.series.rows.drop("volume"))
    )
    return with_moving_average(named_series).select(
        "id_preco", "commodity", "data_ref", "preco", "mm30"
    )


def rank_mean_price(spark: SparkSession, source: str | Star) -> DataFrame:
    """Rank all commodities by ascending mean price over the default period."""
    star = open_star_schema(spark, source)
    period_series = star.series.where(col("data_ref") >= default_period_start(star))
    means_df = star.named(period_series.summarize(exact_mean("preco").alias("mean")))
    ranked = number_rows(
        means_df.orderBy(asc_nulls_last("mean"), "commodity"), "posicao"
    )
    return ranked.rows.selectExpr("commodity", "posicao", "double(mean) AS preco_medio")


def latest_price_change(spark: SparkSession, source: str | Star) -> DataFrame:
    """Compare each commodity's latest price with the price 30 rows from the end of its series."""
    star = open_star_schema(spark, source)
    return star.named(latest_prices(star.series.rows, star.series.keys)).select(
        "commodity", "data_atual", "preco_atual", "preco_ant", "delta_pct"
    )
