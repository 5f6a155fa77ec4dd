"""Trends, forecasts and other models fitted to the stored prices."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelake.models import pooled, regression
from pricelake.models.anomaly_scores import score_facts
from pricelake.models.arima import arima_forecasts
from pricelake.models.backtest import backtest, scorecard
from pricelake.models.change_points import detect_change_points
from pricelake.models.clusters import cluster_shapes, compute_price_shapes
from pricelake.operators.returns import daily_prices
from pricelake.runtime import checkpoint, new_scratch_path
from pricelake.sources.files import write_parquet
from pricelake.sources.star import Star, open_star_schema

logger = logging.getLogger(__name__)


def price_trend_fit(spark: SparkSession, source: str | Star) -> DataFrame:
    """Fit a linear trend to each commodity's daily prices to identify steady rises and declines."""
    star = open_star_schema(spark, source)
    return star.named(regression.fit_trends(daily_prices(star.facts)))


def seasonal_price_forecast(spark: SparkSession, source: str | Star) -> DataFrame:
    """Forecast each commodity's next 30 calendar days from its trend and yearly seasonality."""
    star = open_star_schema(spark, source)
    return star.named(regression.seasonal_forecasts(daily_prices(star.facts)))


def autoregressive_price_forecast(spark: SparkSession, source: str | Star) -> DataFrame:
    """Forecast each commodity's next five prices with an AR(1) model of daily returns."""
    star = open_star_schema(spark, source)
    return star.named(regression.autoregressive_forecasts(daily_prices(star.facts)))


def auto_arima_forecast(spark: SparkSession, source: str | Star) -> DataFrame:
    """Forecast the next ten weekdays with 95% intervals using each commodity's best ARIMA model."""
    star = open_star_schema(spark, source)
    return star.named(arima_forecasts(daily_prices(star.series.rows)))


def forecast_backtest(
    spark: SparkSession, source: str | Star, report_dir: str | None = None
) -> DataFrame:
    """Backtest the three models against each commodity's last five days of actual prices.

    Mean errors and interval coverage, per commodity and overall, are written to `report_dir`, which
    defaults to a scratch directory. The overall metrics are also logged.
    """
    star = open_star_schema(spark, source)
    results = checkpoint(star.named(backtest(daily_prices(star.series.rows))))
    output_dir = report_dir or new_scratch_path(spark, "backtest")
    report = write_parquet(
        scorecard(results, "commodity"), f"{output_dir}/scorecard.parquet"
    )
    logger.info(
        "Backtest of all commodities: %s", report.where("commodity IS NULL").first()
    )
    return results


def monthly_price_forecast(
    spark: SparkSession, source: str | Star, test_from: date = date(2024, 6, 1)
) -> DataFrame:
    """Forecast next month's mean price on holdout months with a model pooled across commodities."""
    star = open_star_schema(spark, source)
    prices = daily_prices(star.facts).join(star.commodities, "id_commodity", "semi")
    forecasts = pooled.monthly_price_forecasts(prices, test_from)
    logger.info(
        "Median relative error of the price forecast: %s", pooled.price_error(forecasts)
    )
    return star.named(forecasts)


def volume_forecast(
    spark: SparkSession, source: str | Star, test_from: date = date(2024, 9, 1)
) -> DataFrame:
    """Forecast next-day volume on holdout days with a model pooled across commodities."""
    star = open_star_schema(spark, source)
    volumes = pooled.daily_volumes(star.facts).join(
        star.commodities, "id_commodity", "semi"
    )
    forecasts = pooled.volume_forecasts(volumes, test_from)
    logger.info(
        "Mean log error of the volume forecast: %s", pooled.volume_error(forecasts)
    )
    return star.named(forecasts)


def price_shape_clusters(
    spark: SparkSession, source: str | Star, first_month: date = date(2023, 11, 1)
) -> DataFrame:
    """Group commodities into eight clusters by the shape of their 12-month price series."""
    star = open_star_schema(spark, source)
    return cluster_shapes(star.named(compute_price_shapes(star.facts, first_month)))


def regime_change_points(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each commodity's change point dates with the price levels before and after."""
    star = open_star_schema(spark, source)
    return star.named(detect_change_points(daily_prices(star.facts)))


def learned_anomaly_scores(spark: SparkSession, source: str | Star) -> DataFrame:
    """Score each fact by how far its price and volume deviate from the surrounding days."""
    star = open_star_schema(spark, source)
    facts = star.with_commodity(star.facts.drop("fonte"))
    return score_facts(facts).select(
        "id_preco",
        "commodity",
        "data_ref",
        "preco",
        "volume",
        "expected_price",
        "price_z",
        "volume_z",
        "score",
        "is_anomaly",
    )
