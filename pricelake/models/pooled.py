"""Forecasts from a pooled regression over all commodities, evaluated on a time-based holdout.

Features and targets are log ratios within a commodity, so one model covers all price scales.
Features are computed from strictly earlier rows to avoid look-ahead leakage.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    lag,
    last_day,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    weekday,
)

from pricelake.functions.statistics import median_of
from pricelake.operators.monthly import by_month
from pricelake.operators.returns import MAX_PLAUSIBLE_RETURN, daily_window
from pricelake.runtime import checkpoint

logger = logging.getLogger(__name__)

RIDGE_PENALTY = 1e-4

# Months with a larger absolute log return, mostly data errors, are excluded from training.
MAX_TRAINING_RETURN = 0.2

# Tuesday to Friday as numbered by `weekday`. Monday and weekends are the reference category.
ONE_HOT_WEEKDAYS = (1, 2, 3, 4)


@dataclass(frozen=True)
class HoldoutError:
    """Holdout errors of the model and of a naive forecast that repeats the previous value."""

    rows: int
    model: float | None
    repeat_previous: float | None


def monthly_price_forecasts(
    daily: DataFrame, test_from: date, largest_move: float = MAX_TRAINING_RETURN
) -> DataFrame:
    """Return the `actual`, `previous` and `forecast` mean price per month from `test_from` on.

    The baseline is the previous month's close. The model adds mean reversion towards the average
    log median price of the last 1, 2, 6 and 12 months. Months whose absolute log return exceeds
    `largest_move` are still forecast, but are excluded from training.
    """
    monthly_df = by_month(daily, "id_commodity").agg(
        avg("price").alias("actual"),
        expr(
            "sort_array(collect_list((data_ref, price)), false).price AS newest_first"
        ),
    )
    is_plausible = f"abs(ln(newest_first[0] / last_week)) <= {MAX_PLAUSIBLE_RETURN}"
    monthly_df = (
        monthly_df.selectExpr(
            "*",
            "sort_array(newest_first) AS month",
            "sort_array(slice(newest_first, 1, 5)) AS week",
        )
        .withColumns(
            {"middle": log(median_of("month")), "last_week": median_of("week")}
        )
        .selectExpr("*", f"ln(if({is_plausible}, newest_first[0], last_week)) AS close")
    )
    window = Window.partitionBy("id_commodity").orderBy("mes")
    baseline = lag("close").over(window)
    features = {
        f"level_{lookback}": _clamp(
            avg("middle").over(window.rowsBetween(-lookback, -1)) - baseline,
            largest_move,
        )
        for lookback in (1, 2, 6, 12)
    }
    features_df = checkpoint(
        monthly_df.select(
            "id_commodity",
            "mes",
            "actual",
            lag("actual").over(window).alias("previous"),
            lag("mes").over(window).alias("previous_mes"),
            baseline.alias("baseline"),
            (log("actual") - baseline).alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        ).where(add_months("previous_mes", 1) == col("mes"))
    )
    ends_before_test = last_day("mes") < test_from
    train_df = features_df.where(ends_before_test & (F.abs("label") <= largest_move))
    forecast = exp(col("baseline") + _train(train_df, list(features)))
    return features_df.where(col("mes") >= test_from).select(
        "id_commodity", "mes", "actual", "previous", forecast.alias("forecast")
    )


def daily_volumes(facts: DataFrame) -> DataFrame:
    """Sum non-negative volumes into `actual` per commodity and day, omitting days with none."""
    return (
        facts.where(col("volume") >= 0)
        .groupBy("id_commodity", "data_ref")
        .agg(F.sum("volume").cast("double").alias("actual"))
    )


def volume_forecasts(daily: DataFrame, test_from: date) -> DataFrame:
    """Return the `actual`, `previous` and `forecast` volume per trading day from `test_from` on.

    The baseline is the mean log volume of the last 20 days. The model adjusts it for the deviation
    of recent and long-run volumes from that baseline, and for day-of-week seasonality.
    """
    daily = daily.withColumns(
        {"level": log1p("actual"), "weekday": weekday("data_ref")}
    )
    window = daily_window()

    def trailing_mean(lookback: int) -> Column:
        return avg("level").over(window.rowsBetween(-lookback, -1))

    lagged_df = daily.withColumns(
        {
            "previous": lag("actual").over(window),
            "previous_weekday": lag("weekday").over(window),
            "week_mean": trailing_mean(5),
            "baseline": trailing_mean(20),
            "long_mean": avg("level").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    features = {
        "last_day": "log1p(previous) - baseline",
        "last_week": "week_mean - baseline",
        "long_run": "long_mean - baseline",
        **{
            f"{column}_{day}": f"double({column} = {day})"
            for column in ("weekday", "previous_weekday")
            for day in ONE_HOT_WEEKDAYS
        },
    }
    features_df = checkpoint(lagged_df.where("previous IS NOT NULL")).selectExpr(
        "*",
        "level - baseline AS label",
        *(f"{sql} AS {name}" for name, sql in features.items()),
    )
    adjustment = _train(features_df.where(col("data_ref") < test_from), list(features))
    forecast = greatest(expm1(col("baseline") + adjustment), lit(0.0))
    return features_df.where(col("data_ref") >= test_from).select(
        "id_commodity", "data_ref", "actual", "previous", forecast.alias("forecast")
    )


def price_error(forecasts_df: DataFrame) -> HoldoutError:
    """Compute the median absolute relative error, which is robust to occasional bad prices."""
    errors = [
        percentile_approx(F.abs(col(pred_col) / col("actual") - 1), 0.5)
        for pred_col in ("forecast", "previous")
    ]
    return HoldoutError(*forecasts_df.agg(count("*"), *errors).first())


def volume_error(forecasts_df: DataFrame) -> HoldoutError:
    """Compute the MAE of log(1 + volume), which weights low- and high-volume markets equally."""
    actual = log1p("actual")
    errors = [
        avg(F.abs(log1p(pred_col) - actual)) for pred_col in ("forecast", "previous")
    ]
    return HoldoutError(*forecasts_df.agg(count("*"), *errors).first())


def _train(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a distributed ridge regression on `label` and return the prediction as a column."""
    if train_df.isEmpty():
        logger.warning(
            "There is no row to train on, so the forecasts are the baseline alone."
        )
        return lit(0.0)
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(assembled_df)
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
