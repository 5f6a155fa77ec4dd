"""Backtest the per-commodity forecasting models on a holdout period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc, expr, row_number

from pricelake.models import regression
from pricelake.models.arima import arima_forecasts
from pricelake.runtime import checkpoint

MODELS = ("seasonal", "autoregressive", "arima")


def backtest(daily: DataFrame, held_out_days: int = 5) -> DataFrame:
    """Forecast each commodity's last `held_out_days` with every model, trained on the earlier days.

    `naive` repeats the last training price. A model with insufficient history returns null. Each
    `_error` column is the absolute error relative to `actual`, and `covered` indicates whether
    `actual` falls within the ARIMA prediction interval.
    """
    newest_first = Window.partitionBy("id_commodity").orderBy(desc("data_ref"))
    horizon = held_out_days + 1 - row_number().over(newest_first)
    indexed_df = checkpoint(daily.withColumn("horizon", horizon))
    train_df = indexed_df.where("horizon <= 0").drop("horizon")
    join_keys = ["id_commodity", "horizon"]

    naive_df = indexed_df.where("horizon = 0").selectExpr(
        "id_commodity", "price AS naive"
    )
    autoregressive_df = regression.autoregressive_forecasts(
        train_df, held_out_days
    ).selectExpr(*join_keys, "forecast AS autoregressive")
    arima_df = arima_forecasts(train_df, held_out_days).selectExpr(
        *join_keys,
        "forecast AS arima",
        "lower_bound AS arima_low",
        "upper_bound AS arima_high",
    )
    return (
        indexed_df.where("horizon > 0")
        .selectExpr(*join_keys, "data_ref", "price AS actual")
        .join(naive_df, "id_commodity")
        .join(regression.fit_seasonal_models(train_df), "id_commodity", "left")
        .select(
            *join_keys,
            "data_ref",
            "actual",
            "naive",
            regression.seasonal_price().alias("seasonal"),
        )
        .join(autoregressive_df, join_keys, "left")
        .join(arima_df, join_keys)
        .selectExpr(
            "*",
            "actual BETWEEN arima_low AND arima_high AS covered",
            *(
                f"abs({model} / actual - 1) AS {model}_error"
                for model in ("naive", *MODELS)
            ),
        )
    )


def scorecard(backtest_df: DataFrame, key: str) -> DataFrame:
    """Aggregate interval coverage and each model's mean error by `key`, with a null-key total row.

    Each model is paired with the naive baseline's error over the rows that the model predicts.
    """
    error_aggs = (
        expr(sql)
        for model in MODELS
        for sql in (
            f"avg({model}_error) AS {model}_error",
            f"avg(if({model} IS NULL, NULL, naive_error)) AS naive_beside_{model}",
        )
    )
    coverage = avg(col("covered").cast("int")).alias("coverage")
    return backtest_df.rollup(key).agg(count("*").alias("days"), coverage, *error_aggs)
