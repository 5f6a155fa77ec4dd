"""Per-commodity least-squares models, solved in closed form with built-in Spark aggregates."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    regr_avgy,
    regr_slope,
    sequence,
    unix_date,
    when,
)

from pricelake.functions.statistics import pearson, varies
from pricelake.operators.returns import MAX_PLAUSIBLE_RETURN, with_returns

RADIANS_PER_DAY = 2 * math.pi / 365.25


def fit_trends(daily_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a linear trend of daily price against days since each commodity's first observation."""
    return (
        daily_df.withColumn("t", unix_date("data_ref"))
        .groupBy("id_commodity")
        .agg(
            count("*").alias("n_days"),
            when(varies("price"), avg("price"))
            .otherwise(F.min("price"))
            .alias("level"),
            (avg("t") - F.min("t")).alias("mean_t"),
            when(varies("price"), regr_slope("price", "t"))
            .otherwise(0.0)
            .alias("slope"),
            F.pow(pearson("t", "price"), 2).alias("r2"),
        )
        .where(col("n_days") >= min_days)
        .selectExpr(
            "id_commodity",
            "n_days",
            "level - slope * mean_t AS intercept",
            "slope",
            "r2",
        )
    )


def seasonal_forecasts(
    daily_df: DataFrame, horizon_days: int = 30, min_days: int = 250
) -> DataFrame:
    """Forecast the next `horizon_days` calendar days per commodity using `fit_seasonal_models`."""
    forecast_dates = sequence(
        date_add("last_date", 1), date_add("last_date", horizon_days)
    )
    return (
        fit_seasonal_models(daily_df, min_days)
        .withColumn("data_ref", explode(forecast_dates))
        .select(
            "id_commodity", "data_ref", "n_days", seasonal_price().alias("forecast")
        )
    )


def seasonal_price() -> Column:
    """Predict the price on `data_ref` from the `fit_seasonal_models` columns in the same row."""
    terms = _seasonal_terms("data_ref")
    log_price = " + ".join(
        f"weight_{name} * ({term} - mean_{name})" for name, term in terms.items()
    )
    return expr(f"exp(mean_y + {log_price})")


def fit_seasonal_models(daily_df: DataFrame, min_days: int = 250) -> DataFrame:
    """Fit a trend and an annual harmonic to log prices, per commodity with at least `min_days`.

    Shifting the time origin changes the coefficients but not the fitted curve, so all series use
    the Unix epoch. Using covariances eliminates the intercept and leaves three normal equations,
    which are solved with Cramer's rule.
    """
    terms = _seasonal_terms("data_ref")
    term_names = list(terms)
    covariances = [
        covar_pop(a, b).alias(_covariance_column_name(a, b))
        for a, b in combinations_with_replacement([*term_names, "y"], 2)
        if a != "y"
    ]
    stats_df = (
        daily_df.selectExpr(
            "id_commodity",
            "data_ref",
            "ln(price) AS y",
            *(f"{terms[name]} AS {name}" for name in term_names),
        )
        .groupBy("id_commodity")
        .agg(
            count("*").alias("n_days"),
            F.max("data_ref").alias("last_date"),
            *(avg(name).alias(f"mean_{name}") for name in [*term_names, "y"]),
            *covariances,
        )
        .where(col("n_days") >= min_days)
    )

    def determinant(replaced_term: str | None = None) -> str:
        columns = ["y" if name == replaced_term else name for name in term_names]
        return _determinant_expr(
            [
                [_covariance_column_name(row, column) for column in columns]
                for row in term_names
            ]
        )

    weights = (
        f"try_divide({determinant(name)}, {determinant()}) AS weight_{name}"
        for name in term_names
    )
    return stats_df.selectExpr("*", *weights)


def autoregressive_forecasts(
    daily_df: DataFrame, horizon: int = 5, min_returns: int = 60
) -> DataFrame:
    """Fit an AR(1) model to plausible returns and forecast prices recursively from the latest."""
    plausible_return = when(F.abs("ret") <= MAX_PLAUSIBLE_RETURN, col("ret"))
    lagged_return = expr(
        "lag(ret) IGNORE NULLS OVER (PARTITION BY id_commodity ORDER BY data_ref)"
    )
    returns_df = (
        with_returns(daily_df)
        .withColumn("ret", plausible_return)
        .withColumn("before", when(isnotnull("ret"), lagged_return))
    )
    phi = when(varies("before"), regr_slope("ret", "before")).otherwise(0.0)
    models_df = returns_df.groupBy("id_commodity").agg(
        count("ret").alias("n_returns"),
        phi.alias("phi"),
        (regr_avgy("ret", "before") - phi * avg("before")).alias("drift"),
        expr("max_by(ret, if(ret IS NULL, NULL, data_ref)) AS last_return"),
        expr("max_by(price, data_ref) AS last_price"),
    )
    growth_expr = """
        aggregate(
            sequence(1, horizon),
            named_struct('step', last_return, 'total', 0D),
            (so_far, day) -> named_struct(
                'step', drift + phi * so_far.step,
                'total', so_far.total + drift + phi * so_far.step),
            so_far -> exp(so_far.total))
    """
    return (
        models_df.where(col("n_returns") >= min_returns)
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
        .selectExpr(
            "id_commodity",
            "horizon",
            "drift",
            "phi",
            f"last_price * {growth_expr} AS forecast",
        )
    )


def _seasonal_terms(date_col: str) -> dict[str, str]:
    t = f"unix_date({date_col})"
    angle = f"{t} * {RADIANS_PER_DAY}D"
    return {"t": t, "sine": f"sin({angle})", "cosine": f"cos({angle})"}


def _covariance_column_name(a: str, b: str) -> str:
    return f"cov_{min(a, b)}_{max(a, b)}"


def _determinant_expr(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return (
        f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g})"
        f" + {c} * ({d} * {h} - {e} * {g}))"
    )
