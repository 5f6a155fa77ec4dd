"""Means, standard deviations and sigma bands computed from exact, mergeable sums.

A price must be strictly outside its band to count as an anomaly, and bounds are rounded to the
cent, so exact ties must be preserved. Moments are therefore stored as decimals and converted to
floating point only after the large terms have cancelled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from pricelake.functions.evaluation import pushdown_barrier
from pricelake.functions.numbers import to_cents
from pricelake.operators.series import Series

MOMENT_COLUMNS = ("n", "total", "squares")
SIGMAS = 3

# Maximum relative error from the floating-point operations used to compute a bound.
_ROUNDING_TOLERANCE = 2e-15


def moment_terms() -> dict[str, Column]:
    """Return the contribution of a row with a non-null price to each moment."""
    price = col("preco")
    return {"n": lit(1).cast("bigint"), "total": price, "squares": price * price}


def price_moments() -> list[Column]:
    """Return aggregates for the count, sum and sum of squares of non-null prices."""
    return [
        expr("count(preco) AS n"),
        expr("sum(preco) AS total"),
        expr("sum(preco * preco) AS squares"),
    ]


def merged_moments() -> list[Column]:
    """Return aggregates that merge partial moments."""
    return [F.sum(name).alias(name) for name in MOMENT_COLUMNS]


def with_sigma_band(moments_df: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Add `mean_cents`, `sd_cents` and the band bounds `low_cents` and `high_cents`.

    `sd_cents` is the sample standard deviation, so it and the bounds are null for a single price.
    """
    # Centre the sums on the whole cent nearest the mean to avoid catastrophic cancellation.
    centred_df = (
        moments_df.selectExpr(
            "*",
            "CAST(total * 100 AS DECIMAL(22,0)) AS _total",
            "CAST(CAST(squares AS DECIMAL(31,4)) * 10000 AS DECIMAL(32,0)) AS _squares",
        )
        .selectExpr("*", "try_divide(double(_total), n) AS _mean")
        .selectExpr("*", "CAST(bigint(rint(_mean)) AS DECIMAL(11,0)) AS _pivot")
        .selectExpr("*", "CAST(_total - n * _pivot AS DECIMAL(22,0)) AS _rest")
    )
    sum_sq_deviations = (
        "double(_squares - _pivot * (_total + _rest)) - try_divide(pow(_rest, 2), n)"
    )
    estimates = {
        "mean_cents": col("_mean"),
        "_sd": expr(f"sqrt(try_divide({sum_sq_deviations}, n - 1))"),
    }
    half_width = f"{sigmas} * _sd"
    scale = f"(abs(mean_cents) + {half_width})"
    band = {
        "sd_cents": _snap_to_half_cent("_sd", "_sd"),
        "low_cents": _snap_to_half_cent(f"(mean_cents - {half_width})", scale),
        "high_cents": _snap_to_half_cent(f"(mean_cents + {half_width})", scale),
    }
    return (
        centred_df.select(*moments_df.columns, pushdown_barrier(estimates))
        .withColumns(band)
        .drop("_sd")
    )


def compute_sigma_bands(series: Series, sigmas: float = SIGMAS) -> DataFrame:
    """Compute the sigma band of each series. See `with_sigma_band` for the output columns."""
    return with_sigma_band(series.summarize(*price_moments()), sigmas).drop(
        "total", "squares"
    )


def is_outside_band(
    lower_col: str = "low_cents", upper_col: str = "high_cents"
) -> Column:
    """Return whether the price is strictly outside the bounds, given in cents. Never null."""
    return coalesce(
        ~to_cents("preco").between(col(lower_col), col(upper_col)), lit(False)
    )


def _snap_to_half_cent(cents: str, scale: str) -> Column:
    """Round `cents` to the nearest half cent if it is within floating-point tolerance of it."""
    nearest = f"rint({cents} * 2) / 2"
    return expr(
        f"if(abs({cents} - {nearest}) <= {scale} * {_ROUNDING_TOLERANCE}, {nearest}, {cents})"
    )
