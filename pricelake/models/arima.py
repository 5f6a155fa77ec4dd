"""ARIMA forecasts of log prices, with automatic order selection per commodity.

Each low-order model that a series has enough data for is fitted by the two-stage regression of
Hannan and Rissanen (1982). Models are fitted to the first differences, and also to the levels
unless the KPSS test rejects stationarity. The stable model with the lowest BIC is selected. The
shortest series fall back to a random walk.
"""

from collections.abc import Iterator
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from pricelake.operators.returns import (
    MAX_PLAUSIBLE_RETURN,
    collect_series_arrays,
    smooth_spikes,
)
from pricelake.runtime import checkpoint

MAX_ORDER = 2
# Maximum order of the long autoregression whose residuals estimate the unobserved shocks.
LONG_AR_ORDER = 8
# KPSS critical value above which level stationarity is rejected, at 5% significance.
KPSS_CRITICAL = 0.463

# Minimum number of observations per parameter for an order to be considered.
DAYS_PER_PARAMETER = 10

# Minimum half-width in log space, so rounding can't put a constant price outside its interval.
MIN_INTERVAL_HALF_WIDTH = 1e-12

FORECAST_SCHEMA = (
    "id_commodity BIGINT, horizon INT, data_ref DATE, p INT, d INT, q INT, n_days BIGINT, "
    "forecast DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE"
)


class _ArmaModel(NamedTuple):
    bic: float
    spare_days: int
    constant: float
    ar: np.ndarray
    ma: np.ndarray
    shocks: np.ndarray
    variance: float


def arima_forecasts(
    daily: DataFrame, horizon: int = 10, coverage: float = 0.95
) -> DataFrame:
    """Forecast the next `horizon` weekdays per commodity, with prediction intervals at `coverage`.

    Price spikes are smoothed first, since one bad value would widen every interval. A commodity
    with a single price falls back to the pooled variance of all plausible returns.
    """
    series_df = checkpoint(collect_series_arrays(smooth_spikes(daily), "price"))
    pooled_variance = _pooled_variance(series_df)

    def forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = np.arange(1, horizon + 1)
        for batch in batches:
            rows = []
            for commodity_id, days, prices in batch.itertuples(index=False):
                order, log_forecast, half_width = _forecast(
                    np.log(prices), horizon, coverage, pooled_variance
                )
                dates = np.busday_offset(
                    np.datetime64(int(days[-1]), "D"), steps, roll="backward"
                )
                bands = np.exp(
                    [log_forecast, log_forecast - half_width, log_forecast + half_width]
                ).T
                rows += [
                    (commodity_id, step, day, *order, len(days), *band)
                    for step, day, band in zip(
                        steps, dates.tolist(), bands, strict=True
                    )
                ]
            yield pd.DataFrame(rows)

    return series_df.mapInPandas(forecast_batches, FORECAST_SCHEMA)


def _pooled_variance(series_df: DataFrame) -> float:
    log_returns_expr = "explode(transform(values, (price, at) -> ln(price / get(values, at - 1)))) AS step"
    plausible_df = series_df.selectExpr(log_returns_expr).where(
        F.abs("step") <= MAX_PLAUSIBLE_RETURN
    )
    return plausible_df.agg(avg(col("step") ** 2)).first()[0] or 0.0


def _forecast(
    levels: np.ndarray, horizon: int, coverage: float, pooled_variance: float
) -> tuple[tuple[int, ...], np.ndarray, np.ndarray]:
    """Return the selected (p, d, q), the forecast levels and the prediction interval half-widths."""
    is_stationary = np.ptp(levels) > 0 and _kpss_statistic(levels) <= KPSS_CRITICAL
    fits = [
        (d, fit)
        for d in ((1, 0) if is_stationary else (1,))
        for fit in _fit_candidate_models(levels, d)
    ]
    by_bic = sorted(fits, key=lambda candidate: candidate[1].bic)
    d, model = next(
        (d, fit) for d, fit in by_bic if _is_stable(fit.ar) and _is_stable(-fit.ma)
    )
    series = np.diff(levels, d)

    forecast = _extrapolate(
        model, model.constant, series, [*model.shocks, *[0.0] * horizon], horizon
    )
    zero_history = [0.0] * MAX_ORDER
    impulse_response = _extrapolate(
        model, 0.0, zero_history, [*zero_history, 1.0, *[0.0] * (horizon - 1)], horizon
    )
    if d:
        forecast = levels[-1] + np.cumsum(forecast)
        impulse_response = np.cumsum(impulse_response)
    variance = model.variance if model.spare_days else pooled_variance
    quantile = _student_quantile((1 + coverage) / 2, model.spare_days or np.inf)
    half_width = quantile * np.sqrt(variance * np.cumsum(impulse_response**2))
    return (
        (len(model.ar), d, len(model.ma)),
        forecast,
        np.maximum(half_width, MIN_INTERVAL_HALF_WIDTH),
    )


def _student_quantile(probability: float, dof: float) -> float:
    """Approximate a Student's t quantile (Cornish-Fisher), so small samples get wider intervals."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def _kpss_statistic(levels: np.ndarray) -> float:
    n = len(levels)
    deviations = levels - levels.mean()
    bandwidth = int(3 * np.sqrt(n) / 13)
    long_run = deviations @ deviations + 2 * sum(
        (1 - lag / (bandwidth + 1)) * (deviations[lag:] @ deviations[:-lag])
        for lag in range(1, bandwidth + 1)
    )
    return np.sum(np.cumsum(deviations) ** 2) / (n * long_run)


def _fit_candidate_models(levels: np.ndarray, d: int) -> Iterator[_ArmaModel]:
    """Fit every order the series supports. All fits use the same target days, regardless of `d`."""
    series, with_constant = np.diff(levels, d), d == 0
    max_params = (len(levels) - 1) // DAYS_PER_PARAMETER
    lags = min(LONG_AR_ORDER, 2 * max_params)
    long_ar = _fit_arma(series, series, lags, 0, lags, with_constant)
    shocks = np.concatenate([np.zeros(lags), long_ar.shocks])
    start = lags + min(MAX_ORDER, max_params) + with_constant
    for p, q in product(range(MAX_ORDER + 1), repeat=2):
        if p + q + with_constant <= max_params:
            yield _fit_arma(series, shocks, p, q, start, with_constant)


def _fit_arma(
    series: np.ndarray,
    shocks: np.ndarray,
    p: int,
    q: int,
    start: int,
    with_constant: bool = False,
) -> _ArmaModel:
    """Regress `series[start:]` on `p` lagged values and `q` lagged shocks."""
    target, n = series[start:], len(series) - start
    design = np.column_stack(
        [np.full(n, float(with_constant))]
        + [series[start - lag : -lag] for lag in range(1, p + 1)]
        + [shocks[start - lag : -lag] for lag in range(1, q + 1)]
    )
    coefs = np.linalg.lstsq(design, target)[0]
    residuals = target - design @ coefs
    n_params = p + q + with_constant
    rss = max(residuals @ residuals, np.finfo(float).tiny)
    bic = n * np.log(rss) + n_params * np.log(max(n, 1))
    ar, ma = coefs[1 : p + 1], coefs[p + 1 :]
    residual_dof = n - n_params
    return _ArmaModel(
        bic, residual_dof, coefs[0], ar, ma, residuals, rss / max(residual_dof, 1)
    )


def _is_stable(coefs: np.ndarray) -> bool:
    return bool(np.all(np.abs(np.roots([1.0, *-coefs])) < 1))


def _extrapolate(
    model: _ArmaModel, constant: float, history, shocks: list[float], steps: int
) -> np.ndarray:
    """Run the model forward from `history`. The last `steps` entries of `shocks` are future shocks."""
    values = list(history[-MAX_ORDER:])
    for t in range(len(shocks) - steps, len(shocks)):
        ar_term = sum(coef * values[-lag] for lag, coef in enumerate(model.ar, 1))
        ma_term = sum(coef * shocks[t - lag] for lag, coef in enumerate(model.ma, 1))
        values.append(constant + ar_term + ma_term + shocks[t])
    return np.array(values[-steps:])
