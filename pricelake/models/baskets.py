"""Long-only basket weights that minimise the variance of daily returns."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASKET_SCHEMA = "selection_id BIGINT, commodity STRING, n_days BIGINT, weight DOUBLE, basket_variance DOUBLE"

MIN_DAYS = 60

# A member is added only if the relative reduction in variance exceeds this tolerance.
_TOLERANCE = 1e-14


def min_variance_weights(members: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute minimum-variance weights per selection, using days when all members have a return.

    `members` has `selection_id`, `commodity` and the return series in the `days` and `values`
    arrays. Selections are processed one at a time, so each input is bounded by the selection's
    member count and the date range. Baskets with one member or fewer than `min_days` common days
    produce no rows.
    """

    def compute_weights(basket: pa.Table) -> pa.Table:
        basket = basket.sort_by("commodity")
        days, values = (basket[name].to_numpy() for name in ("days", "values"))
        common_days = reduce(partial(np.intersect1d, assume_unique=True), days)
        if len(basket) < 2 or len(common_days) < min_days:
            return pa.table({})
        returns = np.column_stack(
            [
                series[np.searchsorted(dates, common_days)]
                for dates, series in zip(days, values, strict=True)
            ]
        )
        weights = solve_min_variance(np.cov(returns, rowvar=False))
        return pa.table(
            {
                "selection_id": basket["selection_id"],
                "commodity": basket["commodity"],
                "n_days": np.full(len(basket), len(common_days)),
                "weight": weights,
                "basket_variance": np.full(
                    len(basket), np.var(returns @ weights, ddof=1)
                ),
            }
        )

    input_df = members.select("selection_id", "commodity", "days", "values")
    return input_df.groupBy("selection_id").applyInArrow(compute_weights, BASKET_SCHEMA)


def solve_min_variance(covariance: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimise variance, by Wolfe's method (1976).

    Starts from the lowest-variance member and repeatedly adds the one that reduces variance fastest.
    """
    weights = np.zeros(len(covariance))
    weights[np.argmin(np.diag(covariance))] = 1.0
    variance = covariance.diagonal().min()
    while variance > 0:
        gains = (variance - covariance @ weights) / np.sqrt(covariance.diagonal())
        active_set = np.union1d(np.flatnonzero(weights), np.argmax(gains))
        new_weights = _optimize_active_set(covariance, weights, active_set)
        new_variance = new_weights @ covariance @ new_weights
        if not new_variance < variance * (1 - _TOLERANCE):
            break
        weights, variance = new_weights, new_variance
    return weights


def _optimize_active_set(
    covariance: np.ndarray, weights: np.ndarray, active_set: np.ndarray
) -> np.ndarray:
    """Step towards the optimal weights for `active_set`, dropping members as they reach zero."""
    weights = weights.copy()
    while True:
        target = _solve_with_shorts(covariance[np.ix_(active_set, active_set)])
        if target.min() >= 0:
            weights[active_set] = target
            return weights
        current = weights[active_set]
        negative_indices = np.flatnonzero(target < 0)
        step_sizes = current[negative_indices] / (
            current[negative_indices] - target[negative_indices]
        )
        weights[active_set] = np.maximum(
            current + step_sizes.min() * (target - current), 0
        )
        drop_index = negative_indices[np.argmin(step_sizes)]
        weights[active_set[drop_index]] = 0
        active_set = np.delete(active_set, drop_index)


def _solve_with_shorts(covariance: np.ndarray) -> np.ndarray:
    """Return the minimum-variance weights that sum to 1, allowing negative weights."""
    # Using correlations puts low- and high-volatility members on the same scale. The outer product
    # is constant for weights that sum to 1, and makes the system solvable when a portfolio has
    # zero variance.
    scale = 1 / np.sqrt(covariance.diagonal())
    direction = scale / np.linalg.norm(scale)
    system = covariance * np.outer(scale, scale) + np.outer(direction, direction)
    weights = scale * np.linalg.lstsq(system, direction)[0]
    return weights / weights.sum()
