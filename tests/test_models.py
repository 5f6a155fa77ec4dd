"""Tests for fitted models against brute-force results, synthetic ground truth or held-out data."""

import logging
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pricelake.models import pooled
from pricelake.models.baskets import solve_min_variance
from pricelake.operators.returns import daily_prices
from pricelake.plans import diversification, forecasts
from pricelake.plans.shared_sql import DAILY_CTE, FACTS_CTE, MONTH_EXPR
from pricelake.sources.star import Star
from tests.comparison import assert_same_rows, query_rows, collect_tuples
from tests.tables import day, write_prices


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def simulate_ar1_prices(
    rng: np.random.Generator, n_days: int, phi: float
) -> np.ndarray:
    """Simulate prices around 500 whose log follows an AR(1) process with coefficient `phi`."""
    levels = np.zeros(n_days)
    for t in range(1, n_days):
        levels[t] = phi * levels[t - 1] + rng.normal(0, 0.01)
    return 500 * np.exp(levels)


def test_seasonal_forecast_matches_least_squares(spark, data_dir):
    def design_matrix(t: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * t / 365.25
        return np.column_stack([np.ones(len(t)), t, np.sin(angle), np.cos(angle)])

    sql = f"""
        WITH {DAILY_CTE}
        SELECT commodity, list(data_ref ORDER BY data_ref), list(price ORDER BY data_ref)
        FROM daily GROUP BY ALL HAVING count(*) >= 250"""
    expected = []
    for name, dates, prices in query_rows(data_dir, sql):
        t = np.array([(ref_date - dates[0]).days for ref_date in dates])
        fitted = (
            design_matrix(t[-1] + np.arange(1, 31))
            @ np.linalg.lstsq(design_matrix(t), np.log(prices))[0]
        )
        for horizon, price in enumerate(np.exp(fitted).tolist(), 1):
            expected.append((name, dates[-1] + timedelta(horizon), len(dates), price))
    assert_same_rows(
        collect_tuples(forecasts.seasonal_price_forecast(spark, data_dir)), expected
    )


def test_monthly_forecast_beats_naive_baseline(spark, sample_dir, caplog):
    sql = f"""
        WITH {DAILY_CTE},
        months AS (SELECT commodity, {MONTH_EXPR} AS mes, avg(price) AS price FROM daily GROUP BY ALL)
        SELECT a.commodity, a.mes, a.price, b.price FROM months a JOIN months b
            ON a.commodity = b.commodity AND a.mes = b.mes + INTERVAL 1 MONTH
        WHERE a.mes >= DATE '2024-06-01'"""
    with caplog.at_level(logging.INFO, "pricelake"):
        rows = collect_tuples(forecasts.monthly_price_forecast(spark, sample_dir))
    assert_same_rows([row[:4] for row in rows], query_rows(sample_dir, sql))
    actual, previous, forecast = np.array([row[2:] for row in rows]).T
    assert np.median(abs(forecast / actual - 1)) <= 0.9 * np.median(
        abs(previous / actual - 1)
    )
    assert "repeat_previous" in caplog.text


def test_volume_forecast_beats_naive_baseline(spark, sample_dir):
    sql = f"""
        WITH {FACTS_CTE}
        SELECT commodity, data_ref, CAST(sum(volume) AS DOUBLE) AS actual,
            lag(actual) OVER (PARTITION BY commodity ORDER BY data_ref) AS previous
        FROM facts WHERE volume >= 0 GROUP BY commodity, data_ref
        QUALIFY previous IS NOT NULL AND data_ref >= DATE '2024-09-01'"""
    rows = collect_tuples(forecasts.volume_forecast(spark, sample_dir))
    assert_same_rows([row[:4] for row in rows], query_rows(sample_dir, sql))
    actual, previous, forecast = np.log1p([row[2:] for row in rows]).T
    assert np.mean(abs(forecast - actual)) <= 0.9 * np.mean(abs(previous - actual))


@pytest.mark.parametrize(
    ("prepare", "forecast", "dated"),
    [
        (daily_prices, pooled.monthly_price_forecasts, "mes"),
        (pooled.daily_volumes, pooled.volume_forecasts, "data_ref"),
    ],
)
def test_pooled_forecast_has_no_target_leakage(
    spark, awkward_dir, prepare, forecast, dated
):
    facts = Star(spark, awkward_dir).series.rows
    target_date = date(2024, 8, 1)
    factor = when(col("data_ref") >= target_date, 3).otherwise(1)
    perturbed = facts.withColumns(
        {name: col(name) * factor for name in ("preco", "volume")}
    )

    def collect_target_forecasts(df) -> list[tuple]:
        target_df = forecast(prepare(df), target_date).where(col(dated) == target_date)
        return collect_tuples(target_df.select("id_commodity", "forecast"))

    original = collect_target_forecasts(facts)
    assert original and all(0 <= value < np.inf for _, value in original)
    assert_same_rows(collect_target_forecasts(perturbed), original)


def test_shape_clusters_have_low_inertia_and_assign_nearest_centroid(spark, data_dir):
    sql = f"""
        WITH {FACTS_CTE}
        SELECT commodity, list(mean ORDER BY mes) FROM (
            SELECT commodity, {MONTH_EXPR} AS mes, avg(cents) AS mean FROM facts
            WHERE data_ref BETWEEN '2023-11-01' AND '2024-10-31' GROUP BY ALL)
        GROUP BY ALL HAVING count(mean) = 12 AND min(mean) < max(mean) ORDER BY commodity"""
    names, means = zip(*query_rows(data_dir, sql), strict=True)
    shapes = (
        100
        * (means - np.min(means, 1, keepdims=True))
        / np.ptp(means, 1, keepdims=True)
    )
    actual = sorted(collect_tuples(forecasts.price_shape_clusters(spark, data_dir)))
    assert tuple(row[0] for row in actual) == names

    cluster_ids, labels = np.unique([row[1] for row in actual], return_inverse=True)
    centroids = np.array(
        [shapes[labels == index].mean(0) for index in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert set(cluster_ids) <= set(range(8))
    assert [row[2] for row in actual] == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= distances.min(1) + 1e-9) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum((shapes - shapes.mean(0)) ** 2)


@pytest.mark.parametrize("seed", range(25))
def test_min_variance_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    returns = (
        rng.normal(size=(40, 6))
        @ rng.normal(size=(6, 6))
        * 10.0 ** rng.integers(-4, 0, 6)
    )
    covariance = np.cov(returns, rowvar=False)
    min_variance = np.inf
    for size in range(1, 7):
        for subset in combinations(range(6), size):
            raw_weights = np.linalg.solve(
                covariance[np.ix_(subset, subset)], np.ones(size)
            )
            if raw_weights.min() >= 0:
                min_variance = min(min_variance, 1 / raw_weights.sum())

    singular_cov = np.cov(np.hstack([returns, returns]), rowvar=False)
    weights = solve_min_variance(singular_cov)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert weights @ singular_cov @ weights == pytest.approx(
        min_variance, rel=1e-6, abs=0
    )


def test_min_variance_finds_perfect_hedge():
    assert solve_min_variance(np.array([[4.0, -2.0], [-2.0, 1.0]])) == pytest.approx(
        [1 / 3, 2 / 3]
    )


def test_baskets_minimize_variance_for_every_eligible_selection(spark, data_dir):
    returns = defaultdict(dict)
    baskets = defaultdict(list)
    for name, ref_date, value in query_rows(
        data_dir, f"WITH {DAILY_CTE} SELECT * FROM plausible"
    ):
        returns[name][ref_date] = value
    for key, *row in sorted(
        collect_tuples(diversification.min_variance_baskets(spark, data_dir))
    ):
        baskets[key].append(row)

    assert baskets
    for key, selected in query_rows(
        data_dir, "SELECT selection_id, commodities FROM selections"
    ):
        members = sorted({name for name in selected if len(returns[name]) >= 60})
        days = (
            set.intersection(*(set(returns[name]) for name in members))
            if members
            else set()
        )
        if len(members) < 2 or len(days) < 60:
            assert key not in baskets
            continue
        names, n_days, weights, variances = map(list, zip(*baskets[key], strict=True))
        gradient = (
            np.cov([[returns[name][ref_date] for ref_date in days] for name in members])
            @ weights
        )
        assert names == members and set(n_days) == {len(days)}
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert variances[0] == pytest.approx(gradient @ weights)
        # By convexity, no weights can lower the variance by more than twice this gap.
        assert variances[0] - gradient.min() <= 1e-6 * variances[0] + 1e-15


def test_arima_prediction_intervals_cover_held_out_prices(spark, tmp_path):
    rng = np.random.default_rng(0)
    series = {
        f"{phi} {n}": simulate_ar1_prices(rng, 310, phi)
        for phi in (0.3, 1.0)
        for n in range(60)
    }
    history = {name: prices[:300].tolist() for name, prices in series.items()}
    history["1.0 0"][150] *= 10
    edge_cases = {
        "constant": [7] * 60,
        "short": [5, 5.1, 5, 5.2, 5.1],
        "two": [1, 1.01],
        "one": [3],
    }
    rows = forecasts.auto_arima_forecast(
        spark, write_prices(tmp_path, history | edge_cases)
    ).collect()

    assert len(rows) == 10 * (len(series) + len(edge_cases))
    assert all(3 < row.upper_bound < 3.5 for row in rows if row.commodity == "one")
    assert all(row.lower_bound <= row.forecast <= row.upper_bound for row in rows)
    assert all(
        row.data_ref.weekday() < 5 and row.data_ref >= day(row.n_days) for row in rows
    )
    assert [r.upper_bound for r in rows if r.commodity == "constant"] == pytest.approx(
        [7] * 10
    )
    for phi, diff_order, max_ratio in [("0.3", 0, 1.07), ("1.0", 1, 1.2)]:
        pairs = [
            (r, series[r.commodity][299 + r.horizon])
            for r in rows
            if phi in r.commodity
        ]
        assert (
            0.9
            <= np.mean([r.lower_bound <= x <= r.upper_bound for r, x in pairs])
            <= 0.99
        )
        assert np.mean([row.d == diff_order for row, _ in pairs]) >= 0.8
        assert max(row.upper_bound / row.lower_bound for row, _ in pairs) < max_ratio


def test_change_points_detect_level_shifts_not_random_walks_trends_or_outliers(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    steps = {"one": {120: 1.3}, "three": {60: 0.7, 150: 1.5, 240: 0.75}}
    series = {
        f"walk {index}": simulate_ar1_prices(rng, 300, 1.0) for index in range(20)
    }
    for name, changes in steps.items():
        series[name] = simulate_ar1_prices(rng, 300, 0.9) * np.cumprod(
            [changes.get(n, 1) for n in range(300)]
        )
    series["misprint"] = simulate_ar1_prices(rng, 300, 0.9) * np.where(
        np.arange(300) == 99, 10, 1
    )
    series["trend"] = simulate_ar1_prices(rng, 300, 0.9) * np.exp(
        np.arange(300) * 0.003
    )
    series |= {
        "constant": [5] * 100,
        "flat step": [5] * 50 + [6] * 50,
        "short": [1, 9, 9],
    }

    actual = forecasts.regime_change_points(
        spark, write_prices(tmp_path, series)
    ).collect()
    expected = {
        (name, day(offset)) for name, changes in steps.items() for offset in changes
    }
    assert {(row.commodity, row.change_date) for row in actual} == expected | {
        ("flat step", day(50))
    }
    (step,) = [row for row in actual if row.commodity == "flat step"]
    assert (step.regime, step.days_before, step.change_pct) == (
        2,
        50,
        pytest.approx(20),
    )


def test_change_point_dates_are_exact_near_boundaries_and_in_short_series(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    steps = [
        (109, offset, factor)
        for offset in (2, 5, 9, 100, 104, 107)
        for factor in (2, 0.5)
    ]
    steps.append((12, 6, 2))
    series = {
        str(index): simulate_ar1_prices(rng, n_days, 0.9)
        * np.where(np.arange(n_days) < offset, 1, factor)
        for index, (n_days, offset, factor) in enumerate(steps)
    }
    actual = forecasts.regime_change_points(
        spark, write_prices(tmp_path, series)
    ).collect()
    expected = [(index, day(offset)) for index, (_, offset, _) in enumerate(steps)]
    assert sorted((int(row.commodity), row.change_date) for row in actual) == expected


def test_pooled_model_fits_small_training_set_and_logs_when_empty(spark, caplog):
    volumes = [(1, day(7 * week), 10.0 + 990 * (week % 2)) for week in range(30)]
    daily = spark.createDataFrame(
        volumes, "id_commodity BIGINT, data_ref DATE, actual DOUBLE"
    )
    rows = pooled.volume_forecasts(daily, day(7 * 26)).collect()
    assert [row.forecast for row in rows] == pytest.approx(
        [r.actual for r in rows], rel=0.5
    )
    assert (
        pooled.volume_forecasts(daily, day(0)).count() == 29
        and "no row to train" in caplog.text
    )


def test_backtest_covers_holdout_with_error_comparable_to_naive(
    spark, sample_dir, tmp_path
):
    sql = f"""
        WITH {DAILY_CTE},
        aged AS (
            SELECT *,
                6 - row_number() OVER (PARTITION BY commodity ORDER BY data_ref DESC) AS horizon
            FROM daily)
        SELECT commodity, a.horizon, a.data_ref, a.price, b.price
        FROM aged a JOIN aged b USING (commodity) WHERE a.horizon > 0 AND b.horizon = 0"""
    rows = forecasts.forecast_backtest(spark, sample_dir, str(tmp_path)).collect()
    assert_same_rows([row[:5] for row in rows], query_rows(sample_dir, sql))
    assert all(
        0 < row.arima_low <= row.arima <= row.arima_high < np.inf for row in rows
    )
    coverage = np.mean([row.covered for row in rows])
    arima_error, naive_error = np.median(
        [(row.arima_error, row.naive_error) for row in rows], axis=0
    )
    assert 0.88 <= coverage <= 0.98 and arima_error <= 1.1 * naive_error

    report = spark.read.parquet(str(tmp_path / "scorecard.parquet"))
    overall = report.where("commodity IS NULL").first()
    paired_naive_error = np.mean(
        [row.naive_error for row in rows if row.seasonal is not None]
    )
    assert (overall.coverage, overall.naive_beside_seasonal) == pytest.approx(
        (coverage, paired_naive_error)
    )
    assert report.count() == len(rows) // 5 + 1


def test_backtest_matches_forecasts_fitted_on_training_data(spark, tmp_path):
    history = {
        "long": simulate_ar1_prices(np.random.default_rng(0), 260, 0.95).tolist(),
        "one": [4],
        "none": [],
    }
    full_series = {name: [*prices, 9, 9, 9, 9, 9] for name, prices in history.items()}
    train_dir = write_prices(tmp_path / "earlier", history)
    backtest = forecasts.forecast_backtest(
        spark, write_prices(tmp_path / "whole", full_series)
    )
    rows = backtest.orderBy("commodity", "horizon").collect()
    short_series_forecasts = [
        (row.naive, row.seasonal, row.autoregressive) for row in rows[5:]
    ]
    assert short_series_forecasts == [(4, None, None)] * 5
    for model, query in [
        ("seasonal", forecasts.seasonal_price_forecast),
        ("autoregressive", forecasts.autoregressive_price_forecast),
        ("arima", forecasts.auto_arima_forecast),
    ]:
        expected = [
            row.forecast for row in sorted(query(spark, train_dir).collect())[:5]
        ]
        assert [row[model] for row in rows[:5]] == pytest.approx(expected)


def test_every_fact_gets_one_anomaly_score_regardless_of_region(
    either_session, awkward_dir
):
    scores = forecasts.learned_anomaly_scores(either_session, awkward_dir)
    scored_ids = scores.where(col("score").between(0, 1e9)).select("id_preco")
    expected = query_rows(awkward_dir, f"WITH {FACTS_CTE} SELECT id_preco FROM facts")
    assert_same_rows(collect_tuples(scored_ids), expected)
