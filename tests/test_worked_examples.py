"""Tests for query edge cases, using small tables with hand-calculated expected results."""

import math

import pytest
from pytest import approx

from pricelake.plans import (
    dashboard,
    diversification,
    estimates,
    exploration,
    forecasts,
    ingestion,
)
from pricelake.settings import FUTURES_REGION
from tests.comparison import collect_tuples
from tests.tables import day, to_decimal, make_raw_rows, write_prices, write_tables

REGIONS = [(1, FUTURES_REGION, None), (2, "Sorriso", "MT"), (3, "Cascavel", "PR")]


@pytest.fixture
def run(spark):
    """Run a query on a data directory and return the selected columns (default: all) as sorted tuples."""

    def run_query(query, data_dir: str, columns: str = "*", **options) -> list[tuple]:
        return sorted(
            collect_tuples(query(spark, data_dir, **options).select(*columns.split()))
        )

    return run_query


def write_market_prices(data_dir, prices_by_region: dict[int, list]) -> str:
    """Write daily soja prices keyed by region ID (see `REGIONS`). A price of None skips that day."""
    quotes = [
        (region_id, day_offset, price)
        for region_id, prices in prices_by_region.items()
        for day_offset, price in enumerate(prices)
        if price
    ]
    facts = [
        (price_id, 1, region_id, day(day_offset), to_decimal(price), None, None)
        for price_id, (region_id, day_offset, price) in enumerate(quotes)
    ]
    commodities = [(1, "soja", None, None)]
    return write_tables(
        data_dir, dim_commodity=commodities, dim_regiao=REGIONS, fato_preco=facts
    )


def test_collection_status_is_ok_if_any_ticker_file_has_a_bar(run, tmp_path):
    files = [
        (1, "A", "Date,Close\n2001-01-02,1"),
        (2, "A", None),
        (3, "B", "Date,Close"),
    ]
    data_dir = write_tables(
        tmp_path, instruments=[(x, x.upper()) for x in "abc"], bar_files=files
    )
    assert run(
        ingestion.collection_status, data_dir, "commodity files failed_files bars ok"
    ) == [
        ("a", 2, 1, 1, True),
        ("b", 1, 0, 0, False),
        ("c", 0, 0, 0, False),
    ]


def test_price_normalization_regimes_and_dashboard_queries(run, tmp_path):
    prices = {"e": [1, 3, 9, 11], "d": [6], "c": [None], "b": [6], "a": [7]}
    data_dir = write_prices(tmp_path, prices)
    normalized = run(exploration.normalized_prices, data_dir, "id_preco preco_norm")
    assert normalized[:5] == [(1, 0), (2, 20), (3, 80), (4, 100), (5, None)]
    assert run(exploration.price_regimes, data_dir)[-1] == ("e", 6, 2, 2, 2, 10)
    options = run(
        dashboard.filter_options, data_dir, "posicao commodity preselected default_from"
    )
    assert options[3:] == [(4, "d", True, day(-362)), (5, "e", False, day(-362))]
    timeline = run(dashboard.price_timeline, data_dir, "posicao commodity")
    assert timeline == list(enumerate("abcdeeee", 1))
    ranked = run(dashboard.rank_mean_price, data_dir, "posicao commodity")
    assert ranked == list(enumerate("bdeac", 1))


def test_correlations_require_minimum_overlapping_days(run, tmp_path):
    alternating = [100, 101] * 51
    prices = {
        "a": alternating[:101],
        "b": [2 * p for p in alternating[:101]],
        "c": alternating[1:32],
        "d": alternating[:30],
        "e": [5],
    }
    data_dir = write_prices(tmp_path, prices | {"f": alternating[:100]})
    assert run(diversification.correlation_matrix, data_dir)[:4] == [
        ("a", "b", 100, approx(1)),
        ("a", "c", 30, approx(-1)),
        ("a", "d", 29, None),
        ("a", "e", 0, None),
    ]
    groups = run(diversification.correlation_groups, data_dir, "commodity group_name")
    assert groups == list(zip("abcdef", "aacdef", strict=True))
    hedges = run(diversification.cross_hedge_candidates, data_dir, "commodity leader")
    assert hedges == [("a", "b"), ("b", "a"), ("c", "a"), ("f", "a")]


def test_frequent_commodity_threshold_is_one_in_500_raw_rows(run, tmp_path):
    names = ["big"] * 997 + ["Edge", " edge", "rare", None]
    data_dir = write_tables(
        tmp_path, raw_quotes=make_raw_rows(*((name, None, None) for name in names))
    )
    frequent = run(estimates.approx_frequent_commodities, data_dir)
    assert frequent == [("big", 997, 1000), ("edge", 2, 1000)]


def test_trend_fit_requires_30_days_and_autoregression_requires_60_returns(
    run, tmp_path
):
    trend_dir = write_prices(
        tmp_path / "trends", {"a": range(10, 70, 2), "short": range(1, 30)}
    )
    assert run(forecasts.price_trend_fit, trend_dir) == [
        ("a", 30, approx(10), approx(2), approx(1))
    ]
    alternating_dir = write_prices(
        tmp_path / "swings", {"a": [100, 101] * 30 + [100], "short": [100, 101] * 30}
    )
    assert run(
        forecasts.autoregressive_price_forecast, alternating_dir, "horizon phi forecast"
    ) == [(horizon, approx(-1), approx(100 + horizon % 2)) for horizon in range(1, 6)]
