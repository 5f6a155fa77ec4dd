"""Tests that approximate results are within their error bounds of the exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pricelake.operators import correlation, sketches
from pricelake.plans import diversification, estimates
from pricelake.plans.diversification_sql import ALL_CORRELATED_PAIRS
from pricelake.plans.shared_sql import DAILY_CTE, FACTS_CTE, MONTH_EXPR, QUOTES_CTE
from tests.comparison import assert_same_rows, query_rows, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    estimate, values: list, probability: float, rank_error: float
) -> None:
    lower = values[max(math.floor((probability - rank_error) * len(values)) - 1, 0)]
    upper = values[
        min(math.ceil((probability + rank_error) * len(values)), len(values) - 1)
    ]
    assert float(lower) - 1e-12 <= float(estimate) <= float(upper) + 1e-12


def test_approx_boxplot_stats(spark, data_dir):
    sql = f"WITH {FACTS_CTE} SELECT commodity, list(preco ORDER BY preco) FROM facts"
    prices = dict(query_rows(data_dir, f"{sql} WHERE preco IS NOT NULL GROUP BY ALL"))
    boxes = estimates.approx_boxplot_stats(spark, data_dir).collect()
    assert sorted(box.commodity for box in boxes) == sorted(prices)
    for box in boxes:
        values, margin = prices[box.commodity], (box.q3 - box.q1) * 3 / 2
        assert (box.n_prices, box.minimo, box.maximo) == (
            len(values),
            values[0],
            values[-1],
        )
        assert box.outliers == sum(
            not box.q1 - margin <= x <= box.q3 + margin for x in values
        )
        for name, probability in {"q1": 0.25, "mediana": 0.5, "q3": 0.75}.items():
            assert_near_rank(box[name], values, probability, 0.01)


def test_yearly_quantiles_from_monthly_sketches(spark, data_dir):
    sql = f"""
        WITH {FACTS_CTE}
        SELECT commodity, year(data_ref), count(DISTINCT month(data_ref)),
            list(preco ORDER BY preco)
        FROM facts WHERE preco IS NOT NULL GROUP BY ALL"""
    expected = {row[:2]: row[2:] for row in query_rows(data_dir, sql)}
    actual = estimates.approx_yearly_quantiles(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        n_months, values = expected[row.commodity, row.ano]
        assert (row.n_months, row.n_prices) == (n_months, len(values))
        for name, probability in estimates.YEARLY_QUANTILES.items():
            assert_near_rank(row[name], values, probability, 0.02)


def test_large_month_sketch_is_compact_and_weighted_by_row_count(spark):
    facts = spark.range(200_000).selectExpr(
        "1 AS key", "make_date(2024, if(id < 100, 1, 2), 1) AS data_ref", "id AS preco"
    )
    monthly = sketches.build_monthly_price_sketches(facts, ["key"])
    assert monthly.agg(F.max(length("sketch"))).first()[0] < 25_000
    yearly = sketches.estimate_yearly_quantiles(monthly, ["key"], {"p50": 0.5}).first()
    assert yearly.p50 == pytest.approx(100_000, abs=4000)


def test_approx_return_percentiles(spark, data_dir):
    sql = f"WITH {DAILY_CTE} SELECT {MONTH_EXPR}, list(ret ORDER BY ret) FROM returns GROUP BY ALL"
    returns = dict(query_rows(data_dir, sql))
    actual = estimates.approx_return_percentiles(spark, data_dir).collect()
    assert {row.mes: row.n_returns for row in actual} == {
        m: len(r) for m, r in returns.items()
    }
    for row in actual:
        for name, probability in estimates.RETURN_PERCENTILES.items():
            assert_near_rank(row[name], returns[row.mes], probability, 0.002)


def test_approx_distinct_quotes(spark, data_dir):
    sql = f"""
        WITH {QUOTES_CTE}
        SELECT snapshot_date, count(*), count(DISTINCT name), count(DISTINCT (name, day)),
            sum(count(*) FILTER (turn = 1)) OVER (ORDER BY snapshot_date)
        FROM valid GROUP BY snapshot_date ORDER BY snapshot_date"""
    actual = sorted(collect_tuples(estimates.approx_distinct_quotes(spark, data_dir)))
    for estimate, exact in zip(actual, query_rows(data_dir, sql), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    quotes = spark.range(60_000).selectExpr(
        "id % 2 AS snapshot_date",
        "string(id) AS commodity",
        "DATE '2024-01-01' AS data_ref",
    )
    duplicated = quotes.union(quotes.limit(9000)).repartition(3)
    expected, actual = (
        sketches.estimate_distinct_quote_counts(df).drop("rows_valid")
        for df in (quotes, duplicated)
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def test_correlated_pairs_have_exact_values_and_high_recall(spark, data_dir):
    expected = {row[:2]: row for row in query_rows(data_dir, ALL_CORRELATED_PAIRS)}
    actual = collect_tuples(diversification.approx_correlated_pairs(spark, data_dir))
    assert expected and len(actual) >= 0.9 * len(expected)
    assert_same_rows(actual, [expected[pair] for pair in {row[:2] for row in actual}])


def test_finds_borderline_pairs_and_near_duplicate_cluster_at_scale(spark, monkeypatch):
    monkeypatch.setattr(correlation, "SIGNATURES_PER_TILE", 100)
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(2400, 230))
    returns[1:600:2] = returns[:600:2] + 0.45 * returns[1:600:2]
    returns[600:750] = returns[600] + 0.05 * returns[750:900]
    observed = rng.random(returns.shape) > 0.04
    rows = [
        (f"{index:04}", np.flatnonzero(mask).tolist(), values[mask].tolist())
        for index, (values, mask) in enumerate(zip(returns, observed, strict=True))
    ]
    vectors = spark.createDataFrame(
        rows, "commodity STRING, days ARRAY<INT>, values ARRAY<DOUBLE>"
    )

    def is_correlated(a: int, b: int) -> bool:
        overlap = observed[a] & observed[b]
        return (
            overlap.sum() >= 200
            and np.corrcoef(returns[[a, b]][:, overlap])[0, 1] >= 0.9
        )

    borderline = {(a, a + 1) for a in range(0, 600, 2) if is_correlated(a, a + 1)}
    cluster = {
        (a, b) for b in range(600, 750) for a in range(600, b) if is_correlated(a, b)
    }
    pairs = collect_tuples(correlation.find_correlated_pairs(vectors, 0.9, 200))
    actual = {(int(a), int(b)) for a, b, *_ in pairs}
    assert len(actual) == len(pairs) and actual <= borderline | cluster
    assert len(actual & borderline) >= 0.97 * len(borderline) > 100
    assert len(actual & cluster) >= 0.99 * len(cluster)


def test_one_long_series_does_not_inflate_candidate_pairs(spark, monkeypatch):
    rng, captured = np.random.default_rng(0), []
    rows = [
        (str(index), list(range(n_days)), rng.normal(size=n_days).tolist())
        for index, n_days in enumerate([1000] + [220] * 300)
    ]
    vectors = spark.createDataFrame(
        rows, "commodity STRING, days ARRAY<INT>, values ARRAY<DOUBLE>"
    )
    original = correlation.checkpoint
    monkeypatch.setattr(
        correlation,
        "checkpoint",
        lambda df: captured.append(original(df)) or captured[-1],
    )
    assert correlation.find_correlated_pairs(vectors, 0.9, 200).isEmpty()
    assert (
        captured[-1].columns == ["commodity_a", "commodity_b"]
        and captured[-1].count() < 30
    )


def test_finds_borderline_pairs_between_long_and_short_series(either_session):
    rng, series, expected = np.random.default_rng(0), {}, set()
    for index in range(10):
        long_series = rng.normal(size=3000)
        series[f"long {index}"] = (0, long_series)
        for start in range(0, 3000, 200):
            segment = long_series[start : start + 200]
            noisy_segment = segment + 0.42 * rng.normal(size=200)
            series[f"short {index} {start}"] = (start, noisy_segment)
            if np.corrcoef(segment, noisy_segment)[0, 1] >= 0.9:
                expected.add((f"long {index}", f"short {index} {start}"))
    series |= {f"unrelated {index}": (0, rng.normal(size=200)) for index in range(1000)}
    rows = [
        (name, list(range(start, start + len(values))), values.tolist())
        for name, (start, values) in series.items()
    ]
    schema = "commodity STRING, days ARRAY<INT>, values ARRAY<DOUBLE>"
    vectors = either_session.createDataFrame(rows, schema)
    pairs = collect_tuples(correlation.find_correlated_pairs(vectors, 0.9, 200))
    actual = {row[:2] for row in pairs}
    assert len(actual) == len(pairs) and actual <= expected
    assert len(actual) >= 0.97 * len(expected) > 100
