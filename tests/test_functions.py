"""Tests for column expressions on edge cases where Spark's built-ins behave differently."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pricelake.functions import dates, labels, numbers, parsing
from pricelake.schemas import PRICE_TYPE
from tests.awkward import COMBINING_ACUTE, NO_BREAK_SPACE, WIDE_SPACE


@pytest.fixture
def check(spark):
    """Assert that a function of one column maps each key of `cases` to its value."""

    def assert_cases(function, cases: dict, data_type: str = "STRING") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [row[0] for row in df.select(function(col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_normalize_name_trims_unicode_whitespace_lowercases_and_keeps_accents(check):
    cases = {
        "SOJA": "soja",
        f"\t{NO_BREAK_SPACE}Boi\nGordo{WIDE_SPACE}\r\n": "boi\ngordo",
        "CAFÉ": "café",
        f"cafe{COMBINING_ACUTE}": f"cafe{COMBINING_ACUTE}",
        "  ": "",
        None: None,
    }
    check(parsing.normalize_name, cases)


def test_parse_date_requires_valid_iso_date_prefix(check):
    valid = [
        "2024-02-29",
        "2024-02-29 23:30:00-05:00",
        "2024-02-29T01:00",
        "2024-02-299",
    ]
    invalid = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "29/02/2024",
        " 2024-02-29",
        "0000-01-01",
        None,
    ]
    leap_day = date(2024, 2, 29)
    check(parsing.parse_date, dict.fromkeys(valid, leap_day) | dict.fromkeys(invalid))


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"431.50": 431.5, " +1.5 ": 1.5, "-2e2": -200.0, ".5": 0.5, "5.": 5.0}
    invalid = [
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1,5",
        "12d",
        "0x1p3",
        "1 2",
        "",
        None,
    ]
    check(parsing.parse_number, valid | dict.fromkeys(invalid))


def test_round_half_even_matches_numpy_on_ties(check):
    ties = (np.arange(-500, 500) + 0.5) / 1e4 + 125
    cases = dict(zip(ties.tolist(), np.round(ties, 4).tolist(), strict=True))
    check(
        lambda value: numbers.round_half_even(value, 4),
        cases | {1e308: 1e308},
        "DOUBLE",
    )


def test_to_decimal_rounds_half_away_from_zero(check):
    cases = {
        1.005: Decimal("1.01"),
        -0.125: Decimal("-0.13"),
        1e8: None,
        math.inf: None,
    }
    check(lambda value: numbers.to_decimal(value, PRICE_TYPE), cases, "DOUBLE")


def test_decimal_overflow_is_checked_after_rounding(check):
    cases = {
        99999999.994: False,
        99999999.995: True,
        -1e300: True,
        math.inf: False,
        None: False,
    }
    check(lambda value: numbers.overflows_decimal(value, PRICE_TYPE), cases, "DOUBLE")


def test_mean_price_is_rounded_only_once(spark):
    prices = spark.range(20_001).selectExpr(
        f"CAST(if(id < 10000, 0.01, 0) AS {PRICE_TYPE}) AS p"
    )
    assert prices.agg(numbers.mean_price("p")).first()[0] == Decimal("0.00")


def test_percent_change_from_zero_is_null_in_reports_and_zero_on_dashboard(check):
    check(
        lambda old: numbers.percent_change(lit(3.0), old),
        {0.0: None, -2.0: -250.0},
        "DOUBLE",
    )
    check(
        lambda old: numbers.percent_change_or_zero(lit(3.0), old),
        {0.0: 0.0, None: None},
        "DOUBLE",
    )


def test_negative_price_anomaly_label_takes_precedence(check):
    cases = {
        -1: "Preço negativo",
        4: "Abaixo 3-sigma",
        5: None,
        9: None,
        10: "Acima 3-sigma",
    }
    check(lambda price: labels.anomaly_label(price, lit(5), lit(9)), cases, "INT")


def test_labels_match_python_formatting(check):
    values = [0.125, 0.25, 2.675, -6.81, 1234567.5, -0.04]
    check(
        lambda value: labels.number_label(value, 2),
        {x: f"{x:.2f}" for x in values},
        "DOUBLE",
    )
    check(
        labels.percent_label, {x: f"{x:.1f}%" for x in values} | {None: None}, "DOUBLE"
    )
    check(labels.count_label, {7: "7", 1234567: "1,234,567"}, "BIGINT")
    check(labels.day_label, {date(2024, 3, 9): "09/03/2024"}, "DATE")


def test_subtract_years_uses_calendar_years():
    assert dates.subtract_years(date(2024, 6, 30), 1) == date(2023, 6, 30)
    assert dates.subtract_years(date(2024, 2, 29), 1) == date(2023, 2, 28)


def test_year_month_sorts_chronologically(check):
    check(
        dates.year_month, {date(2023, 12, 31): 202312, date(2024, 1, 1): 202401}, "DATE"
    )
