"""Test raw quote cleaning. The malformed values are synthetic test data."""

from datetime import date

import pytest
from pricelake.operators.cleaning import clean_quotes, get_rejected_rows
from pricelake.schemas import FEED_SCHEMAS
from tests.tables import day, make_raw_rows


@pytest.fixture
def raw(spark):
    return lambda rows: spark.createDataFrame(rows, FEED_SCHEMAS["raw_quotes"])


def series(commodity: str, prices: list) -> list[tuple]:
    return [
        (commodity, str(day(offset)), str(price)) for offset, price in enumerate(prices)
    ]


def test_normalizes_commodity_names(raw):
    rows = make_raw_rows(
        *((name, "2024-01-15", "125.30") for name in ("SOJA", "Soja", " soja"))
    )
    assert [row.commodity for row in clean_quotes(raw(rows)).collect()] == ["soja"]


def test_casts_columns_and_adds_futures_region(raw):
    (row,) = clean_quotes(
        raw(make_raw_rows(("milho", "2024-02-01", "431.50", "abc")))
    ).collect()
    assert tuple(row) == (
        "milho",
        "T",
        "Chicago / CBOT",
        day(31),
        431.5,
        None,
        False,
        "test",
    )


def test_rows_without_name_date_or_price_are_dropped(raw):
    rows = make_raw_rows(
        ("soja", "2024-01-15", None),
        (None, "2024-01-15", "1"),
        ("trigo", "NaT", "1"),
        ("milho", "2024-01-16", "431.50"),
    )
    assert [row.commodity for row in clean_quotes(raw(rows)).collect()] == ["milho"]


def test_deduplication_keeps_first_valid_row(raw):
    rows = make_raw_rows(
        *(("soja", "2024-01-15", price) for price in (None, "126.00", "125.30"))
    )
    assert [row.preco for row in clean_quotes(raw(rows)).collect()] == [126.0]


def test_deduplication_prefers_older_snapshot_even_if_ingested_later(raw):
    newer_rows = make_raw_rows(
        ("soja", "2024-01-15", "1"), snapshot=date(2024, 2, 2), first_seq=1
    )
    older_rows = make_raw_rows(
        ("soja", "2024-01-15", "2"), snapshot=date(2024, 2, 1), first_seq=9
    )
    assert [
        row.preco for row in clean_quotes(raw(newer_rows + older_rows)).collect()
    ] == [2.0]


def test_flags_outliers_that_overflow_when_squared(raw):
    rows = make_raw_rows(
        *series("huge", [100] * 20 + [1e200]), *series("hugest", [100] * 20 + [1.7e308])
    )
    assert sorted(
        row.preco for row in clean_quotes(raw(rows)).collect() if row.anomalia
    ) == [
        pytest.approx(1e200),
        1.7e308,
    ]


def test_flags_only_outliers_and_negative_prices(raw):
    rows = make_raw_rows(
        *series("spike", [100] * 20 + [99999]),
        *series("too short for a spike", [100] * 9 + [99999]),
        *series("just long enough", [100] * 10 + [1]),
        *series("exactly on the band", [100] * 17 + [100.01, 99.99]),
        *series("constant", [0.1] * 30),
        *series("one price", [5]),
        *series("negative", [-5]),
    )
    cleaned_rows = clean_quotes(raw(rows)).collect()
    flagged_prices = {
        row.commodity: row.preco for row in cleaned_rows if row.anomalia is not False
    }
    assert flagged_prices == {"spike": 99999, "just long enough": 1, "negative": -5}
    assert len(cleaned_rows) == len(rows)


def test_rejected_rows_report_first_matching_reason(raw):
    rows = make_raw_rows(
        (None, "bad", "bad"),
        ("a", "bad", "bad"),
        ("a", "2024-01-01", "bad"),
        ("a", "2024-01-01", "1"),
        ("A", "2024-01-01", "2"),
    )
    rejected_rows = get_rejected_rows(raw(rows)).orderBy("ingest_seq").collect()
    assert [row.reason for row in rejected_rows] == [
        "no_commodity",
        "bad_date",
        "bad_price",
        "duplicate",
    ]
    assert [row.kept_seq for row in rejected_rows] == [None, None, None, 4]
