"""Tests for reports, using small price series with hand-calculated expected results."""

import pytest

from pricelake.plans import exploration
from tests.tables import day, write_prices


def test_histogram_bin_edges(spark, tmp_path):
    data_dir = write_prices(
        tmp_path, {"constant": [7, 7], "on edges": [0, 0.1, 0.29, 0.3, 3]}
    )
    bins = exploration.histogram_by_commodity(spark, data_dir).collect()
    assert len(bins) == 60
    assert {
        (row.commodity, row.bin): row.frequencia for row in bins if row.frequencia
    } == {
        ("constant", 16): 2,
        **{("on edges", bin_number): 1 for bin_number in (1, 2, 3, 4, 30)},
    }
    assert min(row.bin_low for row in bins if row.commodity == "constant") == 6.5


def test_sigma_clipping_removes_masked_outliers_iteratively(spark, tmp_path):
    data_dir = write_prices(tmp_path, {"soja": [10, 10.1] * 20 + [12, 30, 900]})
    (row,) = exploration.sigma_clipping(spark, data_dir).collect()
    assert (row.rounds, row.removed, row.kept, row.media) == (
        3,
        3,
        40,
        pytest.approx(10.05),
    )
