"""Tests for reading and writing raw CSV. The malformed files are synthetic test data."""

import csv
import io
import logging
import re

import pytest
from pyspark.sql import functions as F

from pricelake.jobs.collect import collect, collect_downloads
from pricelake.operators.cleaning import deduplicate_quotes
from pricelake.plans.ingestion import extract_snapshots
from pricelake.sources import files
from pricelake.sources.bar_files import flatten_bars, read_downloads
from tests.comparison import collect_tuples
from tests.tables import day


def test_ticker_is_parsed_from_download_filename(spark, tmp_path):
    (tmp_path / "Z S+1=F.csv").write_text(
        "Price,Close\nTicker,Z\nDate,\n2024-01-02,5\n"
    )
    (tmp_path / "broken.csv").write_bytes(bytes(range(256)))
    bars = flatten_bars(read_downloads(spark, str(tmp_path)))
    assert collect_tuples(bars.select("ticker", "line_no", "close_price")) == [
        ("Z S+1=F", 4, 5.0)
    ]
