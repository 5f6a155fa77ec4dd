"""Tests that streaming jobs are idempotent: output is correct even if each batch is processed twice."""

import re
from pathlib import Path

import pytest
from pricelake.schemas import FEED_SCHEMAS
from pricelake.streaming import facts, quotes, replays_sql
from pricelake.streaming.quotes import collect_bars
from tests.tables import day, make_raw_rows

REPLAY_NAMES = [
    name.lower() for name in vars(replays_sql) if name.startswith("STREAM_")
]


def test_upsert_skips_duplicate_quotes_and_appends_without_rewriting_files(
    spark, tmp_path
):
    table = quotes.processed_table(spark, str(tmp_path))

    def upsert_and_list_files(*rows: tuple, first_seq: int) -> set[Path]:
        raw_df = spark.createDataFrame(
            make_raw_rows(*rows, first_seq=first_seq), FEED_SCHEMAS["raw_quotes"]
        )
        quotes.upsert_quotes(table, raw_df)
        return set(Path(table.path).rglob("*.parquet"))

    initial_files = upsert_and_list_files(("soja", "2024-01-02", "1"), first_seq=1)
    assert (
        upsert_and_list_files(("soja", "2024-01-02", "2"), first_seq=2) == initial_files
    )
    assert (
        upsert_and_list_files(("soja", "2024-01-03", "3"), first_seq=3) > initial_files
    )
