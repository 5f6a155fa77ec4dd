"""Tests for table storage and recovery from interrupted writes."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from pricelake.operators.cleaning import deduplicate_quotes
from pricelake.sources.table import Table, compute_writer_count
from tests.tables import day

SCHEMA = "key STRING, dated DATE, value INT"
JANUARY, FEBRUARY = day(0), day(40)


@pytest.fixture(params=["dated", None], ids=["by month", "flat"])
def table(request, spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), SCHEMA, request.param).create()
    table.append(
        make_df(table, ("a", JANUARY, 1), (None, JANUARY, 2), ("b", FEBRUARY, 3))
    )
    return table


def make_df(table: Table, *rows: tuple):
    return table.spark.createDataFrame(list(rows), SCHEMA)


def values(table: Table) -> list[int]:
    return sorted(row.value for row in table.read().collect())


def test_insert_and_upsert_use_null_safe_key_matching(table):
    table.insert_missing(
        make_df(table, (None, JANUARY, 20), ("c", JANUARY, 4)), ["key"]
    )
    assert values(table) == [1, 2, 3, 4]
    table.upsert(make_df(table, (None, JANUARY, 20), ("d", JANUARY, 5)), ["key"])
    assert values(table) == [1, 3, 4, 5, 20]
    assert not list(Path(f"{table.path}.journal").iterdir())


def test_failed_write_leaves_table_unchanged(table):
    failing_df = make_df(table, ("a", JANUARY, 9)).withColumn(
        "value", raise_error("lost").cast("int")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert values(table) == [1, 2, 3]


def test_stale_temp_files_from_crashed_append_are_not_read_or_committed(table):
    stale_dir = Path(
        table.path, "_temporary", "0", "task_202401010000000000_0001_m_000000"
    )
    stale_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(table.path).rglob("part-*.parquet")), stale_dir / "part-stale.parquet"
    )
    assert values(table) == [1, 2, 3]
    table.append(make_df(table, ("c", JANUARY, 4)))
    assert values(table) == [1, 2, 3, 4]


def test_interrupted_overwrite_recovers_without_data_loss(table, monkeypatch):
    def corrupt_files_and_raise(self, journal):
        for file in Path(self.path).glob(
            "*202401/part-*" if self.by_month else "part-*"
        ):
            file.write_text("cut short for the test")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite_from", corrupt_files_and_raise)
        table.upsert(make_df(table, ("a", JANUARY, 10)), ["key"])

    assert values(table) == [2, 3, 10]
    table.upsert(make_df(table, ("c", JANUARY, 4)), ["key"])
    assert values(table) == [2, 3, 4, 10]
    assert table.spark.read.parquet(table.path).count() == 4


def test_partitioned_append_rejects_table_with_unpartitioned_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, by_month="dated")
    make_df(table, ("a", JANUARY, 1), ("b", FEBRUARY, 2)).write.parquet(table.path)
    with pytest.raises(ValueError, match="outside month folders"):
        table.append(make_df(table, ("c", JANUARY, 3)))
    assert [row.value for row in table.read([202402]).collect()] == [2]


def test_writer_count_scales_with_row_count(spark):
    assert compute_writer_count(spark, 0) == 1
    assert compute_writer_count(spark, 4 * 10**12) == 10**6
