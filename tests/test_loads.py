"""Tests for warehouse loads: idempotency, failure recovery, ID assignment and constraints."""

import math
import uuid
from pathlib import Path

import pytest

from pricelake.jobs.backfill import backfill
from pricelake.jobs.compact import compact_facts
from pricelake.jobs.staged import load_staged, get_quarantine_table, upsert_staged
from pricelake.operators.cleaning import deduplicate_quotes
from pricelake.plans.loads import compact_fact_table, load_dim_region
from pricelake.schemas import COMMODITIES, FACTS, FEED_SCHEMAS
from pricelake.sources.table import Table
from pricelake.sources.warehouse import TABLE_SPECS, Warehouse
from tests.comparison import assert_same_rows, query_rows, collect_tuples
from tests.tables import (
    RUN_DATE,
    day,
    to_decimal,
    make_raw_rows,
    write_prices,
    write_tables,
)

QUOTES = make_raw_rows(
    ("Soja", "2024-01-01", "99"),
    ("soja", "2024-01-03", "12.005"),
    ("milho", "2024-01-03", "4"),
    ("milho", "2024-02-03", "5"),
    ("milho", "2024-02-04", "1e9"),
    ("x" * 51, "2024-01-03", "1"),
)


@pytest.fixture
def new_warehouse(spark, tmp_path):
    """Return a factory for warehouses seeded with soja (ID 1) at 10 and 11 on Jan 1-2, 2024."""
    seed_dir = write_prices(tmp_path / "stored", {"soja": [10, 11]})
    return lambda: Warehouse(spark, str(tmp_path / uuid.uuid4().hex)).copy_from(
        seed_dir
    )


@pytest.fixture
def warehouse(new_warehouse) -> Warehouse:
    return new_warehouse()


def contents(warehouse: Warehouse) -> list[list[tuple]]:
    return [
        collect_tuples(warehouse.table(spec).read().orderBy(spec.id_column))
        for spec in TABLE_SPECS
    ]


def get_prices_by_id(warehouse: Warehouse) -> dict:
    return dict(warehouse.facts.read().select("id_preco", "preco").collect())


def staged(spark, *rows: tuple):
    """Build a staged futures market batch from (stage ID, commodity ID, day offset, price)."""
    records = [
        (stage_id, RUN_DATE, commodity_id, 1, day(offset), price, 100.0, "test")
        for stage_id, commodity_id, offset, price in rows
    ]
    return spark.createDataFrame(records, FEED_SCHEMAS["staged_facts"])


def test_backfill_counts_are_correct_after_failed_ledger_write(
    spark, warehouse, monkeypatch
):
    rows = [
        *make_raw_rows(
            ("a", "2024-01-01", "1"), ("a", "2024-01-02", "1e9"), snapshot=day(10)
        ),
        *make_raw_rows(("a", "2024-01-02", "2"), snapshot=day(20), first_seq=3),
        *make_raw_rows(("a", "2024-01-03", "3"), snapshot=day(20), first_seq=4),
        *make_raw_rows(
            ("a", "2024-01-04", "4"), ("a", "bad", "5"), snapshot=day(30), first_seq=5
        ),
    ]
    raw = spark.createDataFrame(rows, FEED_SCHEMAS["raw_quotes"])
    original_append = Table.append

    def fail_on_second_ledger_row(table, *args, **kwargs):
        if "ledger" in Path(table.path).name and not table.read().isEmpty():
            raise InterruptedError
        original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_second_ledger_row)
        backfill(warehouse, raw, snapshots_per_commit=1)
    assert warehouse.facts.read().count() == 4

    expected_ledger = [
        (day(10), 2, 2, 2, 1, 3),
        (day(20), 2, 2, 1, 1, 4),
        (day(30), 2, 1, 1, 1, 5),
    ]
    for _ in range(2):
        assert sorted(collect_tuples(backfill(warehouse, raw))) == expected_ledger
        assert get_prices_by_id(warehouse) == {1: 10, 2: 11, 3: 1, 4: 3, 5: 4}


def test_staged_load_is_idempotent(spark, warehouse):
    batch = staged(
        spark, (1, 1, 0, 7.0), (2, 1, 5, 1.005), (3, 1, 5, 8.0), (4, 404, 5, 9.0)
    )

    def run_load():
        return [
            row.outcome
            for row in load_staged(warehouse, batch).orderBy("stage_id").collect()
        ]

    assert run_load() == ["already_stored", "inserted", "duplicate", "rejected"]
    assert run_load() == ["already_stored"] * 3 + ["rejected"]
    assert get_prices_by_id(warehouse) == {1: 10, 2: 11, 3: to_decimal(1.01)}
    quarantine = get_quarantine_table(warehouse).read()
    assert collect_tuples(quarantine.select("stage_id", "reason")) == [
        (4, "unknown_commodity")
    ]


def test_upsert_preserves_ids_and_is_idempotent(spark, warehouse):
    batch = staged(
        spark, (1, 1, 0, 7.0), (2, 1, 0, None), (3, 1, 1, 11.0), (4, 1, 50, 9.0)
    )
    assert dict(upsert_staged(warehouse, batch).collect()) == {
        1: "updated",
        3: "inserted",
    }
    assert upsert_staged(warehouse, batch).isEmpty()
    assert get_prices_by_id(warehouse) == {1: None, 2: 11, 3: 9}


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (["a", "a"], "key is repeated"),
        ([None], "nome is missing"),
        (["x" * 51], "too long"),
    ],
)
def test_append_rejects_constraint_violations_before_writing(
    spark, tmp_path, names, complaint
):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    df = spark.createDataFrame([(name,) for name in ["fine", *names]], "nome STRING")
    with pytest.raises(Exception, match=complaint):
        warehouse.append(COMMODITIES, df)
    assert warehouse.read().commodities.isEmpty()


def test_omitted_source_uses_default_and_explicit_null_is_preserved(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    key_sql = "1L AS id_commodity, 1L AS id_regiao"
    warehouse.append(
        FACTS, spark.sql(f"SELECT {key_sql}, DATE '2024-01-01' AS data_ref")
    )
    warehouse.append(
        FACTS,
        spark.sql(
            f"SELECT {key_sql}, DATE '2024-02-01' AS data_ref, string(NULL) AS fonte"
        ),
    )

    warehouse.declare("declared")
    spark.sql(
        "INSERT INTO declared.fato_preco (id_preco, data_ref, year_month) "
        "VALUES (3, DATE '2024-03-01', 202403)"
    )
    sources = spark.sql("SELECT fonte FROM declared.fato_preco ORDER BY id_preco")
    assert [row.fonte for row in sources.collect()] == ["CEPEA", None, "CEPEA"]
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO declared.dim_regiao VALUES (1, 'a', 'ABC')")

    spark.sql("DROP DATABASE declared CASCADE")
    assert warehouse.facts.read().count() == 3


def test_load_reads_only_affected_partitions(spark, warehouse):
    # Corrupt the January partition so that any attempt to read it fails.
    for file in Path(warehouse.facts.path).glob("*202401/*.parquet"):
        file.write_text("not Parquet")
    for offset in (70, 71):
        load_staged(warehouse, staged(spark, (offset, 1, offset, 7.0)))
    assert sorted(row.id_preco for row in warehouse.facts.read([202403]).collect()) == [
        3,
        4,
    ]


def test_futures_market_is_added_to_region_dimension(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, dim_regiao=[(7, "Sorriso", "MT")], raw_quotes=QUOTES
    )
    assert sorted(collect_tuples(load_dim_region(spark, data_dir))) == [
        ("Chicago / CBOT", 8, None, True),
        ("Sorriso", 7, "MT", False),
    ]


def assert_compact(rows: list, rows_per_file: int) -> None:
    """Assert that each month has the fewest possible files, sorted and with disjoint key ranges."""
    months = {}
    for row in sorted(rows, key=lambda row: row.row_no):
        keys = months.setdefault(row.data_ref.replace(day=1), {}).setdefault(
            row.data_file, []
        )
        assert row.row_no == len(keys)
        keys.append(
            (row.id_commodity is None, row.id_commodity or 0, -row.data_ref.toordinal())
        )
    for files in months.values():
        all_keys = [key for keys in sorted(files.values()) for key in keys]
        assert all_keys == sorted(all_keys) and len(files) == math.ceil(
            len(all_keys) / rows_per_file
        )


def test_compaction_preserves_all_facts(spark, awkward_dir):
    rows = compact_fact_table(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows], query_rows(awkward_dir, "FROM fato_preco")
    )
    assert_compact(rows, 100_000)


def test_interrupted_compaction_preserves_data_and_allows_later_loads(
    cramped, tmp_path, monkeypatch
):
    seed_dir = write_prices(tmp_path / "stored", {name: [1] * 40 for name in "abc"})
    warehouse = Warehouse(cramped, str(tmp_path / "star")).copy_from(seed_dir)
    before = contents(warehouse)

    def corrupt_files_and_fail(table, *args, **kwargs):
        for file in Path(table.path).glob("*/part-*"):
            file.write_text("cut short for the test")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", corrupt_files_and_fail)
        compact_facts(warehouse)
    assert contents(warehouse) == before

    report = compact_facts(warehouse, rows_per_file=10)
    assert collect_tuples(report) == [(day(0), 1, 93, 10, 93), (day(31), 1, 27, 3, 27)]
    assert_compact(warehouse.facts.placed_rows().collect(), 10)
    assert contents(warehouse) == before
    load_staged(warehouse, staged(cramped, (1, 1, 0, 7.0), (2, 1, 45, 7.0)))
    assert (
        get_prices_by_id(warehouse)[121] == 7 and warehouse.facts.read().count() == 121
    )
