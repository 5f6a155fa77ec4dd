"""Tests that per-task data volume during a load stays bounded as the warehouse grows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pricelake.jobs import views
from pricelake.jobs import staged as staging
from pricelake.operators import cleaning, joins
from pricelake.plans import loads
from pricelake.runtime import CHECKPOINT_DIR_KEY, get_shared_dir
from pricelake.schemas import FEED_SCHEMAS
from pricelake.settings import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from pricelake.sources.feeds import read_feed
from pricelake.sources.table import Table
from pricelake.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_tuples
from tests.tables import RUN_DATE, day, make_raw_rows, make_star_tables, write_tables
from tests.test_scaling import get_explain_output, make_skewed_facts

STORED_ROW_COUNT = 600


@pytest.fixture
def small_tasks(spark, tmp_path) -> SparkSession:
    """Return a session with 50-row sort tasks, no table broadcasts and `tmp_path` for scratch."""
    get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for name, value in {
        CHECKPOINT_DIR_KEY: tmp_path,
        TASK_ROWS_KEY: 50,
        BROADCAST_ROWS_KEY: 0,
    }.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture
def one_month(tmp_path) -> str:
    """Write one month of facts, plus one staged update and one staged insert."""
    facts = [(f"c{n // 30}", day(n % 30), 10, 1) for n in range(STORED_ROW_COUNT)]
    staged = [(n, RUN_DATE, 1, 1, day(n), 41.0, 1.0, "test") for n in (29, 30)]
    return write_tables(
        tmp_path / "data", **make_star_tables(facts), staged_facts=staged
    )


def assert_written_in_parts(scratch_dir: Path) -> None:
    fact_files = scratch_dir.glob("warehouse-*/fato_preco.parquet/*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in fact_files) <= 100


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def capture_input_plans(monkeypatch, target, name: str) -> list[str]:
    """Patch a function and return a list that collects the plans of its DataFrame arguments."""
    plans, original = [], getattr(target, name)

    def spy(*args):
        plans.extend(
            get_explain_output(arg) for arg in args if isinstance(arg, DataFrame)
        )
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return plans


def test_bitmap_key_lookup_matches_semi_and_anti_joins(cramped):
    key_exprs = [
        "nullif(id % 3, 0) AS key",
        "date_from_unix_date(int(id DIV 3)) AS dated",
    ]
    incoming = cramped.range(-600, 600).selectExpr(*key_exprs)
    stored = cramped.range(-600, 600, 5).selectExpr(*key_exprs)
    existing = joins.find_existing_keys(stored.union(stored), incoming, max_rows=1200)
    assert "partial_bit_or" in get_explain_output(existing)
    matched, unmatched = (
        incoming.join(stored, incoming.columns, how) for how in ("semi", "anti")
    )
    assert_same_rows(collect_tuples(existing), collect_tuples(matched.distinct()))
    missing = joins.filter_by_date_bitmap(
        incoming, stored, incoming.columns, present=False
    )
    assert_same_rows(collect_tuples(missing), collect_tuples(unmatched))


def test_curated_refresh_splits_large_month_across_tasks(
    small_tasks, one_month, tmp_path
):
    refreshed = loads.curated_incremental_refresh(small_tasks, one_month)
    assert collect_tuples(refreshed.select("commodity", "preco_medio")) == [("c0", 11)]
    assert_written_in_parts(tmp_path)


def test_staged_load_splits_large_month_across_tasks(small_tasks, one_month, tmp_path):
    outcomes = loads.load_staged_facts(small_tasks, one_month).select(
        "stage_id", "outcome"
    )
    assert dict(outcomes.collect()) == {29: "already_stored", 30: "inserted"}
    assert_written_in_parts(tmp_path)


def test_large_batch_is_classified_and_assigned_ids_in_bounded_tasks(
    small_tasks, tmp_path
):
    # As on a cluster, the batch is too large to broadcast, but one row per task fits the limit.
    small_tasks.conf.set(BROADCAST_ROWS_KEY, "100")
    facts = [(f"c{n}", day(0), 10, 1) for n in range(20)]
    staged = [
        (n, RUN_DATE, n % 20 + 1, 1, day(n // 20 % 30), 1.0, 1.0, "test")
        for n in range(700)
    ]
    data_dir = write_tables(
        tmp_path / "data", **make_star_tables(facts), staged_facts=staged * 2
    )
    warehouse = loads.create_scratch_warehouse(small_tasks).copy_from(data_dir)
    outcomes = staging.load_staged(
        warehouse, read_feed(small_tasks, data_dir, "staged_facts")
    )
    counts = dict(outcomes.groupBy("outcome").count().collect())
    assert counts == {"already_stored": 40, "inserted": 580, "duplicate": 80}
    assert sorted(row.id_preco for row in warehouse.facts.read().collect()) == [
        *range(1, 601)
    ]
    assert max_partition_size(outcomes) <= 100
    assert_written_in_parts(tmp_path)


def test_view_refresh_splits_large_month_across_tasks(small_tasks, one_month, tmp_path):
    changed = loads.view_refresh_after_load(small_tasks, one_month).where(
        "rows_after > rows_before"
    )
    assert collect_tuples(changed) == [("c0", 30, 31, day(29), day(30))]
    assert_written_in_parts(tmp_path)


def test_view_joins_dimensions_without_sorting(cramped, one_month, monkeypatch):
    plans = capture_input_plans(monkeypatch, views, "write_parquet")
    view = views.AnalysisView(Warehouse(cramped, one_month))
    counts = view.rows.groupBy("commodity").count()
    assert dict(counts.collect()) == {f"c{n}": 30 for n in range(20)}
    assert "ShuffledHashJoin" in plans[0] and "Sort" not in plans[0]


def test_detects_hot_keys_without_counting_every_key(cramped):
    assert dict(
        joins.estimate_hot_key_sizes(make_skewed_facts(cramped), ["key"]).collect()
    ) == {0: 1500, None: 300}


def test_curated_corrections_split_large_month_across_tasks(
    small_tasks, one_month, tmp_path
):
    changed = loads.curated_after_corrections(small_tasks, one_month)
    assert collect_tuples(changed.select("preco_medio", "outcome")) == [(12, "updated")]
    assert_written_in_parts(tmp_path)


def test_upsert_splits_large_month_across_tasks(small_tasks, one_month, tmp_path):
    outcomes = (
        loads.upsert_revised_facts(small_tasks, one_month).groupBy("outcome").count()
    )
    assert dict(outcomes.collect()) == {
        "unchanged": STORED_ROW_COUNT - 1,
        "updated": 1,
        "inserted": 1,
    }
    assert_written_in_parts(tmp_path)


def test_upsert_joins_existing_facts_without_sorting(
    small_tasks, one_month, monkeypatch
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = capture_input_plans(monkeypatch, staging, "checkpoint")
    facts = loads.upsert_revised_facts(small_tasks, one_month)
    assert plans and "SortMergeJoin" not in "".join(plans)
    assert "SortMergeJoin LeftOuter" not in get_explain_output(facts)
    changed = facts.where("preco = 41").select("outcome", "stored_id", "data_ref")
    assert sorted(collect_tuples(changed)) == [
        ("inserted", None, day(30)),
        ("updated", 30, day(29)),
    ]


def test_etl_run_writes_compressed_snapshots(small_tasks, tmp_path):
    raw = make_raw_rows(("soja", "2024-01-02", "1"), ("soja", "2024-01-02", "2"))
    facts = loads.etl_run(small_tasks, write_tables(tmp_path / "data", raw_quotes=raw))
    assert collect_tuples(facts.select("commodity", "preco")) == [("soja", 1)]
    assert {file.suffix for file in tmp_path.glob("raw-*/*/*/*/part-*.csv*")} == {
        ".snappy"
    }


def test_cleaning_uses_one_shuffle_followed_by_one_sort(small_tasks):
    raw = make_raw_rows(*((f"c{n % 100}", "2024-01-02", str(n)) for n in range(1000)))
    counts = cleaning.with_delivery_counts(
        small_tasks.createDataFrame(raw, FEED_SCHEMAS["raw_quotes"])
    )
    after_shuffle, before_shuffle = (
        get_explain_output(counts).partition("\n\n")[0].split("Exchange")
    )
    assert after_shuffle.count("Sort (") == 1 and "Sort" not in before_shuffle
    assert counts.rdd.getNumPartitions() >= 20
    assert sorted(collect_tuples(counts.select("preco", "deliveries"))) == [
        (n, 10) for n in range(100)
    ]
