"""Tests that skewed keys are distributed across partitions and query plans scale to large inputs."""

import contextlib
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id
from pricelake.jobs.explore import explore
from pricelake.operators.components import with_connected_components
from pricelake.operators.joins import many_to_many_join, lookup_join
from pricelake.operators.moments import with_sigma_band
from pricelake.operators.ordering import number_rows, with_running_totals
from pricelake.operators.series import Series
from pricelake.plans import (
    dashboard,
    diversification,
)
from pricelake.runtime import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from pricelake.sources.star import Star
from tests.comparison import assert_same_rows, collect_tuples
from tests.tables import day, write_prices

NUM_ROWS = 3000


def make_skewed_facts(spark) -> DataFrame:
    """Build a fact table where half the rows have key 0 and a tenth have a null key."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id AS id_preco",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 100 END AS key",
        "DATE '2024-01-01' AS data_ref",
        "CAST(id % 97 AS DECIMAL(10,2)) AS preco",
    )


def max_hot_key_share(df: DataFrame) -> float:
    hot_key_rows = (
        df.withColumn("task", spark_partition_id()).where("key = 0").collect()
    )
    partition_ids = [row.task for row in hot_key_rows]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def get_explain_output(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(cramped, how):
    facts_df = make_skewed_facts(cramped)
    lookup_df = cramped.range(50).selectExpr("id AS key", "-id AS looked_up")
    salted_df = lookup_join(facts_df, lookup_df, ["key"], how, max_rows=50)
    assert_same_rows(
        collect_tuples(salted_df), collect_tuples(facts_df.join(lookup_df, "key", how))
    )


def test_many_to_many_join_returns_all_matches_and_distributes_hot_key(cramped):
    left_df = make_skewed_facts(cramped).where("id_preco < 400")
    right_df = cramped.range(20).selectExpr("id DIV 10 * 3 AS key", "id AS partner")
    joined_df = many_to_many_join(left_df, right_df, ["key"], max_rows=20)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(left_df.join(right_df, "key"))
    )
    assert max_hot_key_share(joined_df) < 0.5


def test_running_totals_accumulate_across_blocks(cramped):
    facts_df = make_skewed_facts(cramped).dropna()
    totals_df = with_running_totals(
        Series(facts_df, "key"), [desc("id_preco")], {"so_far": col("preco")}
    )
    totals_by_key, expected = {}, []
    for row in sorted(facts_df.collect(), reverse=True):
        totals_by_key[row.key] = totals_by_key.get(row.key, 0) + row.preco
        expected.append((row.id_preco, totals_by_key[row.key]))
    assert_same_rows(collect_tuples(totals_df.select("id_preco", "so_far")), expected)


def test_rows_are_numbered_without_gaps_across_partitions(cramped):
    numbered = number_rows(
        cramped.range(NUM_ROWS).orderBy(desc("id")), "position", start=2**40
    )
    assert numbered.size == NUM_ROWS and numbered.rows.rdd.getNumPartitions() > 1
    assert {row.id + row.position for row in numbered.rows.collect()} == {
        2**40 + NUM_ROWS - 1
    }


def test_chain_and_star_graphs_each_form_one_connected_component(either_session):
    chain = [f"c{i:03}" for i in random.Random(0).sample(range(200), 200)]
    spokes = [f"s{i:03}" for i in range(150)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("alone", "alone"),
    ]
    nodes_df = either_session.createDataFrame(
        zip([*chain, *spokes, "hub", "alone"]), "name STRING"
    )
    components_df = with_connected_components(
        nodes_df, "name", either_session.createDataFrame(edges, ["a", "b"])
    )
    assert sorted(
        collect_tuples(components_df.groupBy("group_name", "group_size").count())
    ) == [
        ("alone", 1, 1),
        ("c000", 200, 200),
        ("hub", 151, 151),
    ]


def test_sigma_band_keeps_precision_for_a_trillion_prices(spark):
    half_count = 5 * 10**11
    low_cents = 9_999_998
    high_cents = 10_000_000
    moments_df = spark.sql(
        f"SELECT {2 * half_count} AS n, {half_count * (low_cents + high_cents)}BD * 0.01 AS total, "
        f"{half_count * (low_cents**2 + high_cents**2)}BD * 0.0001 AS squares"
    )
    band = with_sigma_band(moments_df).first()
    assert (band.mean_cents, band.sd_cents) == (9_999_999, pytest.approx(1, abs=1e-11))


def test_correlation_matrix_uses_no_pandas_udfs(spark, awkward_dir):
    assert "Pandas" not in get_explain_output(
        diversification.correlation_matrix(spark, awkward_dir)
    )


def test_explore_job_scans_fact_table_five_times(spark, tmp_path):
    star = Star(spark, write_prices(tmp_path / "data", {"soja": [1, 2, 3, 10]}))
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    facts_df = star.facts.mapInArrow(count_scans, star.facts.schema)
    explore(Star.of(facts_df, star.commodities, star.regions), str(tmp_path))
    assert scan_count.value == 5


def test_latest_price_change_applies_window_limit_before_shuffle(spark, awkward_dir):
    assert "30, Partial" in get_explain_output(
        dashboard.latest_price_change(spark, awkward_dir)
    )


def test_scratch_path_uses_session_checkpoint_dir(spark, tmp_path):
    get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert new_scratch_path(session, "trial").startswith(f"{tmp_path}/trial-")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_error_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
