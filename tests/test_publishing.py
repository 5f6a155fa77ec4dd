"""Tests for published outputs: the curated layer, analysis view, reports and database."""

import logging
from pathlib import Path

import pytest
from pricelake.jobs.explore import explore
from pricelake.jobs.staged import upsert_staged
from pricelake.jobs.views import AnalysisView
from pricelake.schemas import FACTS
from pricelake.sources.database import JDBC_CONF_PREFIX, Database, open_database
from pricelake.sources.star import Star
from pricelake.sources.table import Table
from pricelake.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_tuples
from tests.tables import day, write_prices


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seed_dir = write_prices(
        tmp_path / "stored", {"soja": [10] * 40, 'a, "b"': [1, None, 2]}
    )
    return Warehouse(spark, str(tmp_path / "warehouse")).copy_from(seed_dir)


def add_soja_fact(warehouse: Warehouse, ref_date: str) -> None:
    sql = f"SELECT 1L AS id_commodity, 2L AS id_regiao, DATE '{ref_date}' AS data_ref"
    warehouse.append(
        FACTS, warehouse.spark.sql(f"{sql}, CAST(20 AS DECIMAL(10,2)) AS preco")
    )


def test_view_shows_new_facts_only_after_refresh(spark, warehouse):
    view = AnalysisView(warehouse, "shared_view")
    add_soja_fact(warehouse, "2024-06-01")
    assert spark.table("shared_view").count() == view.rows.count() == 43
    view.refresh()
    assert spark.table("shared_view").count() == view.rows.count() == 44


def test_explore_writes_statistics_and_chart_data(spark, tmp_path, caplog):
    star = Star(
        spark, write_prices(tmp_path / "data", {"soja": [1, 2, 3, 10], "none": [None]})
    )
    with caplog.at_level(logging.INFO, "pricelake"):
        explore(star, str(tmp_path))

    (stats_file,) = tmp_path.glob("statistics.csv/*.csv")
    assert stats_file.read_text("utf-8").splitlines() == [
        "commodity,media,mediana,desvio_padrao,minimo,maximo,q1,q3",
        "none,,,,,,,",
        "soja,4.0,2.5,4.08,1.0,10.0,1.75,4.75",
    ]
    outputs = {
        path.stem: spark.read.parquet(str(path)) for path in tmp_path.glob("*.parquet")
    }
    assert collect_tuples(outputs["boxplots"]) == [
        ("soja", 1.75, 2.5, 4.75, 1.0, 4.75, 1)
    ]
    row_counts = {name: df.count() for name, df in outputs.items()}
    assert row_counts == {
        "boxplots": 1,
        "outliers": 1,
        "histograms": 30,
        "rescaled_prices": 5,
    }
    assert "Read 5 facts" in caplog.text and "Found 1 prices" in caplog.text


def test_retry_does_not_duplicate_rows_committed_by_failed_task(
    spark, warehouse, monkeypatch
):
    star = warehouse.read()
    original_missing = Database._missing

    def skip_existing_row_check_once(database, spec, df):
        if spec is FACTS:
            monkeypatch.setattr(Database, "_missing", original_missing)
        return df

    with open_database(spark) as database:
        database.send(FACTS, star.facts.where("id_preco <= 5"))
        monkeypatch.setattr(Database, "_missing", skip_existing_row_check_once)
        database.send_star(star)
        assert_same_rows(
            collect_tuples(database.read_view()), collect_tuples(star.view())
        )


def test_database_uses_session_config_and_hides_password_in_repr(spark):
    session = spark.newSession()
    assert Database.configured(session) is None
    # The URL and credentials are dummy values; no connection is opened.
    options = {
        "url": "jdbc:example:prices",
        "user": "u",
        "password": "made-up",
        "connections": "3",
    }
    for name, value in options.items():
        session.conf.set(JDBC_CONF_PREFIX + name, value)
    with open_database(session) as database:
        assert (database.url, database.connections) == ("jdbc:example:prices", 3)
        assert database.credentials == {"user": "u", "password": "made-up"}
        assert "made-up" not in repr(database)
