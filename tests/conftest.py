"""Spark session and input data fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from pricelake.session import build_session
from pricelake.settings import BROADCAST_ROWS_KEY, GROUP_ROWS_KEY
from tests.awkward import write_edge_case_tables

# Compilation and scheduling dominate runtime on tables this small, so minimize both.
TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    with build_session("local[*]", TEST_SETTINGS | catalog_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session that forces large-scale execution paths on small tables.

    Broadcast joins and partition coalescing are disabled, and groups of over 40 rows are split. It
    also uses a different time zone and ANSI mode, since results must not depend on either.
    """
    session = spark.newSession()
    for name, value in {
        BROADCAST_ROWS_KEY: "0",
        GROUP_ROWS_KEY: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
