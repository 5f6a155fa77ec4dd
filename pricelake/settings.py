"""Business constants and Spark tuning settings."""

import math
from datetime import date

from pyspark.sql import SparkSession

# Labels stored with the data: the futures market, the vendor of its bars, and the default source
# for facts whose feed does not specify one.
FUTURES_REGION = "Chicago / CBOT"
VENDOR_SOURCE = "Yahoo Finance / CBOT"
DEFAULT_SOURCE = "CEPEA"

# Futures the CLI collects when no catalog is provided, as (commodity, vendor ticker) pairs.
DEFAULT_CATALOG = (
    ("soja", "ZS=F"),
    ("milho", "ZC=F"),
    ("trigo", "ZW=F"),
    ("cafe", "KC=F"),
    ("algodao", "CT=F"),
    ("acucar", "SB=F"),
    ("boi_gordo", "LE=F"),
    ("cacau", "CC=F"),
)

# Reports and dry runs default to this date instead of reading the system clock, which keeps them
# reproducible. The CLI passes the current date.
DEFAULT_RUN_DATE = date(2024, 12, 20)

BROADCAST_ROWS_KEY = "spark.pricelake.broadcastRows"
GROUP_ROWS_KEY = "spark.pricelake.groupRows"
TASK_ROWS_KEY = "spark.pricelake.taskRows"


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task when sorting a large table."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def compute_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks needed to sort `num_rows` rows.

    The count is based on `get_rows_per_task`, rounded up to a multiple of the default parallelism.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(
        1, math.ceil(num_rows / (parallelism * get_rows_per_task(spark)))
    )
