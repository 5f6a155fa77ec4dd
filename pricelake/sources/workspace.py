"""Temporary storage for the intermediate results of large multi-step jobs."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pricelake.runtime import get_shared_dir
from pricelake.sources.files import ScratchDirectory, write_parquet

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Temporary tables in the shared directory, deleted when the `with` block exits.

    A materialized step survives executor loss, so its shuffle files are no longer needed. Inside
    the block Spark cleans them up after every step, so the job needs only as much local disk as
    its largest step. Any DataFrame used after the block must be checkpointed first.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = ScratchDirectory(spark, get_shared_dir(spark))
        self._steps = count()

    def __enter__(self) -> Self:
        self._release_before = self._spark.conf.get(SHUFFLE_CLEANUP_KEY)
        self._spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_KEY, self._release_before)
        self._folder.discard()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back."""
        return write_parquet(df, f"{self._folder.path}/step-{next(self._steps)}")
