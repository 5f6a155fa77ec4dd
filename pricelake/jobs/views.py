"""The analysis view, materialized once from the warehouse and shared by many queries."""

from pyspark.sql import DataFrame

from pricelake.runtime import get_shared_dir
from pricelake.sources.files import ScratchDirectory, write_parquet
from pricelake.sources.warehouse import Warehouse


class AnalysisView:
    """Materialized view of all facts with their commodity name and ticker, as of the last refresh.

    The rows are written to the shared directory instead of being cached. Spark would recompute a
    cache from the changed files after a load or executor loss, exposing new facts before a refresh.
    """

    def __init__(self, warehouse: Warehouse, name: str = "precos") -> None:
        self.warehouse = warehouse
        self.name = name
        self._folder, self.rows = self._take_reading()

    def refresh(self) -> None:
        """Rebuild the view from the warehouse. Invalidates DataFrames built on the previous `rows`."""
        previous_dir = self._folder
        self._folder, self.rows = self._take_reading()
        previous_dir.discard()

    def _take_reading(self) -> tuple[ScratchDirectory, DataFrame]:
        spark = self.warehouse.spark
        scratch_dir = ScratchDirectory(spark, get_shared_dir(spark))
        df = write_parquet(self.warehouse.read().view(), scratch_dir.path)
        df.createOrReplaceTempView(self.name)
        return scratch_dir, df
