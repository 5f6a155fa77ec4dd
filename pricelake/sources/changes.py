"""Write-ahead change log for the fact table, so loads and refreshes avoid full table scans.

Before facts are written, their (commodity, month) pairs are recorded as the next log entry.
Afterwards an empty marker file flags the entry as applied. Its name includes the max id so far.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricelake.functions.dates import month_start
from pricelake.schemas import FACTS
from pricelake.sources import files

COMMODITY_MONTH_KEYS = ["id_commodity", "mes"]
COMMODITY_MONTH_SCHEMA = "id_commodity BIGINT, mes DATE"


class HighWaterMark(NamedTuple):
    """A fully applied log entry and the fact table's max id after it."""

    entry: int
    highest_id: int


@dataclass(frozen=True)
class ChangeLog:
    """Change log for the warehouse at `location`."""

    spark: SparkSession
    location: str

    def announce(self, facts: DataFrame) -> int:
        """Log the (commodity, month) pairs of a pending write and return the entry number."""
        entry = self.last_entry() + 1
        commodity_months = facts.select(
            "id_commodity", month_start("data_ref").alias("mes")
        ).distinct()
        commodity_months.write.parquet(f"{self._path}/cells/{entry}")
        return entry

    def mark(self, entry: int, highest_id: int) -> None:
        """Record a high-water mark: this entry and all earlier ones get no further writes."""
        files.touch(self.spark, f"{self._path}/applied/{entry}_{highest_id}")

    def last_entry(self) -> int:
        """Return the latest entry number, applied or not, or 0 if the log is empty."""
        return max(
            map(int, files.list_dir(self.spark, f"{self._path}/cells")), default=0
        )

    def last_mark(self) -> HighWaterMark | None:
        """Return the latest high-water mark, or None if no job has written to the table."""
        marker_names = files.list_dir(self.spark, f"{self._path}/applied")
        return max(
            (HighWaterMark(*map(int, name.split("_"))) for name in marker_names),
            default=None,
        )

    def cells_after(self, entry: int) -> DataFrame:
        """Return (commodity, month) pairs logged after `entry`, including by interrupted writes."""
        entry_paths = (
            f"{self._path}/cells/{n}" for n in range(entry + 1, self.last_entry() + 1)
        )
        complete_paths = [
            path for path in entry_paths if files.is_complete(self.spark, path)
        ]
        return (
            self.spark.read.schema(COMMODITY_MONTH_SCHEMA)
            .parquet(*complete_paths)
            .distinct()
        )

    @property
    def _path(self) -> str:
        return f"{self.location}/{FACTS.name}.changes"
