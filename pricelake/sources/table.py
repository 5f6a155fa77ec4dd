"""A plain Parquet table with crash-safe writes, so an interrupted job can always be rerun.

Assumes a single writer at a time. The directory is readable by any Parquet reader.
"""

import math
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from pricelake.functions.dates import year_month
from pricelake.operators.joins import hash_join, lookup_join, unique_column_name
from pricelake.operators.ordering import number_rows
from pricelake.settings import compute_task_count, get_rows_per_task
from pricelake.sources import files

MONTH_PARTITION_COLUMN = "year_month"
BUCKET_PARTITION_COLUMN = "bucket"
NUM_BUCKETS = 16

MIN_ROWS_PER_WRITER = 4_000
MAX_ROWS_PER_WRITER = 4_000_000


def compute_writer_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of write tasks: one per core, subject to the rows-per-writer limits."""
    preferred_count = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_WRITER
    )
    return max(1, preferred_count, math.ceil(row_count / MAX_ROWS_PER_WRITER))


@dataclass(frozen=True)
class Table:
    """A table at `path`, whose files are sorted by `order`, a list of SQL expressions.

    `by_month` partitions it by the month of a date column, and `by_hash` by the hash bucket of a
    column. Writes can overwrite individual partitions, and reads support partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    by_month: str | None = None
    by_hash: str | None = None
    order: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def create(self) -> Self:
        """Create an empty table if it doesn't exist."""
        if not files.exists(self.spark, self.path):
            files.touch(self.spark, f"{self.path}/_SUCCESS")
        return self

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to `partitions`, such as the month 202403."""
        journal_path = self._unapplied_journal()
        if journal_path is None:
            return self._scan(self.path, partitions)
        journal_df = self._scan(journal_path, partitions)
        if not self._folder:
            return journal_df
        unchanged_df = self._scan(
            self.path, partitions, skipped=self.folders_of(journal_df)
        )
        return unchanged_df.unionByName(journal_df)

    def placed_rows(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Recover any interrupted write, then read rows with `data_file` and in-file `row_no`."""
        self._prepare()
        metadata_columns = [
            "_metadata.file_path AS data_file",
            "_metadata.row_index AS row_no",
        ]
        return self._scan(self.path, partitions).selectExpr("*", *metadata_columns)

    def folders_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        return (
            df.agg(collect_set(self._folder_number())).first()[0]
            if self._folder
            else None
        )

    def append(
        self, df: DataFrame, *, arranged: bool = False, size: int | None = None
    ) -> None:
        """Append rows. Set `arranged` to skip the shuffle if they are already clustered by date.

        `size` is the row count, used to limit how many rows each task has to sort.
        """
        self._prepare()
        self._write(df if arranged else self._arrange(df, size), "append")

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the whole table. Use only for tables that can be recomputed after a crash."""
        self._prepare()
        self._write(self._arrange(df), "overwrite", keep_other_folders=False)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose key isn't already in the table. `df` must be unique on `keys`."""
        self.append(
            _null_safe_anti_join(df, self.create().read(self.folders_of(df)), keys)
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. `df` must be unique on `keys`."""
        existing_df = self.create().read(self.folders_of(df))
        unchanged_df = _null_safe_anti_join(existing_df, df, keys, df.count())
        self.replace(unchanged_df.unionByName(df.select(*self.columns)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        Rows are staged in a journal directory first, so `df` may derive from the table itself. If
        the overwrite is interrupted, `read` serves the affected partitions from the journal and
        the next write replays it.
        """
        journal = self._write_journal(df)
        self._overwrite_from(journal.path)
        journal.discard()

    def compact(
        self, rows_per_file: int, partitions: Sequence[int] | None = None
    ) -> None:
        """Compact rows into full files with consecutive sort ranges, journaled like `replace`."""
        journal = self._write_journal(self.read(partitions))
        sorted_df = self._with_folder(self._scan(journal.path)).orderBy(
            *self._sort_order()
        )
        numbered_df = number_rows(sorted_df, "_place").rows
        offsets = numbered_df.groupBy(self._folder).agg(F.min("_place").alias("_first"))
        joined_df = lookup_join(
            numbered_df, offsets, [self._folder], max_rows=offsets.count()
        )
        # Only a partition's last file is partial, so files sharing a task split at the right rows.
        repartitioned_df = joined_df.repartition(
            self._folder, expr(f"(_place - _first) DIV {rows_per_file}")
        )
        self._write(repartitioned_df, "overwrite", rows_per_file=rows_per_file)
        journal.discard()

    @property
    def _journals(self) -> str:
        return f"{self.path}.journal"

    @property
    def _folder(self) -> str | None:
        return (
            MONTH_PARTITION_COLUMN
            if self.by_month
            else BUCKET_PARTITION_COLUMN if self.by_hash else None
        )

    def _folder_number(self) -> Column:
        if self.by_month:
            return year_month(self.by_month)
        return pmod(xxhash64(self.by_hash), lit(NUM_BUCKETS))

    def _with_folder(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self._folder, self._folder_number()) if self._folder else df
        )

    def _sort_order(self) -> list[Column]:
        return [
            expr(sort_expr) for sort_expr in (self._folder, *self.order) if sort_expr
        ]

    def _write_journal(self, df: DataFrame) -> files.ScratchDirectory:
        self._prepare()
        journal = files.ScratchDirectory(self.spark, self._journals)
        df.select(*self.columns).write.parquet(journal.path)
        return journal

    def _unapplied_journal(self) -> str | None:
        for journal_path in files.glob_paths(self.spark, f"{self._journals}/*"):
            is_applied = files.exists(self.spark, f"{journal_path}/_APPLIED")
            if not is_applied and files.is_complete(self.spark, journal_path):
                return journal_path
        return None

    def _prepare(self) -> None:
        """Validate the partition layout and replay any unapplied journal before a write."""
        # Once partition directories exist, Spark ignores data files in the table root.
        if self._folder and files.glob_paths(self.spark, f"{self.path}/*.parquet"):
            partition_type = "month" if self.by_month else "bucket"
            raise ValueError(
                f"{self.path} has files outside {partition_type} folders; write to a copy of it."
            )
        journal_path = self._unapplied_journal()
        if journal_path is not None:
            self._overwrite_from(journal_path)
            files.touch(self.spark, f"{journal_path}/_APPLIED")

    def _overwrite_from(self, journal_path: str) -> None:
        df = self._scan(journal_path)
        self._write(self._arrange(df, df.count()) if self._folder else df, "overwrite")

    def _arrange(self, df: DataFrame, size: int | None = None) -> DataFrame:
        """Repartition `df` to produce a few well-sized files. `size` is its row count, if known."""
        if not self._folder:
            return df.hint("rebalance")
        df = self._with_folder(df)
        if size is None:
            return df.hint("rebalance", self._folder)
        if size <= get_rows_per_task(self.spark):
            # Rebalancing would coalesce so few rows into one task that writes every file serially.
            return df.repartition(compute_writer_count(self.spark, size), self._folder)
        # The first column is a tiebreaker, so rows with equal sort keys can be split across tasks.
        task_count = compute_task_count(self.spark, size)
        return df.repartitionByRange(task_count, *self._sort_order(), self.columns[0])

    def _scan(
        self,
        path: str,
        partitions: Sequence[int] | None = None,
        skipped: Sequence[int] = (),
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(path)
        if partitions is not None or skipped:
            has_partition_column = self._folder in df.columns
            partition_value = (
                col(self._folder) if has_partition_column else self._folder_number()
            )
            if partitions is not None:
                df = df.where(partition_value.isin(list(partitions)))
            if skipped:
                df = df.where(~partition_value.isin(list(skipped)))
        return df.select(*self.columns)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        *,
        keep_other_folders: bool = True,
        rows_per_file: int = 0,
    ) -> None:
        df = self._with_folder(df.select(*self.columns))
        if self.order:
            df = df.sortWithinPartitions(*self._sort_order())
        (
            df.write.partitionBy([self._folder] if self._folder else [])
            .option(
                "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
            )
            .option("maxRecordsPerFile", rows_per_file)
            # Hadoop commits everything in its staging directory, including output left by a crashed
            # job. A random attempt id gives each write its own staging directory.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .parquet(self.path, mode=mode)
        )


def _null_safe_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_count: int | None = None,
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`, treating nulls as equal.

    Passing `right_count`, the row count of `right`, enables a hash join, which avoids a sort.
    """
    join_key = unique_column_name("_key", left)
    keyed_left = left.withColumn(join_key, struct(*keys))
    right_keys = right.select(struct(*keys).alias(join_key))
    if right_count is None:
        return keyed_left.join(right_keys, join_key, "anti").drop(join_key)
    return hash_join(
        keyed_left, right_keys, [join_key], "anti", max_rows=right_count
    ).drop(join_key)
