"""A DataFrame grouped into series by key, with size statistics for handling skew."""

from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from pricelake.operators.joins import lookup_join, repartition_by_size
from pricelake.runtime import checkpoint
from pricelake.settings import get_max_group_rows, compute_task_count


class _SeriesSizeStats:
    """Row counts per series, computed lazily in a single scan of the key columns."""

    def __init__(self, sizes: DataFrame, dense_threshold: int | None = None) -> None:
        self.sizes = sizes
        self.is_dense = col("count") > (
            dense_threshold or get_max_group_rows(sizes.sparkSession)
        )

    @cached_property
    def totals(self) -> Row:
        totals_df = self.sizes.agg(
            F.count("*").alias("series"),
            count_if(self.is_dense).alias("dense"),
            F.sum("count").alias("rows"),
            F.sum(when(self.is_dense, col("count"))).alias("dense_rows"),
        )
        return totals_df.first()

    @cached_property
    def dense_sizes(self) -> DataFrame:
        return checkpoint(self.sizes.where(self.is_dense))


class Series:
    """A DataFrame and the non-null key columns that group it into series.

    Regular series have one row per trading day and fit easily into a task. A commodity quoted in
    every region may not: a series with more rows than `spark.pricelake.groupRows` is called dense,
    and operators distribute it across multiple tasks.

    Pass `at_most` if an upper bound on the number of series is known, to avoid counting them.
    """

    def __init__(self, df: DataFrame, *keys: str, at_most: int | None = None) -> None:
        self.rows = df
        self.keys = list(keys)
        self._at_most = at_most
        self._labels: DataFrame | None = None
        self._census = _SeriesSizeStats(df.groupBy(*keys).count())

    def derive(self, df: DataFrame) -> Self:
        """Return a copy backed by a projection, subset or aggregate, reusing the size statistics."""
        derived = copy(self)
        derived.rows = df
        return derived

    def where(self, condition: Column) -> Self:
        """Return a copy filtered by `condition`."""
        return self.derive(self.rows.where(condition))

    def select(self, *columns: Column | str) -> Self:
        """Return a copy with only the key columns and `columns`."""
        return self.derive(self.rows.select(*self.keys, *columns))

    def labelled(self, labels_df: DataFrame, at_most: int) -> Self:
        """Return a copy whose `attach` also joins `labels_df`, dropping unlabelled series.

        The labels (up to `at_most` rows) are joined to the summary to avoid joining the rows twice.
        """
        derived = copy(self)
        derived._labels, derived._at_most = labels_df, at_most
        return derived

    def measured(self, summary_df: DataFrame) -> Self:
        """Return a copy that reads series sizes from a stored summary's `count`, avoiding a scan."""
        derived = copy(self)
        derived._census = _SeriesSizeStats(summary_df.select(*self.keys, "count"))
        return derived

    def dense_above(self, threshold: int) -> Self:
        """Return a copy that also treats series with more than `threshold` rows as dense."""
        derived = copy(self)
        derived._census = _SeriesSizeStats(
            self._census.sizes,
            min(threshold, get_max_group_rows(self.rows.sparkSession)),
        )
        return derived

    def size(self) -> int:
        """Return the total row count recorded in the size statistics."""
        return self._census.totals.rows or 0

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by series key, scaling with the row count. `df` must have no dense series."""
        return df.repartition(
            compute_task_count(df.sparkSession, self.size()), *self.keys
        )

    def scatter(self, dense_df: DataFrame, *columns: str) -> DataFrame:
        """Repartition `dense_df` by `columns` into partitions of bounded size."""
        return repartition_by_size(
            dense_df, self._census.totals.dense_rows or 0, *columns
        )

    def count(self) -> int:
        """Return an upper bound on the number of series."""
        return self._census.totals.series if self._at_most is None else self._at_most

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per series."""
        return self.rows.groupBy(*self.keys).agg(*aggregates)

    def attach(self, summary_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its series' row in `summary_df`."""
        if self._labels is not None:
            summary_df = summary_df.join(self._labels, self.keys)
        return lookup_join(
            self.rows,
            summary_df,
            self.keys,
            how,
            max_rows=self.count(),
            sizes=self._census.sizes,
        )

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Split the rows into (regular, dense) DataFrames. The latter is None if no series is dense."""
        size_stats = self._census
        if not size_stats.totals.dense:
            return self.rows, None
        dense_sizes = size_stats.dense_sizes
        dense_count = size_stats.totals.dense
        return tuple(
            lookup_join(
                self.rows,
                dense_sizes.drop("count"),
                self.keys,
                how,
                max_rows=dense_count,
                sizes=dense_sizes,
            )
            for how in ("anti", "semi")
        )
