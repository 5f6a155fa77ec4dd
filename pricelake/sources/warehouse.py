"""Load data into the star schema.

Loads are insert-only and skip existing rows, so they are idempotent and an interrupted job can
simply be rerun. Assumes a single writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.dates import year_month
from pricelake.operators.constraints import enforce_constraints, with_defaults
from pricelake.operators.joins import filter_by_date_bitmap
from pricelake.operators.ordering import NumberedRows, number_rows
from pricelake.runtime import run_concurrently
from pricelake.schemas import COMMODITIES, FACTS, REGIONS, TableSpec
from pricelake.settings import compute_task_count, get_rows_per_task
from pricelake.sources import files
from pricelake.sources.changes import ChangeLog
from pricelake.sources.star import Star, warehouse_table
from pricelake.sources.table import MONTH_PARTITION_COLUMN, Table

TABLE_SPECS = (COMMODITIES, REGIONS, FACTS)


class Warehouse:
    """The two dimensions, the price fact table and their quarantine tables, under one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.facts = self.table(FACTS)
        self.changes = ChangeLog(spark, location)

    def table(self, spec: TableSpec) -> Table:
        return warehouse_table(self.spark, self.location, spec)

    def read(self) -> Star:
        """Return a new snapshot of the star schema."""
        return Star(self.spark, self.location)

    def create(self) -> Self:
        """Create any missing tables as empty tables."""
        for spec in TABLE_SPECS:
            self.table(spec).create()
        return self

    def copy_from(
        self, location: str, specs: Sequence[TableSpec] = TABLE_SPECS
    ) -> Self:
        """Copy the tables at another location into this new warehouse, preserving their ids."""

        def copy_table(spec: TableSpec) -> None:
            source_df = warehouse_table(self.spark, location, spec).read()
            self.table(spec).append(
                source_df, size=source_df.count() if spec is FACTS else None
            )
            if spec is FACTS:
                self.changes.mark(0, _get_max_id(self.facts.read(), FACTS))

        run_concurrently(self.spark, *(partial(copy_table, spec) for spec in specs))
        return self

    def declare(self, database: str) -> Self:
        """Register the tables in the Spark catalog for SQL users, with column lengths and defaults.

        The warehouse records the database name so that later writes refresh its tables. The tables
        are external: dropping them, or the database, doesn't delete their files.
        """
        self.create()
        files.touch(self.spark, f"{self.location}/declared_in/{database}")
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            {"name": database, "path": f"{self.location}/catalog"},
        )
        for spec in TABLE_SPECS:
            table = self.table(spec)
            table_name = f"{database}.{spec.name}"
            partition_clause = (
                f"PARTITIONED BY ({MONTH_PARTITION_COLUMN} INT)"
                if table.by_month
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({spec.declaration}) "
                f"USING parquet {partition_clause} LOCATION :path",
                {"name": table_name, "path": table.path},
            )
        self.update_catalog()
        return self

    def update_catalog(self, specs: Sequence[TableSpec] = TABLE_SPECS) -> None:
        """Recover partitions and refresh the tables registered in this session's catalog."""
        for database in files.list_dir(self.spark, f"{self.location}/declared_in"):
            for spec in specs:
                table_name = f"{database}.{spec.name}"
                if self.spark.catalog.tableExists(table_name):
                    if self.table(spec).by_month:
                        self.spark.catalog.recoverPartitions(table_name)
                    self.spark.catalog.refreshTable(table_name)

    def highest_id(self, spec: TableSpec) -> int:
        """Return the max id assigned so far, or 0 for an empty table.

        For the fact table this comes from the change log. Only the month partitions of an
        interrupted write are scanned, or the full table once if it has no log yet.
        """
        if spec is not FACTS:
            return _get_max_id(self.table(spec).read(), spec)
        high_water_mark = self.changes.last_mark()
        last_entry = self.changes.last_entry()
        if high_water_mark and high_water_mark.entry == last_entry:
            return high_water_mark.highest_id
        if high_water_mark:
            pending_changes = self.changes.cells_after(
                high_water_mark.entry
            ).withColumnRenamed("mes", "data_ref")
            affected_facts = self.facts.read(self.facts.folders_of(pending_changes))
            max_id = max(high_water_mark.highest_id, _get_max_id(affected_facts, FACTS))
        else:
            max_id = _get_max_id(self.facts.read(), FACTS)
        self.changes.mark(last_entry, max_id)
        return max_id

    @contextmanager
    def changing(self, facts: DataFrame) -> Iterator[None]:
        """Log the new or corrected `facts` written in the `with` block, then update the catalog."""
        previous_max_id = self.highest_id(FACTS)
        entry, batch_max_id = run_concurrently(
            self.spark,
            partial(self.changes.announce, facts),
            partial(_get_max_id, facts, FACTS),
        )
        yield
        self.changes.mark(entry, max(previous_max_id, batch_max_id))
        self.update_catalog([FACTS])

    def with_new_ids(
        self,
        spec: TableSpec,
        rows: DataFrame,
        *leading_columns: str,
        at_most: int | None = None,
    ) -> NumberedRows:
        """Enforce the table's constraints on new rows and assign surrogate keys above its max id.

        Ids are ordered by `leading_columns`, then month, then natural key. The sort and the
        constraint check share one shuffle, which also leaves each task with few months to write.
        `at_most` is an upper bound on the row count, used to limit how many rows each task sorts.
        """
        rows = with_defaults(rows, spec)
        sort_columns = [*leading_columns, *spec.key]
        if date_column := self.table(spec).by_month:
            rows = rows.withColumn(MONTH_PARTITION_COLUMN, year_month(date_column))
            sort_columns.insert(len(leading_columns), MONTH_PARTITION_COLUMN)
        if at_most and at_most > get_rows_per_task(self.spark):
            repartitioned_df = rows.repartitionByRange(
                compute_task_count(self.spark, at_most), *sort_columns
            )
        else:
            repartitioned_df = rows.repartitionByRange(*sort_columns)
        validated_df = enforce_constraints(
            repartitioned_df, spec, sort_columns
        ).sortWithinPartitions(*sort_columns)
        return number_rows(
            validated_df.drop(MONTH_PARTITION_COLUMN),
            spec.id_column,
            self.highest_id(spec) + 1,
        )

    def append(
        self, spec: TableSpec, rows: DataFrame, *, at_most: int | None = None
    ) -> int:
        """Append rows whose keys are known to be new, and return the row count."""
        numbered = self.with_new_ids(spec, rows, at_most=at_most)
        if numbered.size and spec is FACTS:
            self.append_facts(numbered.rows)
        elif numbered.size:
            self.table(spec).append(numbered.rows, arranged=True)
            self.update_catalog([spec])
        return numbered.size

    def append_facts(self, facts: DataFrame, *, arranged: bool = True) -> None:
        """Append facts produced by `with_new_ids`."""
        with self.changing(facts):
            self.facts.append(facts, arranged=arranged)

    def not_stored(
        self, spec: TableSpec, rows: DataFrame, months: list[int] | None = None
    ) -> DataFrame:
        """Return the `rows` whose key isn't in the table. If given, `months` must cover them all."""
        existing_keys = self.table(spec).read(months).select(*spec.key)
        if spec is FACTS:
            return filter_by_date_bitmap(rows, existing_keys, spec.key, present=False)
        return rows.join(existing_keys, list(spec.key), "anti")

    def insert(self, spec: TableSpec, rows: DataFrame) -> int:
        """Insert rows with new keys and return their count. `rows` must be unique on the key."""
        return self.append(spec, self.not_stored(spec, rows))

    def side_table(self, name: str, schema: str) -> Table:
        """Get or create an auxiliary table in the warehouse, such as a quarantine or ledger."""
        return Table(self.spark, f"{self.location}/{name}.parquet", schema).create()


def _get_max_id(rows: DataFrame, spec: TableSpec) -> int:
    return rows.agg(F.max(spec.id_column)).first()[0] or 0
