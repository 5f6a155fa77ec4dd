"""A read-only snapshot of the star schema, used by all reports."""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pricelake.operators.joins import lookup_join
from pricelake.operators.series import Series
from pricelake.schemas import COMMODITIES, FACTS, REGIONS, TableSpec
from pricelake.sources.table import Table

# Fact files are sorted by commodity (nulls last), then by date descending, so readers can use
# Parquet min/max statistics to skip to a commodity's recent prices.
FACT_SORT_ORDER = (
    f"coalesce(id_commodity, {2**63 - 1})",
    "id_commodity IS NULL",
    "-unix_date(data_ref)",
)


def warehouse_table(spark: SparkSession, location: str, spec: TableSpec) -> Table:
    """Return the Parquet table for `spec`. The fact table is partitioned by month."""
    layout = {"by_month": "data_ref", "order": FACT_SORT_ORDER} if spec is FACTS else {}
    return Table(spark, f"{location}/{spec.name}.parquet", spec.schema, **layout)


class Star:
    """The price fact table and its two dimensions, each snapshotted on first access.

    Reports aggregate by `id_commodity` and join the names last, so the fact table itself rarely
    needs to be joined.
    """

    def __init__(self, spark: SparkSession, location: str | None) -> None:
        self.spark = spark
        self.location = location

    @classmethod
    def of(cls, facts: DataFrame, commodities: DataFrame, regions: DataFrame) -> Self:
        """Build a star schema from any DataFrames, such as JDBC reads. Its `location` is None."""
        star = cls(facts.sparkSession, None)
        star.facts, star.commodities, star.regions = (
            df.to(StructType.fromDDL(spec.schema))
            for df, spec in (
                (facts, FACTS),
                (commodities, COMMODITIES),
                (regions, REGIONS),
            )
        )
        return star

    @cached_property
    def facts(self) -> DataFrame:
        return warehouse_table(self.spark, self.location, FACTS).read()

    @cached_property
    def commodities(self) -> DataFrame:
        return warehouse_table(self.spark, self.location, COMMODITIES).read()

    @cached_property
    def regions(self) -> DataFrame:
        return warehouse_table(self.spark, self.location, REGIONS).read()

    @cached_property
    def commodity_count(self) -> int:
        return self.commodities.count()

    @cached_property
    def region_count(self) -> int:
        return self.regions.count()

    @cached_property
    def series(self) -> Series:
        """The facts as one time series per commodity, across all regions."""
        facts = self.facts.select(
            "id_commodity", "id_preco", "data_ref", "preco", "volume"
        )
        return Series(facts.where("id_commodity IS NOT NULL"), "id_commodity")

    @cached_property
    def named_series(self) -> Series:
        """Like `series`, but joining data onto the facts also adds the `commodity` name."""
        return self.series.labelled(self.names(), self.commodity_count)

    def names(self, *extra_columns: str) -> DataFrame:
        """Select each commodity's id, its name as `commodity`, and any `extra_columns`."""
        return self.commodities.selectExpr(
            "id_commodity", "nome AS commodity", *extra_columns
        )

    def named(self, summary: DataFrame, *extra_columns: str) -> DataFrame:
        """Replace ids with names in a summary with few rows per commodity, dropping unknown ids."""
        value_columns = [name for name in summary.columns if name != "id_commodity"]
        return summary.join(self.names(*extra_columns), "id_commodity").select(
            "commodity", *extra_columns, *value_columns
        )

    def with_commodity(
        self,
        df: DataFrame,
        *extra_columns: str,
        how: str = "inner",
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Join commodity names onto a DataFrame that may be skewed by commodity.

        Skewed keys are detected in `origin`, the table that `df` derives from, so that `df` is
        computed only once. `origin` defaults to the fact table.
        """
        dimension = self.names(*extra_columns)
        dimension_count = self.commodity_count
        return self._lookup(df, dimension, "id_commodity", how, dimension_count, origin)

    def with_region(
        self,
        df: DataFrame,
        *extra_columns: str,
        how: str = "inner",
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Like `with_commodity`, but add `regiao`. The futures market is always a skewed key."""
        dimension = self._region_names(*extra_columns)
        dimension_count = self.region_count
        return self._lookup(df, dimension, "id_regiao", how, dimension_count, origin)

    def with_both_names(self, df: DataFrame) -> DataFrame:
        """Add `commodity` and `regiao` to every row; null where an id is missing or unknown."""
        joined_df = self.with_commodity(df, how="left", origin=df)
        return self.with_region(joined_df, how="left", origin=df)

    def with_commodity_id(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Look up `id_commodity` by an exact match on the `commodity` column."""
        return self._lookup(
            df, self.names(), "commodity", how, self.commodity_count, df
        )

    def with_both_ids(self, df: DataFrame) -> DataFrame:
        """Replace `commodity` and `regiao` with their ids; null where a name is unknown."""
        joined_df = self.with_commodity_id(df, "left")
        joined_df = self._lookup(
            joined_df, self._region_names(), "regiao", "left", self.region_count, df
        )
        return joined_df.drop("commodity", "regiao")

    def region_id(self, name: str) -> Column:
        """Return a region's id as a literal for predicate pushdown, or null if it is unknown."""
        region_id = (
            self.regions.where(col("nome") == name).agg(F.min("id_regiao")).first()[0]
        )
        return lit(region_id).cast("bigint")

    def view(self) -> DataFrame:
        """Return the analysis view: all facts for known commodities, with name and ticker."""
        return self.with_commodity(self.series.rows, "ticker").select(
            "id_preco", "commodity", "ticker", "data_ref", "preco", "volume"
        )

    def spans(self, *extra_columns: str) -> DataFrame:
        """Return the name, `first_date` and `last_date` of each commodity that has facts."""
        date_ranges = self.series.summarize(
            F.min("data_ref").alias("first_date"), F.max("data_ref").alias("last_date")
        )
        return self.named(date_ranges, *extra_columns)

    def _region_names(self, *extra_columns: str) -> DataFrame:
        return self.regions.selectExpr("id_regiao", "nome AS regiao", *extra_columns)

    def _lookup(
        self,
        df: DataFrame,
        dimension: DataFrame,
        join_key: str,
        how: str,
        dimension_count: int,
        origin: DataFrame | None,
    ) -> DataFrame:
        key_counts = (
            (self.facts if origin is None else origin).groupBy(join_key).count()
        )
        return lookup_join(
            df,
            dimension,
            [join_key],
            how,
            max_rows=dimension_count,
            sizes=key_counts,
            hashed=True,
        )


def open_star_schema(spark: SparkSession, source: str | Star) -> Star:
    """Open the star schema in a data directory, or return `source` if it already is one."""
    return source if isinstance(source, Star) else Star(spark, source)
