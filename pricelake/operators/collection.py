"""Convert the vendor's daily bars to raw quotes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricelake.functions.dates import subtract_years
from pricelake.functions.parsing import finite_or_null
from pricelake.operators.joins import many_to_many_join
from pricelake.schemas import RAW_COLUMNS
from pricelake.settings import VENDOR_SOURCE

HISTORY_YEARS = 2


def filter_recent_bars(
    bars_df: DataFrame, run_date: date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Return bars from the last `years` up to the run date. Non-finite close prices become null."""
    in_period = col("bar_date").between(subtract_years(run_date, years), run_date)
    volume = col("volume") if "volume" in bars_df.columns else lit(None)
    return bars_df.where(in_period).select(
        "ticker",
        col("bar_date").alias("data_ref"),
        finite_or_null("close_price").alias("preco_raw"),
        volume.try_cast("bigint").alias("volume"),
    )


def to_raw_quotes(
    bars_df: DataFrame,
    catalog_df: DataFrame,
    run_date: date,
    source: str = VENDOR_SOURCE,
) -> DataFrame:
    """Join `filter_recent_bars` output to every catalog name by ticker, adding source metadata."""
    names_df = catalog_df.select("commodity", "ticker")
    return with_ingestion_metadata(
        many_to_many_join(bars_df, names_df, ["ticker"], max_rows=catalog_df.count()),
        run_date,
        source,
    )


def with_ingestion_metadata(
    quotes_df: DataFrame, run_date: date, source: str = VENDOR_SOURCE
) -> DataFrame:
    """Add the source and collection date, and select the raw layer's columns."""
    metadata_cols = {"fonte": lit(source), "data_coleta": lit(run_date)}
    return quotes_df.withColumns(metadata_cols).select(*RAW_COLUMNS)
