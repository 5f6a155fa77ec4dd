"""Parse vendor OHLCV downloads: unquoted CSV files with a one- or two-level header.

The first line holds the field names. Additional header lines need no special handling, because a
line is only parsed as a bar if it has as many fields as the first line and starts with a date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
    xxhash64,
)

from pricelake.functions.evaluation import pushdown_barrier
from pricelake.functions.parsing import parse_date, parse_number
from pricelake.operators.joins import union_by_name
from pricelake.runtime import checkpoint

# Maps vendor field names to output column names.
BAR_FIELDS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}

_NEWLINE_PATTERN = r"\r?\n"


def read_downloads(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the `<ticker>.csv` files in a directory, one row per file."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    # File names are percent-encoded. Escape literal plus signs so they aren't decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return reader.text(directory, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        regexp_replace(file_name, r"\.csv$", "").alias("ticker"),
        col("value").alias("csv_text"),
    )


def flatten_bars(downloads: DataFrame) -> DataFrame:
    """Parse each `csv_text` into one typed row per bar. Unparseable files produce no rows."""
    return (
        _explode_lines(downloads)
        .where(col("bar_date").isNotNull())
        .select(
            "file_id",
            "line_no",
            "ticker",
            "bar_date",
            *map(_parse_numeric_field, BAR_FIELDS.values()),
        )
    )


def classify_downloads(
    downloads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a 'landed' row per bar in the date range, plus a row per file with no such bars.

    The `status` of such a file is 'failed' if it has no text or no Close field, otherwise 'empty'.
    """
    in_date_range = col("bar_date").between(start_date, end_date)
    status = (
        when(in_date_range, "landed")
        .when(_has_close_field(), "empty")
        .otherwise("failed")
    )
    lines = checkpoint(
        _explode_lines(downloads)
        .where(in_date_range | (col("line_no") == 1))
        .select(
            "file_id",
            "ticker",
            status.alias("status"),
            col("bar_date").alias("data_ref"),
            _parse_numeric_field("close_price").alias("preco_raw"),
            _parse_numeric_field("volume"),
        )
    )
    files_without_bars = (
        lines.groupBy("file_id", "ticker")
        .agg(count("data_ref").alias("bars"), F.min("status").alias("status"))
        .where("bars = 0")
    )
    return union_by_name(
        lines.where(col("status") == "landed"), files_without_bars.drop("bars")
    )


def summarize_downloads(downloads: DataFrame) -> DataFrame:
    """Return the file count, failed file count, bar count and latest bar date for each ticker."""
    is_first_line = col("line_no") == 1
    return (
        _explode_lines(downloads)
        .groupBy("ticker")
        .agg(
            count_if(is_first_line).alias("files"),
            count_if(is_first_line & ~_has_close_field()).alias("failed_files"),
            count("bar_date").alias("bars"),
            F.max("bar_date").alias("last_date"),
        )
    )


def _parse_numeric_field(column: str) -> Column:
    return parse_number(get("cells", col(f"at.{column}") - 1)).alias(column)


def _has_close_field() -> Column:
    return col("at.close_price") > 0


def _explode_lines(downloads: DataFrame) -> DataFrame:
    """Explode files into lines, at least one row per file. `bar_date` is null for non-bar lines."""
    field_positions = [
        array_position("header", field).cast("int").alias(column)
        for field, column in BAR_FIELDS.items()
    ]
    files = (
        downloads.withColumn(
            "lines", split(coalesce("csv_text", lit("")), _NEWLINE_PATTERN)
        )
        .withColumn("header", split(get("lines", 0), ","))
        .withColumns({"width": size("header"), "at": struct(*field_positions)})
    )
    parsed_columns = {"cells": split("line", ","), "day": parse_date("line")}
    is_bar = (col("line_no") > 1) & _has_close_field() & (size("cells") == col("width"))
    file_columns = ("file_id", "ticker", "width", "at")
    return (
        files.select(*file_columns, posexplode_outer("lines").alias("index", "line"))
        .select(
            *file_columns,
            (col("index") + 1).alias("line_no"),
            pushdown_barrier(parsed_columns),
        )
        .withColumn("bar_date", when(is_bar, col("day")))
    )
