"""Parse, validate and deduplicate raw quotes into one typed row per commodity and trading date.

Raw rows are ordered by `snapshot_date` (oldest first), then by `ingest_seq` (position within the
snapshot). Deduplication keeps the first valid row for each commodity and date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    stddev,
    struct,
    when,
)

from pricelake.functions.evaluation import pushdown_barrier
from pricelake.functions.numbers import round_half_even
from pricelake.functions.parsing import normalize_name, parse_date, parse_number
from pricelake.operators.joins import lookup_join
from pricelake.operators.ordering import first_per_key
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint
from pricelake.settings import FUTURES_REGION, compute_task_count

ARRIVAL_ORDER = ("snapshot_date", "ingest_seq")
QUOTE_KEY = ("commodity", "data_ref")
CLEAN_COLUMNS = (
    "commodity",
    "ticker",
    "regiao",
    "data_ref",
    "preco",
    "volume",
    "anomalia",
    "fonte",
)

QUOTE_DECIMALS = 4

# Approximate relative floating-point error of a mean of doubles. A price must exceed the sigma
# band by more than this, otherwise a constant series could be flagged against its own mean.
ROUNDING_TOLERANCE = 1e-12

HUGE_PRICE, NEGLIGIBLE_BESIDE_HUGE = 1e140, 1e100


def with_parsed_fields(raw_df: DataFrame) -> DataFrame:
    """Parse the text fields into `name`, `day`, `price` and `traded`, null where parsing fails."""
    parsed_cols = {
        "name": normalize_name("commodity"),
        "day": parse_date("data_ref"),
        "price": parse_number("preco_raw"),
    }
    return raw_df.select("*", pushdown_barrier(parsed_cols)).withColumns(
        {
            "price": round_half_even(col("price"), QUOTE_DECIMALS),
            "traded": parse_number("volume"),
        }
    )


def is_valid() -> Column:
    """Check that a parsed row has a name, a date and a price. Volume is optional."""
    return expr("name IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL")


def get_valid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return all valid rows with typed columns, including duplicates."""
    return _select_typed_columns(with_parsed_fields(raw_df).where(is_valid()))


def deduplicate_quotes(raw_df: DataFrame, region: str = FUTURES_REGION) -> DataFrame:
    """Keep the first valid row per commodity and date, and add the market region."""
    deduped_df = (
        _deduplicate_deliveries(raw_df).where(isnotnull("data_ref")).drop("deliveries")
    )
    return deduped_df.withColumn("regiao", lit(region))


def with_delivery_counts(raw_df: DataFrame, region: str = FUTURES_REGION) -> DataFrame:
    """Return deduplicated quotes with anomaly flags and their raw row count in `deliveries`.

    Invalid rows are counted in extra rows with a null commodity. This lets `cleaning_counters`
    account for every raw row in the same job that produces the clean rows.
    """
    commodity_if_valid = when(isnotnull("data_ref"), col("commodity"))
    flagged_df = flag_anomalies(_deduplicate_deliveries(raw_df))
    return flagged_df.withColumns(
        {"commodity": commodity_if_valid, "regiao": lit(region)}
    )


def cleaning_counters() -> list[Column]:
    """Return aggregates over `with_delivery_counts` that count raw rows by cleaning outcome."""
    counters = {
        "rows_read": "sum(deliveries)",
        "rows_invalid": "sum(if(commodity IS NULL, deliveries, 0))",
        "rows_duplicate": "sum(if(commodity IS NULL, 0, deliveries - 1))",
        "rows_clean": "count(commodity)",
        "anomalies": "sum(if(anomalia, 1, 0))",
    }
    return [
        expr(f"coalesce({agg_expr}, 0)").alias(name)
        for name, agg_expr in counters.items()
    ]


def clean_quotes(raw_df: DataFrame, region: str = FUTURES_REGION) -> DataFrame:
    """Run the full cleaning pipeline: parse, drop invalid rows, deduplicate and flag anomalies."""
    return flag_anomalies(deduplicate_quotes(raw_df, region)).select(*CLEAN_COLUMNS)


def flag_anomalies(deduped_df: DataFrame, sigmas: float = 3) -> DataFrame:
    """Add `anomalia`, true if the price is negative or outside its commodity's sigma band.

    The input has one row per commodity and date, which bounds the size of each window partition.
    """
    window = Window.partitionBy("commodity")
    price, abs_price = col("preco"), F.abs("preco")
    # Squaring huge prices overflows, so the same pass also computes statistics on prices scaled by
    # a power of two, which loses no precision. Ordinary prices are then negligible and set to zero.
    scaled_price = when(
        abs_price > NEGLIGIBLE_BESIDE_HUGE, price * 2.0**-600
    ).otherwise(0.0)
    has_huge_price = F.max(abs_price).over(window) > HUGE_PRICE

    def build_stats(value: Column) -> Column:
        mean = avg(value).over(window)
        sd = stddev(value).over(window)
        return struct(value.alias("value"), mean.alias("mean"), sd.alias("sd"))

    value = col("_band.value")
    mean = col("_band.mean")
    threshold = col("_band.sd") * sigmas
    is_outlier = (
        F.abs(value - mean) - threshold > (F.abs(mean) + threshold) * ROUNDING_TOLERANCE
    )
    return (
        deduped_df.withColumn(
            "_band",
            when(has_huge_price, build_stats(scaled_price)).otherwise(
                build_stats(price)
            ),
        )
        .withColumn("anomalia", coalesce((price < 0) | is_outlier, lit(False)))
        .drop("_band")
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with a `reason` and, for duplicates, `kept_seq`."""
    parsed_df = with_parsed_fields(raw_df)
    duplicate_keys_df = checkpoint(
        parsed_df.groupBy("name", "day")
        .agg(
            F.min(when(is_valid(), struct(*ARRIVAL_ORDER)))["ingest_seq"].alias(
                "kept_seq"
            ),
            count("*").alias("count"),
        )
        .where(col("count") > 1)
    )
    reason = (
        when(isnull("name"), "no_commodity")
        .when(isnull("day"), "bad_date")
        .when(isnull("price"), "bad_price")
        .when(col("ingest_seq") != col("kept_seq"), "duplicate")
    )
    raw_cols = ("ingest_seq", "snapshot_date", "commodity", "data_ref", "preco_raw")
    return (
        lookup_join(
            parsed_df.select(*raw_cols, "name", "day", "price"),
            duplicate_keys_df.drop("count"),
            ["name", "day"],
            "left",
            max_rows=duplicate_keys_df.count(),
            sizes=duplicate_keys_df,
        )
        .withColumns({"reason": reason, "kept_seq": when(is_valid(), col("kept_seq"))})
        .where(isnotnull("reason"))
        .select(*raw_cols, "reason", "kept_seq")
    )


def get_revised_quotes(raw_df: DataFrame) -> DataFrame:
    """Return quotes delivered with more than one price, with their first and last versions."""
    version = struct(*ARRIVAL_ORDER, "preco")
    return (
        get_valid_quotes(raw_df)
        .groupBy(*QUOTE_KEY)
        .agg(
            count("*").alias("deliveries"),
            count_distinct("preco").alias("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .where(col("versions") > 1)
        .selectExpr(
            *QUOTE_KEY,
            "deliveries",
            "versions",
            "first.preco AS first_price",
            "first.snapshot_date AS first_snapshot",
            "last.preco AS last_price",
            "last.snapshot_date AS last_snapshot",
        )
    )


def count_quality_issues(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Count rows and data quality issues per key. A row counts towards every issue it has."""
    return (
        with_parsed_fields(raw_df)
        .groupBy(*keys)
        .agg(
            count("*").alias("rows_read"),
            count_if(isnull("name")).alias("no_commodity"),
            count_if(isnull("day")).alias("bad_date"),
            count_if(isnull("price")).alias("bad_price"),
            count_if(isnull("traded")).alias("bad_volume"),
            count_if(is_valid()).alias("rows_valid"),
            F.max(when(is_valid(), col("day"))).alias("latest_date"),
        )
    )


def _deduplicate_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return the first row and `deliveries` count per commodity and date (null date if invalid).

    Rows are sorted only after being repartitioned by commodity into tasks of bounded size. Anomaly
    detection reuses that partitioning, avoiding another shuffle. Skewed commodities are first
    pre-aggregated across many tasks to one row per date.
    """
    series, row_count = _series_by_raw_name(raw_df)
    regular_df, skewed_df = series.split()
    quotes_df = _parse_and_nullify_invalid(regular_df).withColumn("copies", lit(1))
    if skewed_df is not None:
        rebalanced_df = _parse_and_nullify_invalid(skewed_df).hint(
            "rebalance", *QUOTE_KEY
        )
        quotes_df = quotes_df.unionByName(
            first_per_key(
                rebalanced_df, QUOTE_KEY, ARRIVAL_ORDER, count("*").alias("copies")
            )
        )
    partitioned_df = quotes_df.repartition(
        compute_task_count(raw_df.sparkSession, row_count), "commodity"
    )
    deliveries = F.sum("copies").alias("deliveries")
    return first_per_key(partitioned_df, QUOTE_KEY, ARRIVAL_ORDER, deliveries).drop(
        "copies"
    )


def _series_by_raw_name(raw_df: DataFrame) -> tuple[Series, int]:
    """Return a `Series` keyed by raw commodity name, and the total row count.

    Skew is measured per normalized name, so all spellings of a skewed name are treated as skewed.
    """
    keyed_df = raw_df.withColumn("spelling", coalesce("commodity", lit("")))
    rows_per_name = F.sum("rows").over(Window.partitionBy(normalize_name("spelling")))
    counts_df = keyed_df.groupBy("spelling").agg(count("*").alias("rows"))
    sizes_df = checkpoint(counts_df.withColumn("count", rows_per_name))
    return (
        Series(keyed_df, "spelling").measured(sizes_df),
        sizes_df.agg(F.sum("rows")).first()[0] or 0,
    )


def _parse_and_nullify_invalid(raw_df: DataFrame) -> DataFrame:
    """Parse all raw rows. Invalid rows keep their name, but get a null date and price."""
    nullified_cols = {name: when(is_valid(), col(name)) for name in ("day", "price")}
    return _select_typed_columns(with_parsed_fields(raw_df).withColumns(nullified_cols))


def _select_typed_columns(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.selectExpr(
        "name AS commodity",
        "day AS data_ref",
        *ARRIVAL_ORDER,
        "ticker",
        "price AS preco",
        "traded AS volume",
        "fonte",
    )
