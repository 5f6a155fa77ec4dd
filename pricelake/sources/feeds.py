"""Read input feeds, each a Parquet file or directory named `<feed>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from pricelake.schemas import FEED_SCHEMAS

# Feeds that are expensive to parse, each mapped to a unique column to repartition by.
_TEXT_FEED_KEYS = {
    "raw_quotes": "ingest_seq",
    "bar_files": "file_id",
    "snapshot_files": "file_path",
}


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{data_dir}/{feed}.parquet")


def read_text_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a text feed and repartition it if needed, as even one file can be expensive to parse."""
    return spread(read_feed(spark, data_dir, feed), _TEXT_FEED_KEYS[feed])


def spread(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a scan by `key` only if it has too few partitions to keep the cores busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )
