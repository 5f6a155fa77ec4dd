"""File utilities that work on any file system Spark is configured for."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting, with no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless `nullValue` is overridden. Setting it to a
# Unicode noncharacter means that only unquoted empty fields are read as null.
_SENTINEL_CHAR = chr(0xFFFF)

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"

# File systems where fetching a file's status is faster than launching a task.
_FAST_LISTING_SCHEMES = {"file", "hdfs", "viewfs"}


class ScratchDirectory:
    """A uniquely named temporary directory that this run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self._spark = spark
        self.path = f"{parent_dir}/{uuid.uuid4().hex}"

    def discard(self) -> None:
        """Delete the directory, removing `_SUCCESS` first so partial data never looks complete."""
        for path in (f"{self.path}/_SUCCESS", self.path):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether Spark finished writing the directory, based on its `_SUCCESS` marker."""
    return exists(spark, f"{directory}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's files and subdirectories, non-recursively."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, f"{directory}/*")]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], hadoop_path
    ):
        raise OSError(f"Could not move {source} to {destination}")


def configure_file_listing(spark: SparkSession, path: str) -> None:
    """Configure file listing to avoid one task per file, without overriding explicit settings.

    Every read lists its files again, and a task result is far larger than a single file's
    status. Object stores have high latency, so they still use a few listing tasks per core.
    """
    settings = {LISTING_PARALLELISM_KEY: 4 * spark.sparkContext.defaultParallelism}
    if _get_fs_and_path(spark, path)[0].getUri().getScheme() in _FAST_LISTING_SCHEMES:
        settings[LISTING_THRESHOLD_KEY] = 2**31 - 1
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list data file URIs, excluding hidden files and uncommitted output."""
    if not exists(spark, directory):
        return []
    configure_file_listing(spark, directory)
    return spark.read.text(directory, recursiveFileLookup=True).inputFiles()


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as UTF-8 CSV with a header, overwriting any existing output."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Read CSV written by `write_csv`. A header that doesn't match `schema` is an error."""
    return (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=_SENTINEL_CHAR
        )
        .csv(paths, recursiveFileLookup=True)
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing output, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
