"""Queries: functions that take a SparkSession and a data directory and return a DataFrame.

Most are read-only reports. The rest are dry runs, which run a job on a copy in the shared scratch
directory and return its output, leaving the source directory unchanged.

Each module has a matching `<module>_sql` with equivalent DuckDB queries, used by the tests.
"""
