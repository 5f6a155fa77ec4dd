"""Compare a query's rows with those of its SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view for every table in the folder."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "**" / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """The rows that `sql` gives on the tables in the folder."""
    return connect(data_dir).sql(sql).fetchall()


def collect_tuples(frame: DataFrame) -> list[tuple]:
    """A DataFrame's rows as plain tuples, in its own order."""
    return list(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """The rows are equal in any order. Doubles may differ by `tolerance`."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for ours, theirs in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        same = ours == theirs or all(
            _values_match(a, b, tolerance) for a, b in zip(ours, theirs, strict=True)
        )
        assert same, f"got {ours}, expected {theirs}"


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    """The DataFrame has the columns, types and rows of `sql`."""
    expected = connect(data_dir).sql(sql)
    types = {name: _DUCKDB_TYPES.get(kind, kind.upper()) for name, kind in frame.dtypes}
    expected_types = dict(zip(expected.columns, map(str, expected.types), strict=True))
    assert types == expected_types, f"got {types}, expected {expected_types}"
    assert_same_rows(
        collect_tuples(frame.select(*expected.columns)), expected.fetchall()
    )


def _values_match(ours, theirs, tolerance: float) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=tolerance, abs_tol=tolerance)
    return ours == theirs


def _row_sort_key(row: tuple) -> tuple:
    """Sort by the exact values first, so that rounding noise can't pair up the wrong rows."""
    exact = [str(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]
