"""Avoid repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Return a generator expression that adds `columns` so that later filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expressions, so a regex or
    a long formula would be evaluated once per reference. It never inlines a generator's output.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
