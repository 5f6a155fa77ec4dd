"""Column expressions shared by several operators, using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    regexp_extract_all,
    transform,
)

from pricelake.operators.joins import unique_column_name

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words, in order. Null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is reused or used in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any with the same name.

    The struct goes through a generator (`explode`) so a downstream filter can't re-evaluate it.
    """
    temp_col = unique_column_name("fields", df)
    with_struct = df.select("*", explode(array(struct)).alias(temp_col))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
