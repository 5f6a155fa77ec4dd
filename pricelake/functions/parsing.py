"""Parse raw strings into typed values. Malformed input becomes null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    rlike,
    substring,
    when,
)

# Spark's casts are too lenient for quote files: they accept '12d' as a number and '2024' as a
# date. These patterns define the accepted formats.
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
ISO_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"

# Captures the text without leading or trailing Unicode whitespace. `trim` removes only spaces.
TRIM_PATTERN = r"(?Us)^\s*+((?:.*\S)?)"


def normalize_name(text: Column | str) -> Column:
    """Trim Unicode whitespace from a commodity name and lowercase it. Accents are preserved."""
    return lower(regexp_extract(text, TRIM_PATTERN, 1))


def parse_date(text: Column | str) -> Column:
    """Parse a valid yyyy-MM-dd date at the start of `text`, ignoring any trailing time or offset."""
    return when(
        rlike(text, lit(ISO_DATE_PREFIX_PATTERN)),
        substring(text, 1, 10).try_cast("date"),
    )


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column | str) -> Column:
    """Parse `text` as a finite double. A sign, surrounding whitespace and an exponent are allowed."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
