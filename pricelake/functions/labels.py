"""Display labels and formatting for reports and the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, format_number, lit, replace, when

# Price anomaly types, in order of precedence.
NEGATIVE_PRICE = "Preço negativo"
ABOVE_BAND = "Acima 3-sigma"
BELOW_BAND = "Abaixo 3-sigma"


def anomaly_label(price: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Return the first anomaly type that applies to `price`, or null if none does."""
    return (
        when(price < 0, NEGATIVE_PRICE)
        .when(price > upper_bound, ABOVE_BAND)
        .when(price < lower_bound, BELOW_BAND)
    )


def count_label(count: Column | str) -> Column:
    """Format a count with thousands separators: 12,345."""
    return format_number(count, 0)


def number_label(number: Column | str, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators: 1234.50."""
    return replace(format_number(number, decimals), lit(","))


def percent_label(percent: Column | str) -> Column:
    """Format a percentage to one decimal place: -6.8%."""
    return concat(number_label(percent, 1), lit("%"))


def day_label(day: Column | str) -> Column:
    """Format a date as dd/MM/yyyy: 20/12/2024."""
    return date_format(day, "dd/MM/yyyy")


def month_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM: 2024-12."""
    return date_format(day, "yyyy-MM")
