"""Rounding and arithmetic on prices."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when

from pricelake.functions.parsing import finite_or_null
from pricelake.schemas import PRICE_TYPE

# Larger values could overflow a double when scaled for rounding, and have no fractional part anyway.
MAX_SCALABLE_VALUE = 1e290


def round_half_even(number: Column, decimals: int) -> Column:
    """Round a double half to even by scaling it to an integer, as NumPy does."""
    scale = 10.0**decimals
    rounded = rint(number * scale) / scale
    return when(F.abs(number) < MAX_SCALABLE_VALUE, rounded).otherwise(number)


def to_decimal(number: Column | str, decimal_type: str) -> Column:
    """Cast a double to a decimal, rounding half away from zero. Null if non-finite or too large."""
    return finite_or_null(number).try_cast(decimal_type)


def overflows_decimal(number: Column | str, decimal_type: str) -> Column:
    """Return whether a finite double overflows `decimal_type` after rounding. Never null."""
    precision, scale = map(int, re.findall(r"\d+", decimal_type))
    # Casting is slow, so only cast numbers within 1 of the type's limit, or beyond it.
    near_limit = F.abs(finite_or_null(number)) > 10.0 ** (precision - scale) - 1
    return coalesce(near_limit, lit(False)) & to_decimal(number, decimal_type).isNull()


def to_cents(price: Column | str) -> Column:
    """Convert a decimal price to integer cents, so sums and comparisons are exact and cheap."""
    price = col(price) if isinstance(price, str) else price
    return (price * 100).cast("bigint")


def exact_mean(price: Column | str) -> Column:
    """Aggregate decimals to their mean with 20 decimal places. Spark's `avg` would keep only six."""
    return try_divide(F.sum(price), count(price))


def mean_price(price: Column | str) -> Column:
    """Aggregate prices to their mean, rounded once to the cent, half away from zero."""
    return exact_mean(price).cast(PRICE_TYPE)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from `old` to `new`, or null if `old` is zero."""
    return try_divide((new - old) * 100, old)


def percent_change_or_zero(new: Column, old: Column) -> Column:
    """Return the percent change as shown on the dashboard: 0 if `old` is zero."""
    change = percent_change(new.cast("double"), old.cast("double"))
    return when(old == 0, 0.0).otherwise(change)
