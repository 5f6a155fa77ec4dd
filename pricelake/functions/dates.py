"""Date arithmetic."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import month, trunc


def month_start(day: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Return the month as a sortable yyyyMM integer, such as 202403."""
    return F.year(day) * 100 + month(day)


def subtract_years(day: date, years: int) -> date:
    """Subtract calendar years from a date. 29 February becomes the 28th in a non-leap year."""
    year = day.year - years
    return date(year, day.month, min(day.day, monthrange(year, day.month)[1]))
