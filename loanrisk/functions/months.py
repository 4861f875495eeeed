"""Index calendar months from January of year 0, so that periods become integer ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date: Column) -> Column:
    """Convert a date or timestamp to its month index."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start_date(month_index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
