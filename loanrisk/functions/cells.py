"""Parse numbers, rates and dates from string columns.

Every parser returns null for invalid input. The caller decides whether to drop the row, reject the
file or only report the problem.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers exported by spreadsheets and data tools. Matches are exact and case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

EXACT_DECIMAL_TYPE = "decimal(38,10)"

# A plain cast would also accept text such as "12d", "inf" or "2021-3", so patterns guard the casts.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_MONTH_PATTERN = rf"\A(?:{'|'.join(_MONTH_NAMES)})-(?!0000)[0-9]{{4}}\z"


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and missing-value markers with null, leaving other values unchanged."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def strip_percent_signs(cell: Column) -> Column:
    """Remove all percent signs. Rates stay in percentage points."""
    return F.replace(cell, F.lit("%"))


def parse_number(cell: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    value = cell.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & cell.rlike(_NUMBER_PATTERN), value)


def parse_exact_number(cell: Column) -> Column:
    """Parse a number as a decimal rounded half up to ten places; null for magnitudes >= 1e28."""
    # Check extreme exponents on the double, because a decimal cast would expand all their digits.
    magnitude = F.abs(parse_number(cell))
    return F.when(magnitude < 1e-12, F.lit(0).cast(EXACT_DECIMAL_TYPE)).when(
        magnitude <= 1e28, F.trim(cell).try_cast(EXACT_DECIMAL_TYPE)
    )


def parse_date(cell: Column) -> Column:
    """Parse a valid date like ``2021-03-15``, or a month like ``Mar-2021`` as its first day."""
    month = F.find_in_set(F.substring(cell, 1, 3), F.lit(",".join(_MONTH_NAMES)))
    year = F.substring(cell, 5, 4).try_cast("int")
    return F.when(cell.rlike(_MONTH_PATTERN), F.make_date(year, month, F.lit(1))).when(
        cell.rlike(_DATE_PATTERN), cell.try_cast("date")
    )
