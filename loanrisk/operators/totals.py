"""Additive loan aggregates (counts and sums) from which all portfolio report metrics are derived.

Unlike means and rates, totals can be re-aggregated. Loans are scanned once at the finest grain a
report needs, and subtotals, saved selections and incremental updates use that small result.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loanrisk.functions.risk import is_risky

SUMMED_MEASURES = ("loan_amnt", "int_rate", "annual_inc")
TOTAL_COLUMNS = (
    "loans",
    "risky_loans",
    *(f"{name}_count" for name in SUMMED_MEASURES),
    *(f"{name}_sum" for name in SUMMED_MEASURES),
)


def aggregate_loan_totals(loans: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per group, or a single grand total row if ``keys`` is empty."""
    return loans.groupBy(*keys).agg(
        F.count("*").alias("loans"),
        F.count_if(is_risky()).alias("risky_loans"),
        *[F.count(name).alias(f"{name}_count") for name in SUMMED_MEASURES],
        *[F.sum(name).alias(f"{name}_sum") for name in SUMMED_MEASURES],
    )


def roll_up_totals(totals: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Roll up totals to a coarser grain, along with any ``extra_aggs``."""
    return totals.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in TOTAL_COLUMNS], *extra_aggs
    )


def count_of(measure: str) -> Column:
    """Return the measure's non-null count."""
    return F.col(f"{measure}_count")


def sum_of(measure: str) -> Column:
    """Return the measure's sum, or null if it has no non-null values."""
    return F.when(count_of(measure) > 0, F.col(f"{measure}_sum"))


def mean_of(measure: str) -> Column:
    """Return the measure's unweighted mean, or null if it has no non-null values."""
    return F.try_divide(f"{measure}_sum", count_of(measure))


def exposure() -> Column:
    """Return the total loan amount, or 0 if there are no non-null amounts."""
    return F.zeroifnull(sum_of("loan_amnt"))
