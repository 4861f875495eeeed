"""Ratio expressions that handle empty groups safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, divisor)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from two counts, rounded half up to two places in integer arithmetic."""
    return (
        integer_divide(numerator * 20000 + denominator, F.nullifzero(denominator) * 2)
        / 100
    )


def smoothed_share(count: Column, total: Column, num_bins: Column | int) -> Column:
    """Return a bin's share of ``total`` with additive smoothing (0.5 per bin), so it is never 0."""
    return (count + 0.5) / (total + num_bins / 2)


def stability_term(share: Column, baseline_share: Column) -> Column:
    """Return one bin's contribution to the population stability index (PSI)."""
    return (share - baseline_share) * F.log(share / baseline_share)
