"""Distributions of the measures by grade: exact box plot statistics and approximate quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.reshape import explode_records, make_struct
from loanrisk.operators.ordered import sort_within_groups
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.schema import MEASURES

PERCENTS = (1, 25, 50, 75, 99)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5


def amount_box_stats(loans: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier count of the loan amount per non-null grade.

    Only distinct amounts and their counts are sorted. Quartiles are derived from the cumulative
    counts, so no task has to hold all of a grade's amounts in memory.
    """
    amount = F.col("loan_amnt")
    frequency = F.col("count")
    counts = (
        loans.dropna(subset=["grade", "loan_amnt"]).groupBy("grade", amount).count()
    )
    ranked = (
        sort_within_groups(counts, [amount], within=["grade"])
        .running_sum("last_rank", frequency)
        .frame()
    )
    grade_counts = ranked.groupBy("grade").agg(F.sum(frequency).alias("n"))
    quartiles = (
        ranked.join(broadcast_if_small(grade_counts), "grade")
        .groupBy("grade", "n")
        .agg(*[_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()])
    )
    iqr_margin = WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1"))
    is_inlier = amount.between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin)
    return (
        ranked.join(broadcast_if_small(quartiles), "grade")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, amount)).alias("lower_whisker"),
            F.max(F.when(is_inlier, amount)).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(frequency)).alias("outlier_count"),
        )
    )


def measure_quantiles(
    loans: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 4000
) -> DataFrame:
    """Estimate each measure's quantiles per grade in one scan, within ``n / accuracy`` ranks."""
    fractions = [percent / 100 for percent in percents]
    quantile_aggs = [
        make_struct(
            measure=F.lit(name),
            n=F.count(name),
            quantiles=F.percentile_approx(name, fractions, accuracy),
        ).alias(name)
        for name in MEASURES
    ]
    quantile_map = F.map_from_arrays(F.lit(list(percents)), "quantiles")
    return (
        loans.groupBy("grade")
        .agg(*quantile_aggs)
        .select("grade", explode_records(F.col(name) for name in MEASURES))
        .select(
            "grade", "measure", "n", F.explode(quantile_map).alias("percent", "value")
        )
        .select("grade", "measure", "percent", "n", "value")
    )


def _quantile(fraction: float) -> Column:
    """Return the linearly interpolated amount at rank ``n * fraction + 0.5`` (Hazen's method)."""
    rank = F.least(F.greatest(F.col("n") * fraction + 0.5, F.lit(1.0)), F.col("n"))
    lower, upper = (
        F.min(F.when(F.col("last_rank") >= integer_rank, F.col("loan_amnt")))
        for integer_rank in (F.floor(rank), F.ceil(rank))
    )
    return lower + (rank - F.floor(rank)) * (upper - lower)
