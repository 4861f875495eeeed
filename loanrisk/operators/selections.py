"""Compute dashboard panels for many saved filter selections at once.

Each selection has a ``grades`` list and a ``statuses`` list. A null list matches every value and an
empty list matches none. Selections are joined to totals pre-aggregated by grade and status, so
loans are scanned once regardless of the number of selections.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.ratios import percentage
from loanrisk.operators.portfolio import filter_loans
from loanrisk.operators.totals import (
    roll_up_totals,
    count_of,
    exposure,
    aggregate_loan_totals,
    mean_of,
)


def compute_kpis(loans: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute count, exposure, mean rate and income, and risk rate per selection, even if empty."""
    totals = _aggregate_by_selection(loans, selections)
    return selections.join(totals, "selection_id", "left").select(
        "selection_id",
        F.zeroifnull("loans").alias("total_loans"),
        exposure().alias("total_amount"),
        mean_of("int_rate").alias("avg_rate"),
        mean_of("annual_inc").alias("avg_income"),
        F.zeroifnull(percentage(F.col("risky_loans"), F.col("loans"))).alias(
            "risk_rate"
        ),
    )


def status_counts(loans: DataFrame, selections: DataFrame) -> DataFrame:
    """Count loans by status for each selection, ranked by descending count."""
    rank_window = Window.partitionBy("selection_id").orderBy(
        F.desc("loans"), "loan_status"
    )
    return _aggregate_by_selection(loans, selections, "loan_status").select(
        "selection_id",
        "loan_status",
        F.col("loans").alias("loan_count"),
        F.row_number().over(rank_window).alias("position"),
    )


def build_grade_panels(loans: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute exposure, mean interest rate and risk rate by grade for each selection."""
    return _aggregate_by_selection(loans, selections, "grade").select(
        "selection_id",
        "grade",
        exposure().alias("total_exposure"),
        mean_of("int_rate").alias("avg_interest_rate"),
        count_of("loan_amnt").alias("loan_count"),
        "risky_loans",
        _panel_risk_rate(),
    )


def compute_segment_risk(loans: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute exposure and risk by grade and non-null home ownership for each selection."""
    eligible_loans = loans.where(F.isnotnull("home_ownership"))
    return _aggregate_by_selection(
        eligible_loans, selections, "grade", "home_ownership"
    ).select(
        "selection_id",
        "grade",
        "home_ownership",
        count_of("loan_amnt").alias("loan_count"),
        exposure().alias("total_exposure"),
        mean_of("int_rate").alias("avg_interest_rate"),
        "risky_loans",
        _panel_risk_rate(),
    )


def segment_sort_order() -> list[Column]:
    """Return the sort expressions that rank segments by descending risk rate, then exposure."""
    return [
        F.desc_nulls_last("risk_rate"),
        F.desc("total_exposure"),
        F.asc("grade"),
        F.asc("home_ownership"),
    ]


def top_risk_segments(
    loans: DataFrame, selections: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the ``limit`` riskiest segments per selection, with no minimum segment size."""
    segments = compute_segment_risk(loans, selections)
    position = F.row_number().over(
        Window.partitionBy("selection_id").orderBy(*segment_sort_order())
    )
    ranked = segments.select(
        "selection_id", position.alias("position"), *segments.columns[1:]
    )
    return ranked.where(F.col("position") <= limit)


def _panel_risk_rate() -> Column:
    return percentage(F.col("risky_loans"), count_of("loan_amnt")).alias("risk_rate")


def _aggregate_by_selection(
    loans: DataFrame, selections: DataFrame, *keys: str
) -> DataFrame:
    """Compute loan totals for each selection, grouped by ``keys``."""
    totals = aggregate_loan_totals(
        filter_loans(loans), *dict.fromkeys(["grade", "loan_status", *keys])
    )
    # A null `choice` means "any grade". Repeat each total with a null key to keep an equi-join.
    keyed_totals = totals.withColumn("offer", F.explode(F.array("grade", F.lit(None))))
    grade_keys = F.coalesce(
        F.array_distinct(F.array_compact("grades")), F.array(F.lit(None))
    )
    filters = selections.select(
        "selection_id", "statuses", F.explode(grade_keys).alias("choice")
    )
    matched = keyed_totals.join(
        filters, F.col("offer").eqNullSafe(F.col("choice"))
    ).where(F.isnull("statuses") | F.array_contains("statuses", F.col("loan_status")))
    return roll_up_totals(matched.groupBy("selection_id", *keys))
