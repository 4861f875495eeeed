"""Portfolio reports.

Dashboard metrics intentionally differ from the marts in two ways: the dashboard excludes loans
without a grade or status, and its grade and segment panels count only loans that have an amount.
``reconcile_with_mart`` shows the effect on each grade.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.ratios import percentage
from loanrisk.functions.reshape import explode_records, make_struct
from loanrisk.functions.risk import is_risky
from loanrisk.operators.star import dimension_values
from loanrisk.operators.totals import (
    TOTAL_COLUMNS,
    roll_up_totals,
    count_of,
    exposure,
    aggregate_loan_totals,
    mean_of,
    sum_of,
)

PANEL_KEYS = {
    "total": (),
    "status": ("loan_status",),
    "grade": ("grade",),
    "segment": ("grade", "home_ownership"),
}
CUBE_ATTRIBUTES = ("grade", "home_ownership", "term", "emp_length")

# The selected values of a filter. The default, None, matches every non-null value.
FilterValues = Sequence[str] | None


def filter_loans(
    loans: DataFrame, grades: FilterValues = None, statuses: FilterValues = None
) -> DataFrame:
    """Return loans matching both the grade and status filters. An empty filter matches nothing."""
    return loans.where(
        _matches_filter("grade", grades) & _matches_filter("loan_status", statuses)
    )


def filter_options(loans: DataFrame) -> DataFrame:
    """Return the available grade and status filter values, each numbered in code point order."""
    return dimension_values(loans, ["grade", "loan_status"]).select(
        F.col("dimension").alias("filter_name"),
        "value",
        F.col("value_id").cast("int").alias("position"),
    )


def preview(df: DataFrame, key: str, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows ordered by ``key``."""
    return df.orderBy(key).limit(limit)


def build_dashboard_panels(filtered_loans: DataFrame) -> DataFrame:
    """Compute the overall totals and the status, grade and segment panels in a single scan."""
    keys = ["loan_status", "grade", "home_ownership"]
    null_key = F.lit(None).cast("string")
    grouping_sets = [
        make_struct(
            panel=F.lit(panel),
            **{key: F.col(key) if key in panel_keys else null_key for key in keys},
        )
        for panel, panel_keys in PANEL_KEYS.items()
    ]
    panel_totals = (
        aggregate_loan_totals(filtered_loans, *keys)
        .select(explode_records(grouping_sets), *TOTAL_COLUMNS)
        .where((F.col("panel") != "segment") | F.isnotnull("home_ownership"))
    )
    # Empty totals guarantee a "total" row for an empty portfolio without affecting the results.
    empty_totals = aggregate_loan_totals(filtered_loans.limit(0)).withColumn(
        "panel", F.lit("total")
    )
    panels = roll_up_totals(
        panel_totals.unionByName(empty_totals, allowMissingColumns=True).groupBy(
            "panel", *keys
        )
    )

    requires_amount = F.col("panel").isin("grade", "segment")
    loan_count = F.when(requires_amount, count_of("loan_amnt")).otherwise(
        F.col("loans")
    )
    risk_rate = percentage(F.col("risky_loans"), loan_count)
    return panels.select(
        "panel",
        *keys,
        loan_count.alias("loan_count"),
        exposure().alias("total_exposure"),
        mean_of("int_rate").alias("avg_interest_rate"),
        mean_of("annual_inc").alias("avg_annual_income"),
        "risky_loans",
        F.coalesce(risk_rate, F.when(F.col("panel") == "total", 0.0)).alias(
            "risk_rate"
        ),
    )


def sort_panels(panels: DataFrame) -> DataFrame:
    """Sort panels for display: the total, statuses by loan count, then grades and segments."""
    panel_order = F.array_position(F.lit(list(PANEL_KEYS)), F.col("panel"))
    return panels.orderBy(
        panel_order, "grade", "home_ownership", F.desc("loan_count"), "loan_status"
    )


def reconcile_with_mart(loans: DataFrame) -> DataFrame:
    """Compare mart and dashboard counts and risk rates by grade, with counts of excluded loans."""
    is_visible = F.isnotnull("grade") & F.isnotnull("loan_status")
    dashboard_count = F.count_if(is_visible & F.isnotnull("loan_amnt"))
    return loans.groupBy("grade").agg(
        F.count("*").alias("mart_count"),
        F.count_if(~is_visible).alias("hidden_loans"),
        F.count_if(is_visible & F.isnull("loan_amnt")).alias("amountless_loans"),
        dashboard_count.alias("dashboard_count"),
        percentage(F.count_if(is_risky()), F.count("*")).alias("mart_risk_rate"),
        percentage(F.count_if(is_visible & is_risky()), dashboard_count).alias(
            "dashboard_risk_rate"
        ),
    )


def build_risk_cube(
    loans: DataFrame, attributes: Sequence[str] = CUBE_ATTRIBUTES
) -> DataFrame:
    """Compute exposure and risk for every grouping set of ``attributes``, named in ``grouped_by``.

    The cube expands pre-aggregated totals rather than individual loans.
    """
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in attributes]
    )
    grouped_by = (
        F.when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by")
    )
    return roll_up_totals(
        aggregate_loan_totals(loans, *attributes).cube(*attributes), grouped_by
    ).select(
        "grouped_by",
        *attributes,
        F.col("loans").alias("loan_count"),
        sum_of("loan_amnt").alias("total_exposure"),
        mean_of("int_rate").alias("avg_interest_rate"),
        "risky_loans",
        percentage(F.col("risky_loans"), F.col("loans")).alias("risk_rate"),
    )


def compute_vintage_risk(loans: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute volume, risk, trailing risk rate and cumulative exposure by issue month and grade."""
    issue_month = F.trunc("issue_d", "month").alias("issue_month")
    vintages = aggregate_loan_totals(
        loans.where(F.isnotnull("issue_d")), issue_month, "grade"
    )
    month_window = Window.partitionBy("grade").orderBy(
        F.year("issue_month") * 12 + F.month("issue_month")
    )
    trailing_window = month_window.rangeBetween(1 - trailing_months, 0)
    trailing_rate = percentage(
        F.sum("risky_loans").over(trailing_window), F.sum("loans").over(trailing_window)
    )
    return vintages.select(
        "issue_month",
        "grade",
        F.col("loans").alias("loan_count"),
        exposure().alias("total_exposure"),
        "risky_loans",
        percentage(F.col("risky_loans"), F.col("loans")).alias("risk_rate"),
        trailing_rate.alias("trailing_risk_rate"),
        F.sum(exposure()).over(month_window).alias("cumulative_exposure"),
    )


def _matches_filter(column: str, values: FilterValues) -> Column:
    return F.isnotnull(column) if values is None else F.col(column).isin(list(values))
