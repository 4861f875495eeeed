"""Reporting queries for the loan portfolio."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import distributions, outlook, portfolio, selections
from loanrisk.operators.portfolio import FilterValues
from loanrisk.plans.dashboards import publish_dashboard, open_portfolio_dashboard
from loanrisk.queries.folder import load, get_table_path
from loanrisk.session import new_scratch_path


def portfolio_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return its KPIs and its status, grade and segment panels."""
    dashboard = open_portfolio_dashboard(spark, get_table_path(data_dir, "loans"))
    return portfolio.sort_panels(
        publish_dashboard(dashboard, new_scratch_path(spark, "dashboard"))["panels"]
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades and statuses available as dashboard filters."""
    return portfolio.filter_options(load(spark, data_dir, "loans"))


def filter_portfolio(
    spark: SparkSession,
    data_dir: str,
    grades: FilterValues = ("C", "D", "E"),
    statuses: FilterValues = None,
) -> DataFrame:
    """Filter loans by the given grades and statuses."""
    return portfolio.filter_loans(load(spark, data_dir, "loans"), grades, statuses)


def preview_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 loans that match the default filter."""
    return portfolio.preview(_load_dashboard_loans(spark, data_dir), "id")


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for each saved selection."""
    return selections.compute_kpis(*_load_loans_and_selections(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by status for each saved selection, in descending order of count."""
    return selections.status_counts(*_load_loans_and_selections(spark, data_dir))


def grade_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure, mean interest rate and risk rate by grade for each saved selection."""
    return selections.build_grade_panels(*_load_loans_and_selections(spark, data_dir))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure and risk by grade and home ownership for each saved selection."""
    return selections.compute_segment_risk(*_load_loans_and_selections(spark, data_dir))


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 riskiest grade and home ownership segments for each saved selection."""
    return selections.top_risk_segments(*_load_loans_and_selections(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the loan amount by grade."""
    return distributions.amount_box_stats(_load_dashboard_loans(spark, data_dir))


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of amount, rate, installment and income by grade."""
    return distributions.measure_quantiles(_load_dashboard_loans(spark, data_dir))


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of exposure and risk over the borrower attributes, including all subtotals."""
    return portfolio.build_risk_cube(load(spark, data_dir, "loans"))


def vintage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lending volume and risk rate by issue month and grade."""
    return portfolio.compute_vintage_risk(load(spark, data_dir, "loans"))


def mart_dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart and dashboard risk rates by grade."""
    return portfolio.reconcile_with_mart(load(spark, data_dir, "loans"))


def portfolio_runoff(
    spark: SparkSession, data_dir: str, start: date = date(2024, 1, 1)
) -> DataFrame:
    """Project balance, interest and principal of current loans by month and grade until payoff."""
    return outlook.project_runoff(load(spark, data_dir, "loans"), start)


def _load_dashboard_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.filter_loans(load(spark, data_dir, "loans"))


def _load_loans_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "loans"), load(spark, data_dir, "selections")
