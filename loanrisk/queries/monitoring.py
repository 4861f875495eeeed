"""Queries for data quality checks, data profiling and job health monitoring."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import monitoring, profiling
from loanrisk.plans.checks import run_checks, store_violations
from loanrisk.queries.folder import load, get_table_path
from loanrisk.session import new_scratch_path


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks on loans and scores and return the results."""
    return run_checks(
        spark,
        get_table_path(data_dir, "loans"),
        get_table_path(data_dir, "past_scores"),
    ).results


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the loans with a non-positive amount or rate."""
    output_path = new_scratch_path(spark, "quality_violations")
    return store_violations(spark, get_table_path(data_dir, "loans"), output_path)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and numeric range of each loan column."""
    return profiling.profile_columns(load(spark, data_dir, "loans"))


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loans and the amount by which they overstate exposure."""
    return profiling.find_duplicate_loans(load(spark, data_dir, "loans"))


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's run outcomes, latest status and failures since its last success."""
    return monitoring.summarize_job_health(load(spark, data_dir, "run_logs"))


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refresh lag of the warehouse, model and scores after each successful load."""
    return monitoring.compute_refresh_lag(load(spark, data_dir, "run_logs"))
