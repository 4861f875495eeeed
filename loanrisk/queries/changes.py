"""Queries for merging loan changes and analyzing loan history."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import history, outlook
from loanrisk.operators.changes import change_effects
from loanrisk.plans.incremental import IncrementalMart
from loanrisk.plans.merging import merge_changes
from loanrisk.queries.folder import load, get_table_path
from loanrisk.session import new_scratch_path
from loanrisk.sources.tables import replace_table


def loans_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the loans, then write and return the resulting table."""
    changes = load(spark, data_dir, "loan_changes")
    output_path = new_scratch_path(spark, "loans")
    return merge_changes(spark, get_table_path(data_dir, "loans"), changes, output_path)


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans inserted, deleted or updated by the changes, with the exposure delta."""
    return change_effects(*_load_loans_and_changes(spark, data_dir))


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the risk-by-grade mart with each batch of changes and return it."""
    loans, changes = _load_loans_and_changes(spark, data_dir)
    mart = IncrementalMart(spark, new_scratch_path(spark, "incremental_mart"))
    mart.start_from(loans)
    mart.catch_up(changes)
    return mart.read()


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status history, with one row per loan and status period."""
    periods = history.status_history(*_load_loans_and_changes(spark, data_dir))
    return replace_table(periods, new_scratch_path(spark, "loan_status_history"))


def month_end_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end snapshots of loan count, exposure and risk rate by grade."""
    return history.month_end_portfolio(*_load_loans_and_changes(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition frequencies between loan statuses."""
    return history.status_transitions(*_load_loans_and_changes(spark, data_dir))


def status_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the portfolio's status distribution over the next 12 updates."""
    return history.status_projection(*_load_loans_and_changes(spark, data_dir))


def grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the changes regrade or delete the existing loans of each grade."""
    return history.grade_migration(*_load_loans_and_changes(spark, data_dir))


def loan_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active loans at risk and the survival rate (share not yet risky) by grade and age."""
    return outlook.compute_survival_curve(*_load_loans_and_changes(spark, data_dir))


def _load_loans_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "loans"), load(spark, data_dir, "loan_changes")
