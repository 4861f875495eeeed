"""Streaming jobs for new loans and loan change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanrisk import schema
from loanrisk.operators.marts import risk_by_grade
from loanrisk.operators.quality import evaluate_daily_checks
from loanrisk.operators.totals import aggregate_loan_totals
from loanrisk.plans.merging import LiveLoans
from loanrisk.sources.tables import replace_table
from loanrisk.streaming.runner import FileStreamSource


def start_merging(
    spark: SparkSession, source: FileStreamSource, loans: LiveLoans
) -> StreamingQuery:
    """Merge incoming changes into a live loan table, handling late and duplicate events."""
    changes = source.read(spark, schema.LOAN_CHANGES)
    return source.start(
        changes, loans.location, lambda batch_df, _: loans.apply(batch_df)
    )


def start_grade_mart(
    spark: SparkSession, source: FileStreamSource, location: str
) -> StreamingQuery:
    """Update the risk-by-grade mart as new loans arrive. Streaming state is one row per grade."""

    def write_mart(totals: DataFrame, _batch_id: int) -> None:
        replace_table(risk_by_grade(totals), location)

    totals = aggregate_loan_totals(source.read(spark, schema.LOANS), "grade")
    return source.start(totals, location, write_mart, "complete")


def start_change_checks(
    spark: SparkSession, source: FileStreamSource, location: str
) -> StreamingQuery:
    """Update the daily results of the amount and rate quality checks as changes arrive.

    There is no watermark, so each change is counted once on its event date, even if late.
    """
    daily_results = evaluate_daily_checks(source.read(spark, schema.LOAN_CHANGES))
    return source.start(
        daily_results,
        location,
        lambda batch_df, _: replace_table(batch_df, location),
        "complete",
    )
