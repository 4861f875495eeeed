"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.marts import by_grade
from loanrisk.operators.uploads import ACCEPTED
from loanrisk.plans.merging import LiveLoans
from loanrisk.queries.folder import load, get_table_path, train_and_save_model
from loanrisk.session import new_scratch_path
from loanrisk.sources.csv_files import with_upload_keys
from loanrisk.sources.tables import read_table
from loanrisk.streaming.applications import start_scoring, start_traffic_monitor
from loanrisk.streaming.loans import (
    start_change_checks,
    start_grade_mart,
    start_merging,
)
from loanrisk.streaming.runner import FileStreamSource
from loanrisk.streaming.uploads import start_loading


def score_applications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scoring job and return the appended scores, one per valid request."""
    source = FileStreamSource(get_table_path(data_dir, "applications"))
    output_path = new_scratch_path(spark, "scoring")
    start_scoring(
        spark, train_and_save_model(spark, data_dir), source, output_path
    ).awaitTermination()
    return read_table(spark, f"{output_path}/scores")


def application_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly request counts, rejections and requested amounts."""
    source = FileStreamSource(get_table_path(data_dir, "applications"))
    output_path = new_scratch_path(spark, "traffic")
    start_traffic_monitor(spark, source, output_path).awaitTermination()
    return read_table(spark, output_path)


def ingest_uploads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the upload stream and return each upload's accepted flag, loans loaded and exposure."""
    source = FileStreamSource(get_table_path(data_dir, "uploads"))
    output_path = new_scratch_path(spark, "uploads")
    start_loading(
        spark, source, get_table_path(data_dir, "upload_lines"), output_path
    ).awaitTermination()
    totals_by_file = (
        read_table(spark, f"{output_path}/loans")
        .groupBy("file_id")
        .agg(F.count("*").alias("loans"), F.sum("loan_amnt").alias("exposure"))
    )
    uploads = read_table(spark, f"{output_path}/verdicts").join(
        totals_by_file, "file_id", "left"
    )
    return with_upload_keys(uploads).select(
        "upload_id",
        (F.col("verdict") == ACCEPTED).alias("accepted"),
        F.zeroifnull("loans").alias("loans_loaded"),
        F.zeroifnull("exposure").alias("total_exposure"),
    )


def loans_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change stream into the live loan table and return the result."""
    loans = LiveLoans(spark, new_scratch_path(spark, "live_loans"))
    loans.start_from(load(spark, data_dir, "loans"))
    start_merging(
        spark, FileStreamSource(get_table_path(data_dir, "loan_changes")), loans
    ).awaitTermination()
    return loans.read()


def mart_risk_by_grade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all loans into the risk-by-grade mart and return the result."""
    source = FileStreamSource(get_table_path(data_dir, "loans"))
    output_path = new_scratch_path(spark, "mart_risk_by_grade")
    start_grade_mart(spark, source, output_path).awaitTermination()
    return by_grade(read_table(spark, output_path))


def quality_checks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily results of the amount and rate checks on loan changes."""
    source = FileStreamSource(get_table_path(data_dir, "loan_changes"))
    output_path = new_scratch_path(spark, "daily_verdicts")
    start_change_checks(spark, source, output_path).awaitTermination()
    return read_table(spark, output_path)
