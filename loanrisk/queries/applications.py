"""Queries for validating, scoring and monitoring loan applications."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.ml.features import filter_complete_loans
from loanrisk.operators import drift
from loanrisk.operators.applications import rejection_reasons, valid_requests
from loanrisk.operators.scaling import repartition_small_scan
from loanrisk.plans.modelling import score_requests, validate_and_store_requests
from loanrisk.queries.folder import load, get_table_path, train_and_save_model
from loanrisk.schema import FEATURES
from loanrisk.session import new_scratch_path


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected requests and return both with their errors and parsed features."""
    output_path = new_scratch_path(spark, "requests")
    accepted, rejected = validate_and_store_requests(
        spark, get_table_path(data_dir, "applications"), output_path
    )
    return accepted.unionByName(rejected).select(
        "request_id", "accepted", "errors", *FEATURES
    )


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the risk score and segment of each valid request."""
    requests_path = get_table_path(data_dir, "applications")
    output_path = new_scratch_path(spark, "requests")
    return score_requests(
        spark, train_and_save_model(spark, data_dir), requests_path, output_path
    ).accepted


def rejections_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by calling system and field."""
    return rejection_reasons(
        repartition_small_scan(load(spark, data_dir, "applications"))
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in valid requests that were not seen in training, which the model ignores."""
    return drift.unseen_categories(*_load_loans_and_requests(spark, data_dir))


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between the training loans and the applications."""
    return drift.feature_drift(*_load_loans_and_requests(spark, data_dir))


def _load_loans_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = valid_requests(
        repartition_small_scan(load(spark, data_dir, "applications"))
    )
    return filter_complete_loans(load(spark, data_dir, "loans")), requests
