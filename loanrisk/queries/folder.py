"""Helpers for loading query input tables and setting up output locations."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanrisk import schema
from loanrisk.operators.scaling import repartition_small_scan
from loanrisk.plans.modelling import train_model
from loanrisk.session import new_scratch_path
from loanrisk.sources.csv_files import CsvFiles, from_uploads
from loanrisk.sources.database import Database

JDBC_URL_SETTING = "spark.loanrisk.jdbcUrl"

SCHEMAS = {
    "loans": schema.LOANS,
    "loan_changes": schema.LOAN_CHANGES,
    "raw_loans": schema.RAW_LOANS,
    "uploads": schema.UPLOADS,
    "upload_lines": schema.UPLOAD_LINES,
    "applications": schema.APPLICATIONS,
    "past_scores": schema.PAST_SCORES,
    "run_logs": schema.RUN_LOGS,
    "selections": schema.SELECTIONS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def load_uploaded_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Load the CSV files stored in the ``uploads`` and ``upload_lines`` tables."""
    lines = repartition_small_scan(load(spark, data_dir, "upload_lines"))
    return from_uploads(load(spark, data_dir, "uploads"), lines)


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train a model on the loans in ``data_dir``, save it to shared storage and return its path."""
    model_path = new_scratch_path(spark, "model")
    train_model(spark, get_table_path(data_dir, "loans"), model_path)
    return model_path


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty catalog database in shared storage and return its name."""
    name = f"loanrisk_{uuid.uuid4().hex[:12]}"
    location = new_scratch_path(spark, "database")
    spark.sql(f"CREATE DATABASE {name} LOCATION :location", {"location": location})
    return name


def get_jdbc_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.loanrisk.jdbcUrl``.

    If unset, fall back to a new embedded database, accessible only in a local session's process.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return (
        Database(url)
        if url
        else Database.embedded(spark, new_scratch_path(spark, "derby"))
    )
