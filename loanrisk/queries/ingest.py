"""Queries for reading, validating and loading CSV exports and uploads."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk import schema
from loanrisk.operators.parsing import find_cell_errors, with_missing_as_null
from loanrisk.operators.profiling import profile_raw_columns
from loanrisk.operators.uploads import compare_header_rules, validate_uploads
from loanrisk.plans.ingest import limit_export_rows, load_uploads
from loanrisk.plans.staged import LENIENT_RULES, run_staged_load
from loanrisk.queries.folder import load, load_uploaded_files
from loanrisk.schema import REQUIRED_COLUMNS
from loanrisk.session import new_scratch_path
from loanrisk.sources.csv_files import read_staging, with_upload_keys, write_staging
from loanrisk.sources.tables import read_table, read_table_or_empty, replace_table


def ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete loans from all valid uploads and return the resulting loan table."""
    output_path = new_scratch_path(spark, "fact_loans")
    load_uploads(spark, load_uploaded_files(spark, data_dir), output_path)
    return with_upload_keys(
        read_table_or_empty(spark, output_path, schema.LOADED_LOANS)
    )


def ingest_staged_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a staged load of the uploads with lenient rules and return the typed loan table."""
    staging_path = new_scratch_path(spark, "staging")
    output_path = new_scratch_path(spark, "fact_loans")
    run_staged_load(
        spark,
        load_uploaded_files(spark, data_dir),
        staging_path,
        output_path,
        LENIENT_RULES,
    )
    return read_table(spark, output_path)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result, missing columns and loadable row count."""
    validation_results = validate_uploads(load_uploaded_files(spark, data_dir)).verdicts
    return with_upload_keys(validation_results.drop("file_name"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both normalization rules on each uploaded column name and flag collisions."""
    return with_upload_keys(
        compare_header_rules(load_uploaded_files(spark, data_dir).headers)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded line into fields using its own file's header."""
    return with_upload_keys(load_uploaded_files(spark, data_dir).cells())


def csv_scan_capped(
    spark: SparkSession, data_dir: str, max_rows: int = 500_000
) -> DataFrame:
    """Read the loan columns of the first ``max_rows`` raw rows as strings for a quick first load."""
    raw_loans = load(spark, data_dir, "raw_loans").select("row_id", *REQUIRED_COLUMNS)
    return with_missing_as_null(limit_export_rows(raw_loans, max_rows))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw export to a staging directory as CSV and read it back."""
    staging_path = new_scratch_path(spark, "staging")
    write_staging(load(spark, data_dir, "raw_loans"), staging_path)
    return read_staging(spark, staging_path, schema.RAW_LOANS)


def raw_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the unparseable amounts, rates and dates in the raw export."""
    errors = find_cell_errors(load(spark, data_dir, "raw_loans"))
    return replace_table(errors, new_scratch_path(spark, "raw_cell_errors"))


def raw_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells, longest cell and estimated distinct values per column of the raw export."""
    return profile_raw_columns(load(spark, data_dir, "raw_loans"))
