"""Validation of user-uploaded files: headers, interest rates and row completeness."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.cells import all_not_null
from loanrisk.functions.csv_text import lower_name, normal_name
from loanrisk.functions.ratios import percentage
from loanrisk.functions.risk import is_risky
from loanrisk.operators.parsing import (
    DOUBLE_PARSERS,
    PARSE_ERRORS_COLUMN,
    parse_columns,
    exclude_rejected_files,
)
from loanrisk.operators.portfolio import filter_loans
from loanrisk.schema import REQUIRED_COLUMNS
from loanrisk.session import checkpoint
from loanrisk.sources.csv_files import CsvFiles, find_missing_columns

ACCEPTED = "accepted"

# Portfolio reports can only use an uploaded loan if these columns are non-null.
REQUIRED_UPLOAD_COLUMNS = ("loan_amnt", "int_rate", "annual_inc", "loan_status")

KPI_COLUMNS = ("total_loans", "total_amount", "avg_rate", "avg_income", "risk_rate")


class ValidatedUploads(NamedTuple):
    """Parsed rows, plus a validation result per file with its missing columns and line counts."""

    parsed: DataFrame
    verdicts: DataFrame

    def refused(self) -> DataFrame:
        """Return the validation results for rejected files."""
        return self.verdicts.where(F.col("verdict") != ACCEPTED)

    def loans(self) -> DataFrame:
        """Return the loans from accepted files with no nulls in ``REQUIRED_UPLOAD_COLUMNS``."""
        return exclude_rejected_files(
            self.parsed.where(all_not_null(REQUIRED_UPLOAD_COLUMNS)), self.refused()
        )

    def with_headline_figures(self) -> DataFrame:
        """Return the validation results with the dashboard ``KPI_COLUMNS`` for each file."""
        kpi_aggs = [
            F.count("*"),
            F.sum("loan_amnt"),
            F.avg("int_rate"),
            F.avg("annual_inc"),
        ]
        kpi_aggs.append(percentage(F.count_if(is_risky()), F.count("*")))
        file_kpis = filter_loans(self.loans()).groupBy("file_id").agg(*kpi_aggs)
        joined = self.verdicts.join(
            file_kpis.toDF("file_id", *KPI_COLUMNS), "file_id", "left"
        )
        return joined.fillna(0, ["total_loans", "total_amount", "risk_rate"])


def validate_uploads(uploads: CsvFiles) -> ValidatedUploads:
    """Parse the uploaded files once and validate each of them.

    A file is rejected as ``missing_columns``, ``repeated_column`` or ``bad_rate``, whichever
    applies first. Unparseable numbers in other columns are treated as null.
    """
    uploads = uploads.renamed(normal_name)
    parsed = checkpoint(parse_columns(uploads.select(REQUIRED_COLUMNS), DOUBLE_PARSERS))
    file_stats = parsed.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.count_if(all_not_null(REQUIRED_UPLOAD_COLUMNS)).alias("complete_lines"),
        F.bool_or(F.col(PARSE_ERRORS_COLUMN).contains("int_rate")).alias(
            "has_bad_rate"
        ),
    )
    missing_columns = find_missing_columns(F.col("names"), REQUIRED_COLUMNS)
    required_names = F.filter("names", lambda name: name.isin(*REQUIRED_COLUMNS))
    validation_status = (
        F.when(F.size(missing_columns) > 0, "missing_columns")
        .when(F.size(required_names) > len(REQUIRED_COLUMNS), "repeated_column")
        .when(F.col("has_bad_rate"), "bad_rate")
        .otherwise(ACCEPTED)
    )
    lines_loaded = F.when(F.col("verdict") == ACCEPTED, F.col("complete_lines"))
    validation_results = (
        uploads.headers.join(file_stats, "file_id", "left")
        .withColumn("verdict", validation_status)
        .select(
            "file_id",
            "file_name",
            "verdict",
            missing_columns.alias("missing_columns"),
            F.zeroifnull("lines").alias("lines_read"),
            F.zeroifnull(lines_loaded).alias("lines_loaded"),
        )
    )
    return ValidatedUploads(parsed, checkpoint(validation_results))


def compare_header_rules(headers: DataFrame) -> DataFrame:
    """Apply both normalization rules to each header name and flag ``normal_name`` collisions."""
    raw_name = F.col("raw_name")
    normalized = F.get("normal_names", "index")
    occurrences = F.size("normal_names") - F.size(
        F.array_remove("normal_names", normalized)
    )
    return (
        headers.withColumn("normal_names", F.transform("names", normal_name))
        .select(
            "file_id", "normal_names", F.posexplode("names").alias("index", "raw_name")
        )
        .select(
            "file_id",
            (F.col("index") + 1).alias("position"),
            raw_name,
            lower_name(raw_name).alias("lower_name"),
            normalized.alias("normal_name"),
            (occurrences > 1).alias("collides"),
        )
    )
