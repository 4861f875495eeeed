"""Ingest CSV files directly into the loan table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.csv_text import normal_name
from loanrisk.operators.ordered import take_lowest_by_key
from loanrisk.operators.parsing import (
    DOUBLE_PARSERS,
    find_cell_errors,
    summarize_files,
    parse_columns,
    find_unparseable_files,
    exclude_rejected_files,
)
from loanrisk.operators.uploads import ACCEPTED, validate_uploads
from loanrisk.schema import LOAN_COLUMNS, REQUIRED_COLUMNS
from loanrisk.sources.csv_files import CsvSource, open_csv
from loanrisk.sources.tables import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``refused`` has one row per rejected file, with the reason."""

    rows_read: int
    rows_loaded: int
    files_refused: int
    refused: DataFrame

    def __str__(self) -> str:
        return (
            f"read {self.rows_read} rows, loaded {self.rows_loaded}, "
            f"refused {self.files_refused} files"
        )


def load_exports(
    spark: SparkSession, source: CsvSource, table: str, max_rows: int | None = None
) -> LoadReport:
    """Overwrite ``table`` with the loans from bulk exports, without row-level filtering.

    A file with an unparseable number is rejected entirely, while the other files still load. A
    missing input or loan column fails the job. ``max_rows`` limits the read to the first rows, for
    a quick trial load.
    """
    exports = open_csv(spark, source).renamed(normal_name)
    exports.require(REQUIRED_COLUMNS)
    raw_rows = exports.select(REQUIRED_COLUMNS)
    if max_rows is not None:
        raw_rows = limit_export_rows(raw_rows, max_rows)
    parsed = parse_columns(raw_rows, DOUBLE_PARSERS)
    file_stats = summarize_files(parsed)
    rejected_files = find_unparseable_files(file_stats)
    replace_table(exclude_rejected_files(parsed, rejected_files), table)
    rows_loaded = F.sum(F.when(F.isnull("reason"), F.col("rows")))
    counts = file_stats.agg(
        F.zeroifnull(F.sum("rows")), F.zeroifnull(rows_loaded), F.count("reason")
    )
    return _log_load_report(
        table, LoadReport(*counts.first(), exports.with_file_names(rejected_files))
    )


def limit_export_rows(raw_rows: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows in input order across all files, valid or not."""
    head = take_lowest_by_key(raw_rows, "row_id", max_rows)
    logger.info("Read %d rows of at most %d", head.count(), max_rows)
    return head


def load_uploads(spark: SparkSession, source: CsvSource, table: str) -> LoadReport:
    """Overwrite ``table`` with the complete loans from uploads that pass validation.

    If no upload is accepted, the table is left unchanged.
    """
    uploads = validate_uploads(open_csv(spark, source))
    rows_read, rows_loaded, rejected_count, accepted_count = uploads.verdicts.agg(
        F.zeroifnull(F.sum("lines_read")),
        F.zeroifnull(F.sum("lines_loaded")),
        F.count_if(F.col("verdict") != ACCEPTED),
        F.count_if(F.col("verdict") == ACCEPTED),
    ).first()
    if accepted_count:
        replace_table(uploads.loans(), table)
    return _log_load_report(
        table, LoadReport(rows_read, rows_loaded, rejected_count, uploads.refused())
    )


def store_cell_errors(spark: SparkSession, source: CsvSource, table: str) -> DataFrame:
    """Overwrite ``table`` with every unparseable amount, rate or date in the source CSV files."""
    exports = open_csv(spark, source).renamed(normal_name)
    return replace_table(
        exports.with_file_names(find_cell_errors(exports.select(LOAN_COLUMNS))), table
    )


def _log_load_report(table: str, report: LoadReport) -> LoadReport:
    logger.info("%s: %s", table, report)
    return report
