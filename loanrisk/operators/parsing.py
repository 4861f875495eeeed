"""Parse the string columns of loan files into typed columns and report parse errors."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.cells import (
    null_if_missing,
    parse_date,
    parse_exact_number,
    parse_number,
    strip_percent_signs,
)
from loanrisk.functions.reshape import explode_records, make_struct
from loanrisk.operators.scaling import broadcast_if_small, apply_join_hint
from loanrisk.schema import MEASURES
from loanrisk.session import checkpoint

Parser = Callable[[Column], Column]

PARSE_ERRORS_COLUMN = "faulty_columns"


def _build_measure_parsers(parse: Parser) -> dict[str, Parser]:
    return {
        **dict.fromkeys(MEASURES, parse),
        "int_rate": lambda cell: parse(strip_percent_signs(cell)),
    }


DOUBLE_PARSERS = _build_measure_parsers(parse_number)
DECIMAL_AND_DATE_PARSERS = {
    **_build_measure_parsers(parse_exact_number),
    "issue_d": parse_date,
}


def with_missing_as_null(df: DataFrame) -> DataFrame:
    """Replace empty cells and missing-value tokens with null in every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_missing(F.col(name)) for name in string_columns}
    )


def parse_columns(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Parse columns whose missing values are already null.

    An unparseable value also becomes null, and its column is listed in ``PARSE_ERRORS_COLUMN``.
    """
    parsed_df = df.withColumns(
        {f"_{name}": parse(F.col(name)) for name, parse in parsers.items()}
    )
    parse_errors = [
        F.when(F.isnotnull(name) & F.isnull(f"_{name}"), name) for name in parsers
    ]
    return parsed_df.select(
        *[
            F.col(f"_{name}" if name in parsers else name).alias(name)
            for name in df.columns
        ],
        F.concat_ws(",", *parse_errors).alias(PARSE_ERRORS_COLUMN),
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return a checkpointed summary of each file's row count and first and last row ids.

    If a file contains unparseable values, ``reason`` identifies the first failing row.
    """
    error = F.min(
        F.when(
            F.col(PARSE_ERRORS_COLUMN) != "", F.struct("row_id", PARSE_ERRORS_COLUMN)
        )
    )
    reason = F.format_string(
        "unreadable %s in row %d", error[PARSE_ERRORS_COLUMN], error["row_id"]
    )
    summaries = parsed_df.groupBy("file_id", PARSE_ERRORS_COLUMN).agg(
        F.count("*").alias("rows"),
        F.min("row_id").alias("row_id"),
        F.max("row_id").alias("last"),
    )
    return checkpoint(
        summaries.groupBy("file_id").agg(
            F.sum("rows").alias("rows"),
            F.min("row_id").alias("first_row"),
            F.max("last").alias("last_row"),
            F.when(error.isNotNull(), reason).alias("reason"),
        )
    )


def find_unparseable_files(summaries: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``reason`` for files where ``summarize_files`` found parse errors."""
    return summaries.select("file_id", "reason").dropna()


def exclude_rejected_files(parsed_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop all rows from rejected files, so each file loads in full or not at all."""
    valid_df = parsed_df.join(
        apply_join_hint(rejected_df.select("file_id")), "file_id", "left_anti"
    )
    return valid_df.select(*parsed_df.columns).drop(PARSE_ERRORS_COLUMN)


def find_cell_errors(raw_df: DataFrame) -> DataFrame:
    """Return the raw value of each unparseable amount, rate or date, and its file's error count."""
    checks = []
    for name, parse in {**DOUBLE_PARSERS, "issue_d": parse_date}.items():
        cell = F.col(name)
        is_invalid = null_if_missing(cell).isNotNull() & parse(cell).isNull()
        checks.append(
            make_struct(column_name=F.lit(name), raw_value=F.when(is_invalid, cell))
        )
    errors = checkpoint(
        raw_df.select("row_id", "file_id", explode_records(checks)).dropna(
            subset="raw_value"
        )
    )
    error_counts = errors.groupBy("file_id").agg(F.count("*").alias("errors_in_file"))
    return errors.join(broadcast_if_small(error_counts), "file_id").select(
        "row_id", "column_name", "file_id", "raw_value", "errors_in_file"
    )
