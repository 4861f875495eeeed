"""Daily ETL job that loads the typed loan table through a staging directory.

The output has a sequential ``id``, exact decimal measures and a parsed issue date.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.cells import parse_number
from loanrisk.functions.csv_text import lower_name, normal_name
from loanrisk.operators.ordered import sort_within_groups, with_row_numbers
from loanrisk.operators.parsing import (
    DECIMAL_AND_DATE_PARSERS,
    summarize_files,
    parse_columns,
    find_unparseable_files,
    exclude_rejected_files,
)
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.schema import LOAN_COLUMNS
from loanrisk.sources.csv_files import CsvFiles, CsvSource, open_csv
from loanrisk.sources.tables import replace_table
from loanrisk.sources.versions import Version, publish_once

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRules:
    """Normalization and validation rules for a staged load.

    Attributes:
        header_rule: function that normalizes header names.
        require_columns: a missing loan column fails the run instead of loading as null.
        bare_zero_rate_is_missing: a rate of ``0`` loads as null, while ``0%`` stays zero.
    """

    header_rule: Callable[[Column], Column]
    require_columns: bool
    bare_zero_rate_is_missing: bool


STRICT_RULES = LoadRules(
    lower_name, require_columns=True, bare_zero_rate_is_missing=False
)
LENIENT_RULES = LoadRules(
    normal_name, require_columns=False, bare_zero_rate_is_missing=True
)


class StagedReport(NamedTuple):
    """The counts after each stage, and one row per rejected file."""

    extract: dict
    transform: dict
    load: dict
    refused: DataFrame


def run_staged_load(
    spark: SparkSession,
    source: CsvSource,
    staging_dir: str,
    table: str,
    rules: LoadRules = STRICT_RULES,
) -> StagedReport:
    """Atomically rebuild the typed loan table from CSV files.

    ``staging_dir`` is specific to one run, so name it by date. Rerunning with the same directory
    resumes after the last completed stage. A file with an unparseable value is rejected entirely.
    """

    def run_stage(name: str, write: Callable[..., dict], *inputs) -> Version:
        version = publish_once(
            spark, f"{staging_dir}/{name}", partial(write, spark, *inputs)
        )
        logger.info("After %s: %s", name, version.notes)
        return version

    extracted = run_stage("extract", _extract, source)
    transformed = run_stage("transform", _transform, extracted, rules)
    staged = CsvFiles(
        spark.read.parquet(transformed.path),
        spark.read.parquet(f"{extracted.path}/records"),
        extracted.notes["tagged"],
    )
    loaded = run_stage("load", _load, staged, table, rules)
    rejected_files = spark.read.parquet(loaded.path)
    return StagedReport(
        extracted.notes, transformed.notes, loaded.notes, rejected_files
    )


def _extract(spark: SparkSession, source: CsvSource, path: str) -> dict:
    """Stage all headers and raw record text as Parquet, so reads can be split across tasks."""
    raw = open_csv(spark, source)
    raw.headers.write.parquet(f"{path}/headers")
    raw.records.write.parquet(f"{path}/records")
    row_count = spark.read.parquet(f"{path}/records").count()
    return {
        "rows": row_count,
        "columns": _get_max_column_count(raw.headers),
        "tagged": raw.tagged,
    }


def _transform(
    spark: SparkSession, extracted: Version, rules: LoadRules, path: str
) -> dict:
    """Normalize the header names. The records do not change, so they are not copied again."""
    headers = spark.read.parquet(f"{extracted.path}/headers")
    headers.withColumn("names", F.transform("names", rules.header_rule)).write.parquet(
        path
    )
    return {"rows": extracted.notes["rows"], "columns": extracted.notes["columns"]}


def _load(
    spark: SparkSession, staged: CsvFiles, table: str, rules: LoadRules, path: str
) -> dict:
    """Parse and load rows from accepted files with sequential IDs, and record rejected files."""
    if rules.require_columns:
        staged.require(LOAN_COLUMNS)
    raw_rows = staged.select(LOAN_COLUMNS)
    if rules.bare_zero_rate_is_missing:
        rate = F.col("int_rate")
        raw_rows = raw_rows.withColumn(
            "int_rate", F.when(~parse_number(rate).eqNullSafe(0), rate)
        )
    parsed = parse_columns(raw_rows, DECIMAL_AND_DATE_PARSERS)
    file_stats = summarize_files(parsed)

    blank_header_files = staged.headers.where(F.size("names") == 0).select(
        "file_id", F.lit("blank header")
    )
    staged.with_file_names(
        find_unparseable_files(file_stats).union(blank_header_files)
    ).write.parquet(path)
    rejected_files = spark.read.parquet(path)
    accepted_files = file_stats.join(rejected_files, "file_id", "left_anti")
    numbered = _with_serial_ids(
        exclude_rejected_files(parsed, rejected_files), accepted_files
    )
    stored = replace_table(numbered.select("id", *LOAN_COLUMNS), table)
    return {"rows": stored.count(), "files_refused": rejected_files.count()}


def _with_serial_ids(rows: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Assign IDs in input order, using per-file offsets unless row IDs interleave or have gaps."""
    if not file_stats.where("last_row - first_row + 1 <> rows").isEmpty():
        return with_row_numbers(rows, "id", ["row_id"])
    offsets = (
        sort_within_groups(file_stats, ["first_row"])
        .running_sum("through", F.col("rows"))
        .frame()
        .select("file_id", (F.col("through") - F.col("last_row")).alias("shift"))
    )
    rows_with_offsets = rows.join(broadcast_if_small(offsets), "file_id")
    return rows_with_offsets.withColumn("id", F.col("row_id") + F.col("shift"))


def _get_max_column_count(headers: DataFrame) -> int:
    return headers.agg(F.max(F.size("names"))).first()[0] or 0
