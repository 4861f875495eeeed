"""Read CSV files using each file's own header.

Column order, spelling and count vary between senders, so a set of files is represented as two
DataFrames: one of file headers and one of raw records. Normalizing column names then affects only
the headers, and records are parsed and their columns selected by name on demand.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.cells import null_if_missing
from loanrisk.functions.csv_text import (
    is_blank,
    split_header,
    unquoted,
    split_raw_fields,
)
from loanrisk.operators.parsing import with_missing_as_null
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.sources.csv_scan import scan_records
from loanrisk.sources.text_files import TextSource
from loanrisk.sources.versions import get_current_folder, publish

ORIGIN_COLUMNS = ("row_id", "file_id")

_ROWS_PER_STAGED_FILE = 500_000

# Quotes inside a quoted field are escaped by doubling. There is no other escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when a file is missing required columns."""


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, split into records but not yet parsed.

    Attributes:
        headers: One row per file, with ``file_id``, ``file_name`` and ``names``.
        records: One row per record, with ``row_id`` (read order), ``file_id`` and the raw ``line``.
        tagged: Whether the files contain their own ``row_id`` and ``file_id`` lineage columns,
            which are used instead of each row's position in these files.
    """

    headers: DataFrame
    records: DataFrame
    tagged: bool = False

    def renamed(self, rename_fn: Callable[[Column], Column]) -> CsvFiles:
        """Return a copy with ``rename_fn`` applied to every column name in the headers."""
        return replace(
            self,
            headers=self.headers.withColumn("names", F.transform("names", rename_fn)),
        )

    def require(self, columns: Sequence[str]) -> None:
        """Raise ``MissingColumnsError`` for the first file that is missing a required column."""
        missing_columns = find_missing_columns(
            F.col("names"), self._with_tags(columns)
        ).alias("absent")
        invalid_files = self.headers.select(
            "file_id", "file_name", missing_columns
        ).where(F.size("absent") > 0)
        if first := invalid_files.orderBy("file_id").first():
            raise MissingColumnsError(
                f"{first.file_name} lacks the columns {', '.join(first.absent)}"
            )

    def cells(self) -> DataFrame:
        """Parse records into cell arrays, truncated or padded to the header width.

        Missing cells are null. Files without a header are skipped.
        """
        widths = self.headers.select("file_id", F.size("names").alias("width")).where(
            "width > 0"
        )
        parsed_cells = F.transform(
            F.sequence(F.lit(0), F.col("width") - 1),
            lambda index: _parse_cell(index),
        )
        joined = self._split().join(broadcast_if_small(widths), "file_id")
        return joined.select(*ORIGIN_COLUMNS, parsed_cells.alias("cells"))

    def select(self, columns: Sequence[str]) -> DataFrame:
        """Return the given columns as strings, along with ``row_id`` and ``file_id``.

        Missing cells and columns are null. For duplicate column names, the first is used.
        """
        selected_columns = self._with_tags(columns)
        indexes = {
            f"_{name}": (F.array_position("names", name) - 1).cast("int")
            for name in selected_columns
        }
        indexes_by_file = self.headers.withColumns(indexes).select("file_id", *indexes)
        parsed_columns = {
            name: _parse_cell(F.col(f"_{name}")) for name in selected_columns
        }
        parsed_df = (
            self._split()
            .join(broadcast_if_small(indexes_by_file), "file_id")
            .withColumns(parsed_columns)
        )
        return parsed_df.select(
            *[F.col(name).cast("bigint") for name in ORIGIN_COLUMNS], *columns
        )

    def with_file_names(self, df: DataFrame) -> DataFrame:
        """Add ``file_name`` to a DataFrame keyed by ``file_id``. Tagged files get ``file_id=N``."""
        if self.tagged:
            return df.withColumn("file_name", F.format_string("file_id=%d", "file_id"))
        return df.join(self.headers.select("file_id", "file_name"), "file_id")

    def _split(self) -> DataFrame:
        return self.records.select(
            *ORIGIN_COLUMNS, split_raw_fields(F.col("line")).alias("cells")
        )

    def _with_tags(self, columns: Sequence[str]) -> list[str]:
        return [*ORIGIN_COLUMNS, *columns] if self.tagged else list(columns)


def find_missing_columns(header_names: Column, required: Sequence[str]) -> Column:
    """Return the ``required`` columns that are missing from a header, preserving their order."""
    return F.array_except(F.lit(list(required)), header_names)


def from_uploads(uploads: DataFrame, upload_lines: DataFrame) -> CsvFiles:
    """Build ``CsvFiles`` from the header and line tables landed by an upload service."""
    file_id = F.col("upload_id").alias("file_id")
    headers = uploads.select(
        file_id, "file_name", split_header(F.col("header_line")).alias("names")
    )
    records = upload_lines.where(~is_blank(F.col("csv_line"))).select(
        F.col("line_id").alias("row_id"), file_id, F.col("csv_line").alias("line")
    )
    return CsvFiles(headers, records)


def with_upload_keys(df: DataFrame) -> DataFrame:
    """Rename the lineage columns to match the keys of the upload tables."""
    return df.withColumnsRenamed({"row_id": "line_id", "file_id": "upload_id"})


@dataclass(frozen=True)
class CsvFolder:
    """CSV files in storage, each with a header as its first record.

    Attributes:
        path: Location of the files.
        tagged: See ``CsvFiles``.
    """

    path: TextSource
    tagged: bool = False

    def read(self, spark: SparkSession) -> CsvFiles:
        """Read the files, assigning file IDs in name order and row IDs in read order."""
        raw_headers, records = scan_records(spark, self.path)
        names = split_header(F.col("header")).alias("names")
        return CsvFiles(
            raw_headers.select("file_id", "file_name", names), records, self.tagged
        )


# Loader input: a path, a folder with read options, or files already split into records.
CsvSource = str | CsvFolder | CsvFiles


def open_csv(spark: SparkSession, source: CsvSource) -> CsvFiles:
    """Resolve any ``CsvSource`` to ``CsvFiles``, reading it if necessary."""
    if isinstance(source, CsvFiles):
        return source
    return (CsvFolder(source) if isinstance(source, str) else source).read(spark)


def write_staging(df: DataFrame, folder: str) -> None:
    """Overwrite a staging folder with CSV files that have headers and preserve text verbatim.

    The number of rows per file is capped because each file is read back by a single task.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_STAGED_FILE
    )
    publish(df.sparkSession, folder, writer.csv)


def read_staging(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a staging folder with the given schema, converting missing values to null."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return with_missing_as_null(
        reader.csv(get_current_folder(spark, folder), schema, lineSep="\n")
    )


def _parse_cell(index: Column) -> Column:
    return null_if_missing(unquoted(F.get("cells", index)))
