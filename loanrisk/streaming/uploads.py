"""Streaming ingestion of uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanrisk import schema
from loanrisk.operators.scaling import apply_join_hint
from loanrisk.operators.uploads import validate_uploads
from loanrisk.sources.csv_files import CsvFolder, from_uploads
from loanrisk.sources.tables import append_batch, read_table
from loanrisk.streaming.runner import FileStreamSource


def start_loading(
    spark: SparkSession, source: FileStreamSource, line_table: str, output_path: str
) -> StreamingQuery:
    """Validate each new upload once, appending to ``loans`` and ``verdicts`` under ``output_path``.

    All of an upload's lines must be in ``line_table`` by the time it arrives in ``source``. A
    rejected upload is recorded in ``verdicts`` and does not stop the job.
    """

    def load_batch(uploads: DataFrame, batch_id: int) -> None:
        # Ids increase in arrival order, so a range filter lets the scan skip earlier uploads' files.
        min_id, max_id = uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
        lines = read_table(uploads.sparkSession, line_table)
        batch_files = from_uploads(
            uploads, lines.where(F.col("upload_id").between(min_id, max_id))
        )
        validated = validate_uploads(batch_files)
        append_batch(validated.loans(), f"{output_path}/loans", batch_id)
        append_batch(validated.verdicts, f"{output_path}/verdicts", batch_id)

    return source.start(source.read(spark, schema.UPLOADS), output_path, load_batch)


def start_loading_files(
    spark: SparkSession,
    source: FileStreamSource,
    loan_location: str,
    file_location: str,
) -> StreamingQuery:
    """Validate each new CSV file in a directory using its own header, and load it once.

    Loans from accepted files are appended to the table at ``loan_location``, which includes their
    ``file_name`` but has no key. Every file, even an empty or rejected one, gets a row with its
    validation result and summary metrics in the table at ``file_location``.
    """

    def load_files(urls: list[str], batch_id: int) -> None:
        validated = validate_uploads(CsvFolder(urls).read(spark))
        file_names = apply_join_hint(validated.verdicts.select("file_id", "file_name"))
        # File and row ids restart in every batch, so they cannot serve as keys in the output.
        loans = validated.loans().join(file_names, "file_id").drop("row_id", "file_id")
        append_batch(loans, loan_location, batch_id)
        append_batch(
            validated.with_headline_figures().drop("file_id"), file_location, batch_id
        )

    return source.start_on_files(spark, loan_location, load_files)
