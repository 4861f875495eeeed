"""Read loan tables with a consistent schema, from any loader and with or without a key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.ordered import sort_within_groups, with_row_numbers
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.schema import MEASURES
from loanrisk.sources.tables import is_location, read_table


def read_loans(spark: SparkSession, table: str) -> DataFrame:
    """Read a loan table for reports and models, keyed by ``id`` with measures cast to double.

    Typed loads store decimals keyed by a serial ``id``; other loads store doubles keyed by
    ``row_id``. If the table has no key, every row, including duplicates, gets a deterministic
    surrogate key.
    """
    loans = read_table(spark, table)
    return _normalize_loan_schema(
        loans if _has_key(loans) else _add_row_numbers(loans, table, "id")
    )


def read_numbered_loans(
    spark: SparkSession, table: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return one snapshot of a loan table, without and with 1-based row numbers in ``name``."""
    loans = read_table(spark, table)
    numbered = _add_row_numbers(loans, table, name)
    if not _has_key(loans):
        numbered = numbered.withColumn("id", F.col(name))
    return _normalize_loan_schema(loans), _normalize_loan_schema(numbered)


def _has_key(loans: DataFrame) -> bool:
    return "id" in loans.columns or "row_id" in loans.columns


def _normalize_loan_schema(loans: DataFrame) -> DataFrame:
    keyed = loans if "id" in loans.columns else loans.withColumnRenamed("row_id", "id")
    return keyed.withColumns({name: F.col(name).cast("double") for name in MEASURES})


def _add_row_numbers(loans: DataFrame, table: str, name: str) -> DataFrame:
    """Add 1-based row numbers in the column ``name``.

    For Parquet files, the number is derived from the row's index in its file and the row counts of
    the preceding files. This avoids shuffling or copying the rows and is deterministic across task
    retries. A catalog table has no such order, so it is sorted if the numbers serve as its key.
    """
    if not is_location(table):
        return with_row_numbers(loans, name, () if _has_key(loans) else loans.columns)
    with_metadata = loans.withColumns(
        {"_file": F.col("_metadata.file_path"), "_index": F.col("_metadata.row_index")}
    )
    offsets = (
        sort_within_groups(with_metadata.groupBy("_file").count(), ["_file"])
        .running_sum("through", F.col("count"))
        .frame()
        .select("_file", (F.col("through") - F.col("count")).alias("_offset"))
    )
    return with_metadata.join(broadcast_if_small(offsets), "_file").select(
        *loans.columns, (F.col("_offset") + F.col("_index") + 1).alias(name)
    )
