"""Loans partitioned by issue month, so that each month can be read or reloaded independently."""

import posixpath
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.session import create_small_dataframe
from loanrisk.sources import files
from loanrisk.sources.tables import TableNotFoundError
from loanrisk.sources.versions import get_current_version, publish_parts

PARTITION_COLUMN = "issue_month"
_SCHEMA = f"{schema.LOANS}, {PARTITION_COLUMN} date"
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_monthly_partitions(loans: DataFrame, location: str) -> None:
    """Overwrite the entire export. Loans with a null issue date go to the default partition."""
    spark = loans.sparkSession

    def write_partitions(folder: str) -> list[str]:
        # Rebalance so that small months get one file and large months are split across tasks.
        by_month = loans.withColumn(PARTITION_COLUMN, F.trunc("issue_d", "month")).hint(
            "rebalance", PARTITION_COLUMN
        )
        by_month.write.parquet(folder, partitionBy=PARTITION_COLUMN)
        return [
            name
            for name in files.list_child_names(spark, folder)
            if name.startswith(PARTITION_COLUMN)
        ]

    publish_parts(spark, location, write_partitions, keep_others=False)


def overwrite_monthly_partition(
    loans: DataFrame, location: str, month: date | None
) -> None:
    """Overwrite one partition with the ``loans`` issued in that month, leaving the rest unchanged.

    ``month`` is any day of the month, or None for loans with a null issue date.
    """
    month_start = month and month.replace(day=1)
    partition_name = f"{PARTITION_COLUMN}={month_start or _NULL_PARTITION_NAME}"

    def write_partition(folder: str) -> list[str]:
        loans.where(_is_issued_in_month(month_start)).hint("rebalance").write.parquet(
            f"{folder}/{partition_name}"
        )
        return [partition_name]

    publish_parts(loans.sparkSession, location, write_partition, keep_others=True)


def read_monthly_partitions(spark: SparkSession, location: str) -> DataFrame:
    """Read the exported loans with their ``issue_month``, which supports partition pruning."""
    version = get_current_version(spark, location)
    if version is None:
        raise TableNotFoundError(f"There is no monthly export at {location}")
    folders_by_base_path = defaultdict(list)
    for folder in version.parts.values():
        folders_by_base_path[posixpath.dirname(folder)].append(folder)
    loans = create_small_dataframe(spark, [], _SCHEMA)
    for base_path, folders in folders_by_base_path.items():
        loans = loans.union(
            spark.read.schema(_SCHEMA).option("basePath", base_path).parquet(*folders)
        )
    return loans


def summarize_monthly_partitions(exported_loans: DataFrame) -> DataFrame:
    """Compute per-partition statistics for reconciling an export with its source."""
    return exported_loans.groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("loan_count"),
        F.sum("loan_amnt").alias("total_exposure"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def _is_issued_in_month(month_start: date | None) -> Column:
    if month_start is None:
        return F.col("issue_d").isNull()
    return F.col("issue_d").between(F.lit(month_start), F.last_day(F.lit(month_start)))
