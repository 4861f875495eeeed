"""Data profiling for raw exports and newly loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.reshape import explode_records, make_struct
from loanrisk.operators.parsing import with_missing_as_null
from loanrisk.schema import LOAN_COLUMNS, MEASURES

# 2**15 registers per HyperLogLog sketch give a standard error of 0.6%.
_SKETCH_BITS = 15


def profile_columns(loans: DataFrame) -> DataFrame:
    """Nulls and exact distinct values of every loan column, and the range of the measures."""
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    cells = [
        make_struct(
            column_name=F.lit(name),
            number=F.col(name) if name in MEASURES else null_double,
            text=null_string if name in MEASURES else F.col(name).cast("string"),
        )
        for name in _get_loan_columns(loans)
    ]
    counts = (
        loans.select(explode_records(cells))
        .groupBy("column_name", "number", "text")
        .count()
    )
    # Zero-count null rows keep an empty table's columns in the profile without affecting results.
    placeholders = loans.sparkSession.range(1).select(
        F.explode(F.lit(_get_loan_columns(loans))).alias("column_name"),
        F.lit(0).alias("count"),
    )
    number = F.col("number")
    frequency = F.col("count")
    is_null = number.isNull() & F.isnull("text")
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(is_null, frequency)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (F.sum(number * frequency) / F.sum(F.when(~is_null, frequency))).alias(
                "mean_value"
            ),
        )
    )


def profile_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Missing cells, longest cell and estimated distinct values of every text column.

    It takes one scan, and only a fixed-size sketch per column and task is shuffled.
    """
    profiles = [
        make_struct(
            column_name=F.lit(name),
            missing_cells=F.count_if(F.isnull(name)),
            max_length=F.max(F.length(name)),
            distinct_estimate=F.hll_sketch_estimate(
                F.hll_sketch_agg(name, _SKETCH_BITS)
            ),
        )
        for name, dtype in raw_df.dtypes
        if dtype == "string"
    ]
    aggregated = with_missing_as_null(raw_df).agg(F.array(*profiles).alias("profiles"))
    return aggregated.select(F.inline("profiles"))


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Return groups of loans that differ only by id, with the excess exposure from duplicates."""
    return (
        loans.groupBy(*_get_loan_columns(loans))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select(
            "first_id",
            "last_id",
            "copies",
            "grade",
            (F.col("loan_amnt") * (F.col("copies") - 1)).alias("excess_exposure"),
        )
    )


def _get_loan_columns(loans: DataFrame) -> list[str]:
    return [name for name in LOAN_COLUMNS if name in loans.columns]
