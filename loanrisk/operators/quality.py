"""Data quality checks. Failures are returned as results rather than raised as exceptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.reshape import explode_records, make_struct
from loanrisk.operators.scaling import deduplicate_stream

# Maps each check name to the column that must be positive. Nulls are not violations.
POSITIVE_CHECKS = {"amount_positive": "loan_amnt", "rate_positive": "int_rate"}


def evaluate_quality_checks(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``check_name``, ``observed`` and ``passed`` per check, scanning each table once."""
    loan_checks = [_build_non_empty_check("loans_not_empty")]
    for name, column in POSITIVE_CHECKS.items():
        violation_count = F.count_if(_is_non_positive(column))
        loan_checks.append(
            make_struct(
                check_name=F.lit(name),
                observed=violation_count,
                passed=violation_count == 0,
            )
        )
    return _evaluate_checks(loans, loan_checks).unionByName(
        _evaluate_checks(scores, [_build_non_empty_check("scores_exist")])
    )


def violations(loans: DataFrame) -> DataFrame:
    """Return one row per loan and failed positivity check, with the invalid value."""
    check_values = [
        make_struct(check_name=F.lit(name), bad_value=F.col(column))
        for name, column in POSITIVE_CHECKS.items()
    ]
    return (
        loans.where(_is_non_positive("loan_amnt") | _is_non_positive("int_rate"))
        .select("id", explode_records(check_values), "grade", "loan_status")
        .where(_is_non_positive("bad_value"))
    )


def evaluate_daily_checks(changes: DataFrame) -> DataFrame:
    """Evaluate the amount and rate checks per change date, deduplicating by ``change_id``.

    Deletes carry no loan data and are excluded. Supports both batch and streaming input.
    """
    bad_amounts = F.count_if("bad_amount")
    bad_rates = F.count_if("bad_rate")
    upserts = changes.where(~F.col("is_deleted")).select(
        "change_id",
        F.col("changed_at").cast("date").alias("change_date"),
        _is_non_positive("loan_amnt").alias("bad_amount"),
        _is_non_positive("int_rate").alias("bad_rate"),
    )
    return (
        deduplicate_stream(upserts, "change_id")
        .groupBy("change_date")
        .agg(
            F.count("*").alias("changes"),
            bad_amounts.alias("bad_amounts"),
            bad_rates.alias("bad_rates"),
            (bad_amounts + bad_rates == 0).alias("passed"),
        )
    )


def _is_non_positive(column: str) -> Column:
    return F.col(column) <= 0


def _build_non_empty_check(name: str) -> Column:
    return make_struct(
        check_name=F.lit(name), observed=F.count("*"), passed=F.count("*") > 0
    )


def _evaluate_checks(df: DataFrame, checks: list[Column]) -> DataFrame:
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
