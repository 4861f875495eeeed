"""Jobs that run data quality checks on stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanrisk import schema
from loanrisk.operators import quality
from loanrisk.session import checkpoint
from loanrisk.sources.loans import read_loans
from loanrisk.sources.tables import read_table_or_empty, replace_table


class CheckReport(NamedTuple):
    """One result row per check, the names of the failed checks, and the violation count."""

    results: DataFrame
    failed: list[str]
    violations: int

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed


def run_checks(spark: SparkSession, loan_table: str, score_table: str) -> CheckReport:
    """Run all four checks. A missing table is treated as empty and fails its check."""
    loans = read_table_or_empty(spark, loan_table, schema.LOANS)
    scores = read_table_or_empty(spark, score_table, schema.RISK_SCORES)
    results = checkpoint(quality.evaluate_quality_checks(loans, scores))
    checks = results.collect()
    return CheckReport(
        results,
        failed=[check.check_name for check in checks if not check.passed],
        violations=sum(
            c.observed for c in checks if c.check_name in quality.POSITIVE_CHECKS
        ),
    )


def store_violations(spark: SparkSession, loan_table: str, table: str) -> DataFrame:
    """Overwrite ``table`` with the loans that violate a check, so they can be corrected."""
    return replace_table(quality.violations(read_loans(spark, loan_table)), table)
