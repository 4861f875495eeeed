"""Incremental maintenance of the risk-by-grade mart from batches of loan changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.operators.changes import in_batches
from loanrisk.operators.marts import risk_by_grade
from loanrisk.operators.totals import (
    SUMMED_MEASURES,
    TOTAL_COLUMNS,
    roll_up_totals,
    aggregate_loan_totals,
)
from loanrisk.plans.merging import LiveLoans
from loanrisk.session import checkpoint
from loanrisk.sources.tables import TableNotFoundError, read_table
from loanrisk.sources.versions import (
    Version,
    get_current_version,
    publish,
    publish_once,
)

# A sum retains about ten significant digits while the total subtracted from it is at most this
# multiple of its magnitude.
_MAX_CANCELLATION_RATIO = 1e5

_INPUT_COLUMNS = ("id", "is_deleted", "grade", "loan_status", *SUMMED_MEASURES)


@dataclass(frozen=True)
class IncrementalMart:
    """A mart updated by subtracting the old versions of changed loans and adding the new ones.

    ``location`` holds the live loans, the mart and a journal (write-ahead log). A batch commits
    when its changes and the new totals are atomically written to the journal. The entry is then
    replayed onto the loans and the mart. Replay is idempotent, so an interrupted batch is applied
    exactly once.
    """

    spark: SparkSession
    location: str

    @property
    def loans(self) -> LiveLoans:
        """The live loan table that the mart aggregates."""
        return LiveLoans(self.spark, f"{self.location}/loans")

    def read(self) -> DataFrame:
        """Read the stored mart."""
        return read_table(self.spark, f"{self.location}/mart")

    def applied_batches(self) -> int:
        """Return the number of batches applied to the stored mart, excluding no-op batches."""
        mart_version = get_current_version(self.spark, f"{self.location}/mart")
        return mart_version.notes["batches"] if mart_version else 0

    def start_from(self, loans: DataFrame) -> None:
        """Initialize the mart from ``loans``, unless it is already initialized."""

        def write_initial_entry(path: str) -> dict:
            self.loans.start_from(loans)
            _aggregate_grade_totals(self.loans.entries()).write.parquet(
                f"{path}/totals"
            )
            return {"batches": 0}

        publish_once(self.spark, f"{self.location}/journal", write_initial_entry)
        self._settle()

    def catch_up(self, changes: DataFrame, batches: int = 3) -> None:
        """Apply a change table in batches. Previously applied changes are no-ops."""
        self._settle()
        for batch in in_batches(changes, batches):
            self.apply(batch)

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch. Batches may arrive out of order, overlap or be replayed."""
        last_entry = self._settle()
        net_changes = self.loans.effects(changes)

        def write_entry(path: str) -> dict:
            net_changes.drop("before").write.parquet(f"{path}/changes")
            totals = self._totals_after(self._totals_in(last_entry.path), net_changes)
            totals.write.parquet(f"{path}/totals")
            return {"batches": last_entry.notes["batches"] + 1}

        if not net_changes.isEmpty():
            publish(self.spark, f"{self.location}/journal", write_entry)
            self._settle()

    def _totals_after(self, totals: DataFrame, net_changes: DataFrame) -> DataFrame:
        before = net_changes.select("before.*")
        after = net_changes.select(*_INPUT_COLUMNS)
        partials = totals.union(_aggregate_grade_totals(after)).union(
            _negate_totals(_aggregate_grade_totals(before))
        )
        removed_sums = [
            F.sum(f"{name}_removed").alias(f"{name}_removed")
            for name in SUMMED_MEASURES
        ]
        updated = checkpoint(
            roll_up_totals(partials.groupBy("grade"), *removed_sums).where(
                F.col("loans") > 0
            )
        )
        if _has_lost_precision(updated):
            unchanged = (
                self.loans.entries()
                .select(*_INPUT_COLUMNS)
                .join(after, "id", "left_anti")
            )
            return _aggregate_grade_totals(unchanged.unionByName(after))
        return updated

    def _settle(self) -> Version:
        """Sync the loans and the mart with the latest journal entry, and return that entry."""
        last_entry = get_current_version(self.spark, f"{self.location}/journal")
        if last_entry is None:
            raise TableNotFoundError(f"No mart has been started at {self.location}")

        def write_mart(path: str) -> dict:
            risk_by_grade(self._totals_in(last_entry.path)).write.parquet(path)
            return last_entry.notes

        mart_version = get_current_version(self.spark, f"{self.location}/mart")
        if mart_version is None or mart_version.notes != last_entry.notes:
            if last_entry.notes["batches"]:
                self.loans.apply(self._changes_in(last_entry.path))
            publish(self.spark, f"{self.location}/mart", write_mart)
        return last_entry

    def _totals_in(self, entry_path: str) -> DataFrame:
        return self.spark.read.parquet(f"{entry_path}/totals")

    def _changes_in(self, entry_path: str) -> DataFrame:
        return self.spark.read.schema(schema.LOAN_CHANGES).parquet(
            f"{entry_path}/changes"
        )


def _aggregate_grade_totals(records: DataFrame) -> DataFrame:
    """Aggregate non-deleted loans by grade, initializing each sum's subtracted amount to zero."""
    totals = aggregate_loan_totals(records.where(~F.col("is_deleted")), "grade")
    return totals.withColumns(
        {f"{name}_removed": F.lit(0.0) for name in SUMMED_MEASURES}
    )


def _negate_totals(totals: DataFrame) -> DataFrame:
    negated = {name: -F.col(name) for name in TOTAL_COLUMNS}
    removed_sums = {f"{name}_removed": F.abs(f"{name}_sum") for name in SUMMED_MEASURES}
    return totals.withColumns(negated | removed_sums)


def _has_lost_precision(totals: DataFrame) -> bool:
    """Check whether subtracting a very large value caused catastrophic cancellation in any sum."""
    cancellation_flags = [
        F.col(f"{name}_removed") > _MAX_CANCELLATION_RATIO * F.abs(f"{name}_sum")
        for name in SUMMED_MEASURES
    ]
    return not totals.where(F.greatest(*cancellation_flags)).isEmpty()
