"""Incrementally update scores as loans change, without rescoring the whole portfolio."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.functions.cells import all_not_null
from loanrisk.ml.features import filter_complete_loans
from loanrisk.ml.forest import DefaultModel
from loanrisk.operators.changes import in_batches
from loanrisk.operators.scores import with_portfolio_score
from loanrisk.plans.merging import LiveLoans
from loanrisk.schema import FEATURES, PROBABILITY
from loanrisk.sources.loans import read_loans
from loanrisk.sources.tables import replace_table, get_storage_location
from loanrisk.sources.versions import get_current_folder

_SCORE_FIELDS = (
    f"{PROBABILITY} double, is_first boolean, "
    f"first struct<{schema.FEATURE_FIELDS}, {PROBABILITY} double>"
)


@dataclass(frozen=True)
class LiveScores:
    """A live loan table with score columns, so a change and its score are stored in one row.

    As with ``LiveLoans``, a batch can therefore be safely replayed, delayed or interrupted.
    """

    spark: SparkSession
    location: str
    model: DefaultModel

    @property
    def loans(self) -> LiveLoans:
        """The loans with their current probability, and initial features and score in ``first``.

        Until an initial loan changes, it is flagged ``is_first`` to avoid storing the values twice.
        """
        return LiveLoans(self.spark, self.location, extra_fields=_SCORE_FIELDS)

    def start_from(self, loans: DataFrame) -> None:
        """Score and store the complete initial loans, unless the table is already initialized."""
        if not self.loans.is_started():
            scored = self.model.predict(filter_complete_loans(loans))
            self.loans.start_from(scored.withColumn("is_first", F.lit(True)))

    def apply(self, *batches: DataFrame) -> None:
        """Apply change batches in order, scoring only new loans and those whose features changed.

        The snapshot is rewritten at most once, and only to merge pending changes from earlier calls.
        """
        self.loans.merge_if_due()
        for changes in batches:
            self.loans.append(self._scored_effects(changes))

    def read(self) -> DataFrame:
        """Return each complete, non-deleted loan's score and its state since initial scoring."""
        score_state = (
            F.when(F.col("is_first"), "kept")
            .when(F.isnull("first"), "added")
            .when(_has_same_features("first"), "kept")
            .otherwise("rescored")
        )
        probability_if_initial = F.when(F.col("is_first"), F.col(PROBABILITY))
        scores = filter_complete_loans(
            self.loans.entries().where(~F.col("is_deleted"))
        ).select(
            "id",
            *FEATURES,
            score_state.alias("score_state"),
            F.coalesce(probability_if_initial, f"first.{PROBABILITY}").alias(
                "first_probability"
            ),
            PROBABILITY,
        )
        return with_portfolio_score(scores)

    def _scored_effects(self, changes: DataFrame) -> DataFrame:
        reused_probability = F.when(
            _has_same_features("before"), F.col(f"before.{PROBABILITY}")
        )
        previous_values = F.struct(
            *(f"before.{name}" for name in (*FEATURES, PROBABILITY))
        )
        initial_values = F.when(F.col("before.is_first"), previous_values).otherwise(
            F.col("before.first")
        )
        net_changes = (
            self.loans.effects(changes)
            .withColumns(
                {
                    PROBABILITY: reused_probability,
                    "is_first": F.lit(False),
                    "first": initial_values,
                }
            )
            .drop("before")
        )
        needs_scoring = (
            F.isnull(PROBABILITY) & all_not_null(FEATURES) & ~F.col("is_deleted")
        )
        scored = self.model.predict(net_changes.where(needs_scoring).drop(PROBABILITY))
        return net_changes.where(~needs_scoring).unionByName(scored)


def rescore_changed_loans(
    spark: SparkSession,
    model_location: str,
    loan_table: str,
    changes: DataFrame,
    table: str,
    batches: int = 3,
) -> DataFrame:
    """Overwrite ``table`` with the loan scores after applying all ``changes``.

    To process new changes or resume after an interruption, rerun with the same initial loans and
    the cumulative change table. Incremental state is stored alongside the table per model version,
    so saving a new model triggers a full rescore.
    """
    model = DefaultModel.load(spark, model_location)
    model_version = posixpath.basename(get_current_folder(spark, model_location))
    live_scores = LiveScores(
        spark, f"{get_storage_location(spark, table)}/_live/{model_version}", model
    )
    live_scores.start_from(read_loans(spark, loan_table))
    live_scores.apply(*in_batches(changes, batches))
    return replace_table(live_scores.read(), table)


def _has_same_features(struct_column: str) -> Column:
    return F.struct(*FEATURES) == F.struct(
        *(f"{struct_column}.{name}" for name in FEATURES)
    )
