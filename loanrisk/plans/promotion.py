"""Train a candidate model and promote it only if it outperforms the serving model."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.reshape import unpivot_columns
from loanrisk.ml.features import build_training_examples
from loanrisk.ml.forest import DefaultModel, ForestSettings
from loanrisk.operators.evaluation import roc_auc
from loanrisk.schema import LABEL, PROBABILITY, SUCCESS
from loanrisk.session import checkpoint
from loanrisk.sources.loans import read_loans
from loanrisk.sources.run_log import RunLog

CURRENT = "current_probability"
CANDIDATE = "candidate_probability"


class PromotionResult(NamedTuple):
    """Both models' holdout predictions and ROC AUC, and the promotion decision."""

    held_out: DataFrame
    current_auc: float | None
    candidate_auc: float | None
    promoted: bool


def split_off_latest_year(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training (earlier years or null issue date) and holdout (latest year)."""
    examples = build_training_examples(loans, "issue_d")
    year = F.year("issue_d")
    is_latest = (year == examples.agg(F.max(year)).first()[0]).eqNullSafe(True)
    return examples.where(~is_latest), examples.where(is_latest)


def retrain_and_promote(
    spark: SparkSession,
    loan_table: str,
    model_location: str,
    log: RunLog,
    settings: ForestSettings = ForestSettings(),
) -> PromotionResult:
    """Train a candidate and promote it if its ROC AUC on the latest year is strictly higher.

    The candidate is not trained on that year, and the comparison is only fair if the serving model
    was not either. The candidate and the replaced model are saved alongside the serving model,
    which is swapped atomically. The decision is recorded in the run ``log``.
    """
    with log.attempt("promote"):
        current = DefaultModel.load(spark, model_location)
        training, holdout = split_off_latest_year(read_loans(spark, loan_table))
        candidate = DefaultModel.fit(training, settings)
        candidate.save(spark, f"{model_location}/_candidate")

        holdout = checkpoint(
            candidate.predict(current.predict(holdout, CURRENT), CANDIDATE)
        )
        predictions = holdout.select(
            LABEL, unpivot_columns([CURRENT, CANDIDATE], "model")
        )
        auc_by_model = roc_auc(
            predictions.withColumnRenamed("value", PROBABILITY), ["model"]
        )
        auc_by_model = dict(auc_by_model.select("model", "roc_auc").collect())
        current_auc = auc_by_model.get(CURRENT)
        candidate_auc = auc_by_model.get(CANDIDATE)
        if promoted := candidate_auc is not None and candidate_auc > current_auc:
            current.save(spark, f"{model_location}/_replaced")
            candidate.save(spark, model_location)
    decision = "promoted" if promoted else "not promoted"
    log.append(
        "promote",
        SUCCESS,
        f"current AUC {current_auc}, candidate AUC {candidate_auc}: {decision}",
    )
    return PromotionResult(holdout, current_auc, candidate_auc, promoted)


def roll_back_model(spark: SparkSession, model_location: str) -> None:
    """Restore the model that was serving before the last promotion."""
    DefaultModel.load(spark, f"{model_location}/_replaced").save(spark, model_location)
