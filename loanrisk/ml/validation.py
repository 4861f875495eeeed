"""Holdout, k-fold and out-of-time validation of the random forest."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.ml.features import build_training_examples
from loanrisk.ml.forest import DefaultModel, ForestSettings
from loanrisk.ml.profiles import LOAN_COUNT_COL, count_profiles
from loanrisk.ml.splits import TEST, TRAIN, with_folds, with_split
from loanrisk.operators.evaluation import classification_report, roc_auc
from loanrisk.schema import LABEL, PROBABILITY
from loanrisk.session import checkpoint, run_concurrently

# Limits fold concurrency: MLlib keeps every training row in memory with a sample count per tree.
_MAX_CONCURRENT_LOANS = 6_000_000


class Holdout(NamedTuple):
    """A fitted model and all complete loans, with their train/test assignment in ``split``."""

    model: DefaultModel
    examples: DataFrame

    def report(self) -> DataFrame:
        """Return the classification report and ROC AUC for the test split.

        A single scan counts the test loans by profile, and all later steps run on those counts.
        """
        profiles = _profiles_to_score(
            self.examples.where(F.col("split") == TEST), self.model
        )
        scored = checkpoint(
            self.model.predict_binned(profiles).select(
                LABEL, PROBABILITY, LOAN_COUNT_COL
            )
        )
        auc = roc_auc(scored, loans=F.col(LOAN_COUNT_COL)).select("roc_auc").scalar()
        return classification_report(scored, F.col(LOAN_COUNT_COL)).withColumn(
            "roc_auc", auc
        )


def fit_with_holdout(
    loans: DataFrame, settings: ForestSettings = ForestSettings()
) -> Holdout:
    """Train on a stratified 80% split of the complete loans."""
    examples = with_split(build_training_examples(loans), seed=settings.seed)
    return Holdout(
        DefaultModel.fit(examples.where(F.col("split") == TRAIN), settings), examples
    )


def cross_validate(
    loans: DataFrame,
    depths: Sequence[int] = (4, 8),
    folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute ROC AUC per max depth and fold, flagging the depth with the highest mean AUC."""
    examples = with_folds(build_training_examples(loans), folds, settings.seed)
    fold_tasks = [
        partial(_predict_fold, examples, depths, settings, k + 1) for k in range(folds)
    ]
    max_concurrency = max(1, _MAX_CONCURRENT_LOANS // max(1, loans.count()))
    predictions = reduce(
        DataFrame.unionByName,
        run_concurrently(loans.sparkSession, fold_tasks, max_concurrency),
    )
    results = checkpoint(
        roc_auc(predictions, ["max_depth", "fold"], F.col(LOAN_COUNT_COL))
    )
    best_depth = (
        results.groupBy("max_depth")
        .agg(F.avg("roc_auc").alias("mean"))
        .orderBy(F.desc("mean"), "max_depth")
        .select("max_depth")
        .limit(1)
    )
    return results.select(
        "max_depth",
        "fold",
        (F.col("risky_loans") + F.col("other_loans")).alias("test_loans"),
        F.col("risky_loans").alias("test_risky"),
        "roc_auc",
        (F.col("max_depth") == best_depth.scalar()).alias("is_best"),
    )


def validate_out_of_time(
    loans: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on all but the latest issue year and evaluate on each month of that year."""
    examples = build_training_examples(loans, "issue_d")
    year = F.year("issue_d")
    latest_year = F.lit(examples.agg(F.max(year)).first()[0])
    model = DefaultModel.fit(examples.where(year < latest_year), settings)
    predictions = checkpoint(
        model.predict(examples.where(year == latest_year)).select(
            F.trunc("issue_d", "month").alias("issue_month"), LABEL, PROBABILITY
        )
    )
    monthly_stats = predictions.groupBy("issue_month").agg(
        F.count("*").alias("loan_count"), F.avg(PROBABILITY).alias("avg_probability")
    )
    return monthly_stats.join(
        roc_auc(predictions, ["issue_month"]), "issue_month"
    ).select("issue_month", "loan_count", "risky_loans", "avg_probability", "roc_auc")


def _predict_fold(
    examples: DataFrame, depths: Sequence[int], settings: ForestSettings, fold: int
) -> DataFrame:
    """Score one fold's aggregated profiles with one model per depth, trained on the other folds."""
    models = DefaultModel.fit_depths(
        examples.where(F.col("fold") != fold), depths, settings
    )
    test_profiles = checkpoint(
        _profiles_to_score(examples.where(F.col("fold") == fold), models[0])
    )
    predictions = [
        model.predict_binned(test_profiles).select(
            F.lit(depth).alias("max_depth"),
            F.lit(fold).alias("fold"),
            LABEL,
            PROBABILITY,
            LOAN_COUNT_COL,
        )
        for depth, model in zip(depths, models)
    ]
    return reduce(DataFrame.unionByName, predictions)


def _profiles_to_score(examples: DataFrame, model: DefaultModel) -> DataFrame:
    profiles = count_profiles(examples, model.binning)
    # The data is small but expensive to score, and AQE would coalesce it into a single partition.
    return profiles.repartition(profiles.sparkSession.sparkContext.defaultParallelism)
