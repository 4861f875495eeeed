"""The loan default model: binning, categorical encoding and a random forest, persisted together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.ml.features import (
    MAX_VOCABULARY,
    FEATURES_COL,
    WEIGHT_COL,
    FeatureEncoder,
    balanced_weight,
    class_sizes,
)
from loanrisk.ml.profiles import (
    BIN_COLS,
    LOAN_COUNT_COL,
    fit_bins,
    apply_per_profile,
    expand_profiles,
    store_training_profiles,
)
from loanrisk.ml.splits import SEED
from loanrisk.operators.scaling import with_column_no_pushdown
from loanrisk.schema import FEATURES, LABEL, PROBABILITY
from loanrisk.sources.versions import get_current_version, publish

# Declaring both classes saves MLlib a scan and keeps the model binary even if only one occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class NoTrainingData(ValueError):
    """Raised when there are no complete loans to train on."""


class ModelNotFound(LookupError):
    """Raised when no model has been saved at the given location."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each extra level of depth adds a pass over the profiles.

    Attributes:
        max_bins: the maximum number of quantile bins per measure. Trees split only at bin edges.
        rows_per_profile: the maximum number of training rows per profile and class. Up to this
            limit each loan gets its own row; above it the loans' weight is split across the rows.
        max_vocabulary: the maximum number of category values; see ``FeatureEncoder.fit``.
    """

    trees: int = 100
    max_depth: int = 6
    max_bins: int = 32
    seed: int = SEED
    rows_per_profile: int = 16
    max_vocabulary: int = MAX_VOCABULARY


@dataclass(frozen=True)
class DefaultModel:
    """A fitted model of the probability that a loan becomes risky.

    It is trained with balanced class weights, so its probabilities rank loans well but overestimate
    observed default rates. ``loanrisk.ml.calibration`` corrects for this.
    """

    binning: Bucketizer
    encoder: FeatureEncoder
    forest: RandomForestClassificationModel

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> DefaultModel:
        """Fit the bins, encoder, class weights and forest using only the given examples."""
        return cls.fit_depths(examples, [settings.max_depth], settings)[0]

    @classmethod
    def fit_depths(
        cls, examples: DataFrame, depths: Sequence[int], settings: ForestSettings
    ) -> list[DefaultModel]:
        """Fit one model per maximum depth, scanning the examples only twice in total."""
        binning = fit_bins(examples, settings.max_bins)
        profiles = store_training_profiles(examples, binning, settings.rows_per_profile)
        class_counts = class_sizes(profiles, F.col(LOAN_COUNT_COL))
        if not class_counts:
            raise NoTrainingData("There are no complete loans to learn from")
        encoder = FeatureEncoder.fit(profiles, BIN_COLS, settings.max_vocabulary)
        rows = expand_profiles(encoder.transform(profiles), settings.rows_per_profile)
        weighted = rows.withColumn(
            WEIGHT_COL, F.col(LOAN_COUNT_COL) * balanced_weight(class_counts)
        )
        training_data = weighted.withMetadata(LABEL, _BINARY_LABEL_METADATA)
        forests = [
            _build_classifier(settings).setMaxDepth(depth).fit(training_data)
            for depth in depths
        ]
        return [cls(binning, encoder, forest) for forest in forests]

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> DefaultModel:
        """Load the latest model saved at ``location``."""
        version = get_current_version(spark, location)
        if version is None:
            raise ModelNotFound(f"There is no model at {location}")
        binning, *encoder_stages, forest = PipelineModel.load(version.path).stages
        return cls(binning, FeatureEncoder(PipelineModel(encoder_stages)), forest)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save as a standard MLlib pipeline, atomically replacing the model at ``location``."""
        stages = [self.binning, *self.encoder.pipeline.stages, self.forest]
        publish(spark, location, PipelineModel(stages).save)

    def predict(self, rows: DataFrame, name: str = PROBABILITY) -> DataFrame:
        """Add the predicted probability to rows that have all seven features."""
        return self.predict_profiles(self.binning.transform(rows), name).select(
            *rows.columns, name
        )

    def predict_profiles(self, rows: DataFrame, name: str = PROBABILITY) -> DataFrame:
        """Add the probability to rows that have the profile columns, scoring each profile once."""
        return apply_per_profile(rows, partial(self.predict_binned, name=name))

    def predict_binned(self, rows: DataFrame, name: str = PROBABILITY) -> DataFrame:
        """Score every row of a DataFrame that has the profile columns."""
        predictions = self.forest.transform(self.encoder.transform(rows))
        probability = vector_to_array(F.col(self.forest.getProbabilityCol()))[1]
        return with_column_no_pushdown(predictions, name, probability).select(
            *rows.columns, name
        )

    def feature_importances(self) -> list[tuple[str, float]]:
        """Return normalized impurity-based feature importances in descending order.

        If the forest has no splits, all features get equal importance.
        """
        importances = dict.fromkeys(FEATURES, 0.0)
        slot_importances = self.forest.featureImportances.toArray()
        for (feature, _), importance in zip(self.encoder.slots(), slot_importances):
            importances[feature] += float(importance)
        if not any(importances.values()):
            importances = dict.fromkeys(FEATURES, 1 / len(FEATURES))
        return sorted(importances.items(), key=lambda item: (-item[1], item[0]))


def _build_classifier(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol=LABEL,
        weightCol=WEIGHT_COL,
        numTrees=settings.trees,
        maxBins=settings.max_bins,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    )
