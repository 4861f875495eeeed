"""Co-train one classifier per view (see ``views``) for each binary label.

In each round, Spark scores all documents outside the labelled sample with both models, and each
model is refitted with a sample of the *other* model's high-confidence predictions. Every model is
calibrated on held-out labels, so their log-odds contributions can be summed. An uninformative view
never reaches the confidence threshold and does not affect the final score.

The corpus's views are scanned but never shuffled: sampling runs on ids, and the sampled ids are
broadcast. All labels share these scans.
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.linear_model import LinearModel, fit_logistic, fit_platt_scaling
from loanrisk.llm.views import VIEWS, build_feature_matrix, select_markers
from loanrisk.session import checkpoint_to_parquet

_L2_PENALTY = 0.1
_HOLDOUT_INTERVAL = 4
_PSEUDO_LABEL_WEIGHT = 0.5


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters and metadata column names.

    Models are fitted in memory on at most ``max_labelled`` labelled documents, plus about
    ``pseudo_labels`` more per class and view, resampled in each of the ``exchanges`` rounds. If the
    views average more than ``example_bytes`` per document, the sample shrinks proportionally. A
    prediction is eligible as a pseudo-label if its class-balanced probability reaches ``confidence``.
    """

    exchanges: int = 3
    confidence: float = 0.95
    pseudo_labels: int = 2_000
    max_labelled: int = 20_000
    example_bytes: int = 2_048
    size_column: str = "n_chars"
    category_columns: tuple[str, ...] = ("source", "lang")


class ViewModel(NamedTuple):
    """A logistic regression model over a view's feature vector and selected terms (``markers``)."""

    markers: np.ndarray
    linear: LinearModel


@dataclass(frozen=True)
class CoTrainedModel:
    """The co-trained classifiers for one label.

    Attributes:
        models: the calibrated model for each view; empty if there was too little training data.
        prior: the prior log-odds of the label.
        received: the number of pseudo-labels each view received in each round.
    """

    models: dict[str, ViewModel]
    prior: float
    received: list[dict[str, int]]

    def evidence(self, view: str) -> Column:
        """Return one view's log-odds contribution relative to the ``prior``."""
        return (
            _predict_log_odds(self.models[view], view) - self.prior
            if self.models
            else F.lit(0.0)
        )


def store_examples(views: DataFrame) -> DataFrame:
    """Checkpoint ``doc_id`` and the views, adding ``key`` and ``size`` columns for sampling."""
    size = sum(
        F.length(f"{view}.{field}") for view in VIEWS for field in ("vector", "terms")
    )
    return checkpoint_to_parquet(
        views.withColumns({"key": F.xxhash64("doc_id", *VIEWS), "size": size}), "views"
    )


def co_train(
    examples: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> dict[str, CoTrainedModel]:
    """Train on the output of ``store_examples`` for each column of ``labels`` except ``doc_id``.

    ``labels`` must have at most one row per ``doc_id``. Each label is 0, 1 or null if unknown.
    """
    label_names = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = F.broadcast(_sample_labels(examples, labels, settings))
    labelled = _collect_sorted(
        examples.join(sampled_labels, "key").select("key", *label_names, *VIEWS), "key"
    )
    models, trainers = {}, {}
    for name in label_names:
        models[name], trainers[name] = _fit_supervised(
            labelled.select([name, *VIEWS]).drop_null()
        )

    candidates = examples.join(sampled_labels, "key", "left")
    trainable_labels = [name for name in label_names if trainers[name]]
    for round_index in range(settings.exchanges if trainable_labels else 0):
        teachers = {name: models[name] for name in trainable_labels}
        pseudo_labelled = _collect_pseudo_labelled_examples(
            examples,
            _sample_pseudo_labels(candidates, teachers, settings, seed=round_index),
        )
        for name in trainable_labels:
            label_examples = pseudo_labelled.filter(pc.field("name") == name)
            models[name] = _refit_with_pseudo_labels(
                models[name], trainers[name], label_examples
            )
    return models


class _LabelledSample(NamedTuple):
    examples: pa.StructArray
    labels: np.ndarray


class _ViewTrainer:
    """Trains one view's model, caching the markers selected from the labelled sample."""

    def __init__(
        self, examples: pa.StructArray, labels: np.ndarray, is_held_out: np.ndarray
    ):
        self.labelled = _LabelledSample(examples, labels)
        self.is_held_out = is_held_out
        self.markers = select_markers(examples, labels)
        self.trial_markers = select_markers(
            examples.filter(~is_held_out), labels[~is_held_out]
        )
        pa.default_memory_pool().release_unused()
        self.untaught = self.fit([])

    def fit(self, pseudo_samples: list[_LabelledSample]) -> ViewModel:
        """Fit on all labels, applying the Platt scaling of a model trained without the holdout set."""
        pseudo_markers = [select_markers(*sample) for sample in pseudo_samples]
        _, log_odds = self._unscaled(
            [self.trial_markers, *pseudo_markers], ~self.is_held_out, pseudo_samples
        )
        slope, intercept = fit_platt_scaling(
            log_odds[self.is_held_out], self.labelled.labels[self.is_held_out]
        )
        (markers, linear), _ = self._unscaled(
            [self.markers, *pseudo_markers], np.ones(len(log_odds)), pseudo_samples
        )
        return ViewModel(
            markers,
            LinearModel(slope * linear.weights, slope * linear.bias + intercept),
        )

    def _unscaled(
        self,
        marker_sets: list[np.ndarray],
        train_mask: np.ndarray,
        pseudo_samples: list[_LabelledSample],
    ) -> tuple[ViewModel, np.ndarray]:
        """Fit an uncalibrated model and return it with its log-odds on the labelled sample."""
        markers = np.unique(np.vstack(marker_sets), axis=0)
        samples = [self.labelled, *pseudo_samples]
        features = np.vstack(
            [build_feature_matrix(sample.examples, markers) for sample in samples]
        )
        labels = np.concatenate([sample.labels for sample in samples])
        weights = np.append(
            train_mask, np.full(len(labels) - len(train_mask), _PSEUDO_LABEL_WEIGHT)
        )
        weights *= (weights.sum() / 2 / np.bincount(labels, weights))[labels]
        linear = fit_logistic(features, labels, weights, _L2_PENALTY)
        return ViewModel(markers, linear), linear.log_odds(features[: len(train_mask)])


def _fit_supervised(
    labelled: pa.Table,
) -> tuple[CoTrainedModel, dict[str, _ViewTrainer]]:
    """Fit on the labels in the first column. Return no trainers if either class is too small."""
    labels = labelled[0].to_numpy()
    if np.bincount(labels, minlength=2).min() < 2:
        return CoTrainedModel({}, _prior_log_odds(labels), []), {}
    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels))
    is_held_out = rank_in_class % _HOLDOUT_INTERVAL == 1
    trainers = {
        view: _ViewTrainer(labelled[view].chunk(0), labels, is_held_out)
        for view in VIEWS
    }
    models = {view: trainer.untaught for view, trainer in trainers.items()}
    return CoTrainedModel(models, _prior_log_odds(labels[is_held_out]), []), trainers


def _refit_with_pseudo_labels(
    previous_model: CoTrainedModel,
    trainers: dict[str, _ViewTrainer],
    pseudo_labelled: pa.Table,
) -> CoTrainedModel:
    """Refit each view's model with the pseudo-labels produced by the other view."""
    models, pseudo_label_counts = {}, {}
    for view, trainer in trainers.items():
        view_examples = pseudo_labelled.select([view, "label"]).drop_null()
        pseudo_sample = _LabelledSample(
            view_examples[view].combine_chunks(), view_examples["label"].to_numpy()
        )
        models[view] = (
            trainer.fit([pseudo_sample]) if len(view_examples) else trainer.untaught
        )
        pseudo_label_counts[view] = len(view_examples)
    return CoTrainedModel(
        models, previous_model.prior, [*previous_model.received, pseudo_label_counts]
    )


def _sample_labels(
    examples: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> DataFrame:
    """Sample at most ``max_labelled`` documents by hash and return their ``key`` and labels."""
    labelled = (
        examples.select("doc_id", "key", "size").distinct().join(labels, "doc_id")
    )
    labelled = checkpoint_to_parquet(labelled, "labels")
    count, total_bytes = labelled.agg(F.count("*"), F.sum("size")).first()
    # Downsample before the limit so that each task does not send a full-size sample.
    fraction = _sampling_fraction(
        1.1 * settings.max_labelled, count, total_bytes, settings
    )
    sampled = labelled.where(_uniform_hash(-1) < fraction).drop("doc_id", "size")
    return checkpoint_to_parquet(
        sampled.orderBy("key").limit(settings.max_labelled), "chosen-labels"
    )


def _sample_pseudo_labels(
    candidates: DataFrame,
    teachers: dict[str, CoTrainedModel],
    settings: CoTrainingSettings,
    seed: int,
) -> DataFrame:
    """Sample high-confidence keys, stratified by label ``name``, ``teacher`` view and class.

    All ``candidates`` are scored, but each label is sampled only from rows where it is null.
    """
    label_view_pairs = list(product(teachers, VIEWS))
    log_odds_columns = {
        f"{name}_{view}_odds": teachers[name].evidence(view)
        for name, view in label_view_pairs
    }
    predictions = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(view).alias("teacher"),
            F.when(F.isnull(name), F.col(column)).alias("odds"),
        )
        for (name, view), column in zip(label_view_pairs, log_odds_columns)
    ]
    confident_predictions = checkpoint_to_parquet(
        candidates.withColumns(log_odds_columns)
        .select("key", "size", F.inline(F.array(*predictions)))
        .where(
            F.abs("odds")
            >= float(np.log(settings.confidence / (1 - settings.confidence)))
        )
        .select(
            "key",
            "size",
            "name",
            "teacher",
            (F.col("odds") > 0).cast("int").alias("label"),
        ),
        "confident",
    )
    strata = [
        (F.col("name") == name) & (F.col("teacher") == view) & (F.col("label") == label)
        for (name, view), label in product(label_view_pairs, (0, 1))
    ]
    totals = [
        F.struct(F.count_if(stratum), F.sum(F.when(stratum, F.col("size"))))
        for stratum in strata
    ]
    fractions = [
        F.when(
            stratum,
            _sampling_fraction(settings.pseudo_labels, count, total_bytes, settings),
        )
        for stratum, (count, total_bytes) in zip(
            strata, confident_predictions.agg(*totals).first()
        )
    ]
    return (
        confident_predictions.where(_uniform_hash(seed) < F.coalesce(*fractions))
        .drop("size")
        .distinct()
    )


def _collect_pseudo_labelled_examples(
    examples: DataFrame, pseudo_labels: DataFrame
) -> pa.Table:
    """Collect the sampled pseudo-labels with their student view. The teacher view is set to null."""
    student_views = [
        F.when(F.col("teacher") != view, F.col(view)).alias(view) for view in VIEWS
    ]
    joined = examples.join(F.broadcast(pseudo_labels), "key")
    return _collect_sorted(
        joined.select("key", "name", "teacher", "label", *student_views),
        "key",
        "teacher",
    )


def _sampling_fraction(
    target_count: float, count: int, total_bytes: int, settings: CoTrainingSettings
) -> float:
    return (
        target_count / max(count, total_bytes / settings.example_bytes)
        if count
        else 0.0
    )


def _collect_sorted(df: DataFrame, *sort_columns: str) -> pa.Table:
    """Collect distinct rows as a single-chunk Arrow table, ordered independently of partitioning."""
    table = df.distinct().toArrow().combine_chunks()
    table = table.sort_by([(name, "ascending") for name in sort_columns])
    pa.default_memory_pool().release_unused()
    return table


def _predict_log_odds(model: ViewModel, view: str) -> Column:
    def log_odds(examples: pa.Array) -> pa.Array:
        return pa.array(
            model.linear.log_odds(build_feature_matrix(examples, model.markers))
        )

    return F.arrow_udf(log_odds, "double").asNondeterministic()(view)


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(
        np.log((np.count_nonzero(labels) + 1) / (np.count_nonzero(labels == 0) + 1))
    )


def _uniform_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / float(1 << 53)
