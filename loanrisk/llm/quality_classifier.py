"""A quality classifier that is co-trained on the text and the metadata of each document.

A document is suitable for training if it is well written and not toxic. Well-written toxic text
and harmless low-quality text have very different features, so each label gets its own pair of
models (see ``co_training``). Texts are read once for both labels.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.co_training import (
    CoTrainedModel,
    CoTrainingSettings,
    co_train,
    store_examples,
)
from loanrisk.llm.frames import make_text_udf
from loanrisk.llm.views import VIEW_TYPE, VIEWS, metadata_view, text_view

_UNTRAINED_MODEL = CoTrainedModel({}, 0.0, [])


@dataclass(frozen=True)
class QualityModel:
    """Co-trained quality and toxicity classifiers."""

    settings: CoTrainingSettings
    quality: CoTrainedModel
    toxicity: CoTrainedModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Score unseen documents, with the same output as ``classify_quality``."""
        return _score_views(self, _build_views(docs, self.settings))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> tuple[QualityModel, DataFrame]:
    """Co-train on ``labels`` (``doc_id``, ``quality``, optionally ``toxic``) and score ``docs``.

    Each row, including duplicates, gets its ``doc_id``, the probability of good quality per view
    (``text_score``, ``metadata_score``) and combined (``quality_score``), and ``toxic_score``.
    ``kept`` is true if the quality score is at least 0.5 and the toxic score does not exceed 0.5.

    Null texts and categories are treated as empty and a null size as 0. Conflicting labels and
    labels other than 0 and 1 are ignored. Training requires at least two labels per class.
    Otherwise, quality scores fall back to the smoothed fraction of positive labels (0.5 without
    any labels), and the toxic score is null. Empty input returns no rows.
    """
    examples = store_examples(_build_views(docs, settings))
    label_cols = ["quality", "toxic"] if "toxic" in labels.columns else ["quality"]
    trained_models = co_train(examples, _resolve_labels(labels, label_cols), settings)
    model = QualityModel(
        settings,
        trained_models["quality"],
        trained_models.get("toxic", _UNTRAINED_MODEL),
    )
    return model, _score_views(model, examples)


def _resolve_labels(labels: DataFrame, label_cols: list[str]) -> DataFrame:
    def resolve_label(name: str) -> Column:
        valid_label = F.when(F.col(name).isin(0, 1), F.col(name).cast("int"))
        return F.when(
            F.min(valid_label) == F.max(valid_label), F.min(valid_label)
        ).alias(name)

    return (
        labels.groupBy("doc_id")
        .agg(*map(resolve_label, label_cols))
        .dropna("all", subset=label_cols)
    )


def _build_views(docs: DataFrame, settings: CoTrainingSettings) -> DataFrame:
    categories = [F.col(name).cast("string") for name in settings.category_columns]
    size = F.col(settings.size_column).cast("long")
    return docs.select(
        "doc_id",
        make_text_udf(text_view, VIEW_TYPE)("text").alias("text"),
        F.arrow_udf(metadata_view, VIEW_TYPE)(size, *categories).alias("metadata"),
    )


def _score_views(model: QualityModel, views_df: DataFrame) -> DataFrame:
    quality, toxicity = model.quality, model.toxicity
    toxic_log_odds = toxicity.prior + sum(toxicity.evidence(view) for view in VIEWS)
    evidence_df = views_df.select(
        "doc_id",
        *(quality.evidence(view).alias(view) for view in VIEWS),
        F.when(F.lit(bool(toxicity.models)), toxic_log_odds).alias("toxic_odds"),
    )
    quality_log_odds = quality.prior + sum(map(F.col, VIEWS))
    return evidence_df.select(
        "doc_id",
        *(
            _sigmoid(quality.prior + F.col(view)).alias(f"{view}_score")
            for view in VIEWS
        ),
        _sigmoid(quality_log_odds).alias("quality_score"),
        _sigmoid(F.col("toxic_odds")).alias("toxic_score"),
        ((quality_log_odds >= 0) & (F.zeroifnull("toxic_odds") <= 0)).alias("kept"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
