"""Training examples, class weights and feature vector encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.cells import all_not_null
from loanrisk.operators.evaluation import with_outcome
from loanrisk.schema import CATEGORIES, FEATURES, LABEL, MEASURES

FEATURES_COL = "features"
WEIGHT_COL = "weight"

MAX_VOCABULARY = 100_000

_CATEGORY_TOKENS_EXPR = (
    "array(" + ", ".join(f"concat('{name}=', {name})" for name in CATEGORIES) + ")"
)


def filter_complete_loans(loans: DataFrame) -> DataFrame:
    """Keep loans with all seven features non-null, as required for training and scoring."""
    return loans.where(all_not_null(FEATURES))


def build_training_examples(loans: DataFrame, *extra_cols: str) -> DataFrame:
    """Return complete loans with labels. Active loans and unknown outcomes count as not risky."""
    return with_outcome(filter_complete_loans(loans)).select(
        "id", *FEATURES, LABEL, *extra_cols
    )


def class_sizes(
    examples: DataFrame, loans_per_row: Column | int = 1
) -> dict[int, float]:
    """Count the loans in each observed class, weighting each row by ``loans_per_row``."""
    return dict(
        examples.groupBy(LABEL).agg(F.round(F.sum(F.lit(loans_per_row)))).collect()
    )


def balanced_weight(class_counts: Mapping[int, float]) -> Column:
    """Return the per-loan weight that gives every class the same total weight."""
    class_size = (
        F.when(F.col(LABEL) == 1, class_counts.get(1))
        .otherwise(class_counts.get(0))
        .cast("double")
    )
    return sum(class_counts.values()) / (len(class_counts) * class_size)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to zero mean and unit variance. Constant columns become 0."""
    agg_exprs = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in columns
    ]
    stats = df.agg(*agg_exprs).first()
    scaled = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, stats)
    }
    return df.withColumns(scaled)


@dataclass(frozen=True)
class FeatureEncoder:
    """One-hot encodes the categorical features and appends the unscaled measures.

    A category value that was not seen during fitting is encoded as all zeros.
    """

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        measure_cols: Sequence[str] = MEASURES,
        max_vocabulary: int = MAX_VOCABULARY,
    ) -> FeatureEncoder:
        """Learn the category vocabulary in one scan, sorted by code point within each feature.

        ``measure_cols`` names the columns that hold the four measures. The vocabulary is part of
        the model, which every executor holds in memory. Exceeding ``max_vocabulary`` raises an
        error rather than dropping values.
        """
        distinct_tokens = examples.select(
            F.explode(F.expr(_CATEGORY_TOKENS_EXPR))
        ).distinct()
        tokens = [row[0] for row in distinct_tokens.take(max_vocabulary + 1)]
        if len(tokens) > max_vocabulary:
            raise ValueError(
                f"{', '.join(CATEGORIES)} hold over {max_vocabulary} distinct values"
            )
        if not tokens:
            return cls(
                PipelineModel(
                    [VectorAssembler(inputCols=measure_cols, outputCol=FEATURES_COL)]
                )
            )
        tokens.sort(
            key=lambda token: (CATEGORIES.index(token.partition("=")[0]), token)
        )
        # Multiply by 1 to drop the ML metadata that makes MLlib treat bins as unordered categories.
        measures_sql = ", ".join(f"{name} * 1 AS _{name}" for name in measure_cols)
        input_cols = ["_slots", *(f"_{name}" for name in measure_cols)]
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {_CATEGORY_TOKENS_EXPR} AS _tags, {measures_sql} FROM __THIS__"
            ),
            CountVectorizerModel.from_vocabulary(
                tokens, "_tags", "_slots", binary=True
            ),
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL),
        ]
        return cls(PipelineModel(stages))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to rows that have all seven features."""
        return self.pipeline.transform(df).select(*df.columns, FEATURES_COL)

    def slots(self) -> list[tuple[str, str | None]]:
        """Return ``(feature, value)`` for each vector slot. The value is ``None`` for measures."""
        category_slots = [tuple(token.split("=", 1)) for token in self._vocabulary()]
        return category_slots + [(name, None) for name in MEASURES]

    def slot_indexes(self) -> list[Column]:
        """Return the one-hot slot index of each categorical feature, or -1 for unseen values."""
        slots = self.slots()

        def build_index_col(name: str) -> Column:
            slot_values = F.lit(
                [value if feature == name else None for feature, value in slots]
            )
            return (
                (F.array_position(slot_values, F.col(name)) - 1).cast("int").alias(name)
            )

        return [build_index_col(name) for name in CATEGORIES]

    def _vocabulary(self) -> list[str]:
        for stage in self.pipeline.stages:
            if isinstance(stage, CountVectorizerModel):
                return stage.vocabulary
        return []
