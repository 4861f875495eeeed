"""Tests for cross-validation on examples aggregated into distinct feature profiles with counts."""

from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.ml.features import build_training_examples
from loanrisk.ml.forest import DefaultModel, ForestSettings
from loanrisk.ml.splits import with_folds
from loanrisk.ml.validation import cross_validate
from loanrisk.operators.scaling import BROADCAST_LIMIT_SETTING
from loanrisk.schema import LABEL, PROBABILITY
from tests.support import (
    assert_same_rows,
    frame,
    loan,
    compute_pairwise_auc,
    collect_rows,
    setting,
)


def test_auc_on_aggregated_profiles_matches_row_level_holdout_auc(spark, forest_inputs):
    rows = [
        loan(
            loan_id,
            int_rate=loan_id % 4,
            loan_status="Default" if loan_id % 7 <= loan_id % 4 else "Current",
        )
        for loan_id in range(400)
    ]
    loans_df = frame(spark, rows, schema.LOANS)
    settings = ForestSettings(trees=10, max_depth=2)
    with setting(spark, BROADCAST_LIMIT_SETTING, -1):
        results_df = cross_validate(loans_df, depths=[2], folds=2, settings=settings)
    assert [profiles_df.count() for profiles_df in forest_inputs] == [8, 8]

    examples_df = with_folds(build_training_examples(loans_df), 2)
    is_held_out = F.col("fold") == 1
    model = DefaultModel.fit(examples_df.where(~is_held_out), settings)
    outcomes = collect_rows(
        model.predict(examples_df.where(is_held_out)), LABEL, PROBABILITY
    )
    positive_count = sum(label for label, _ in outcomes)
    expected = (
        2,
        1,
        len(outcomes),
        positive_count,
        compute_pairwise_auc(outcomes),
        True,
    )
    assert_same_rows(results_df.where(is_held_out), [expected])
