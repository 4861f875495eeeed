"""Tests for stress scenarios on loans that share a feature profile."""

from loanrisk import schema
from loanrisk.ml.features import build_training_examples
from loanrisk.ml.forest import DefaultModel, ForestSettings
from loanrisk.ml.stress import Scenario, stress_by_grade
from tests.support import assert_same_rows, frame, loan


def test_single_scan_distinguishes_loans_whose_scores_differ_only_under_stress(spark):
    training_rows = [loan(loan_id, int_rate=5.0) for loan_id in range(20)]
    training_rows += [
        loan(loan_id, int_rate=20.0, loan_status="Default") for loan_id in range(20, 40)
    ]
    training_df = build_training_examples(frame(spark, training_rows, schema.LOANS))
    model = DefaultModel.fit(training_df, ForestSettings(trees=20, max_depth=1))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rates = enumerate([6.0, 6.0, 18.0, 18.0, 19.0, 25.0], 1)
    loans_df = frame(
        spark, [loan(n, int_rate=rate, loan_amnt=n) for n, rate in rates], schema.LOANS
    )
    scenarios = {"up 3.0": Scenario(rate_shift=3.0), "down": Scenario(rate_shift=-6.0)}
    stressed_df = stress_by_grade(
        model, loans_df.mapInArrow(count_rows, loans_df.schema), scenarios
    )
    assert_same_rows(
        stressed_df.drop("avg_probability", "weighted_exposure"),
        [("up 3.0", "A", 6, 21.0, 4, 3, 0), ("down", "A", 6, 21.0, 0, 0, 1)],
    )
    assert rows_read.value == 6
