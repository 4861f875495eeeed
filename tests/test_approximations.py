"""Tests that approximate results are within their stated error bounds of brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from loanrisk.functions.cells import MISSING_TOKENS
from loanrisk.operators.distributions import PERCENTS
from loanrisk.operators.evaluation import approximate_roc_auc, with_outcome
from loanrisk.queries.folder import load
from loanrisk.queries.ingest import raw_profile_approx
from loanrisk.queries.portfolio import measure_quantiles_approx
from loanrisk.queries.scores import roc_auc_approx
from loanrisk.schema import LABEL, MEASURES, PROBABILITY
from tests.support import frame, compute_pairwise_auc, collect_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_auc_estimates_close(estimates, predictions_df):
    outcomes_by_grade = defaultdict(list)
    for grade, label, probability in collect_rows(
        predictions_df, "grade", LABEL, PROBABILITY
    ):
        outcomes_by_grade[grade].append((label, probability))
    estimates = estimates.collect()
    assert len(estimates) == len(outcomes_by_grade)
    for grade, positive_count, negative_count, auc in estimates:
        labels = [label for label, _ in outcomes_by_grade[grade]]
        assert (positive_count, negative_count) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(
            compute_pairwise_auc(outcomes_by_grade[grade]), abs=0.005
        )


def test_approx_auc_per_grade_is_within_tolerance(spark, data_dir):
    outcomes_df = with_outcome(load(spark, data_dir, "past_scores"))
    assert_auc_estimates_close(roc_auc_approx(spark, data_dir), outcomes_df)


def test_approx_auc_is_accurate_when_probabilities_fall_in_one_bin(spark):
    rng = random.Random(5)
    outcomes = [
        (grade, label, 0.3 + spread * (rng.random() + label / 2))
        for grade, spread in [("wide", 0.4), ("crowded", 1e-7), (None, 1e-7)]
        for label in [0, 1] * 150
    ]
    schema = f"grade string, {LABEL} int, {PROBABILITY} double"
    predictions_df = frame(spark, [*outcomes, ("one class", 1, 0.5)], schema)
    assert_auc_estimates_close(
        approximate_roc_auc(predictions_df, "grade"), predictions_df
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in (
        load(spark, data_dir, "loans").dropna(subset=["grade", "loan_status"]).collect()
    ):
        for measure in MEASURES:
            if row[measure] is not None:
                values_by_group[row.grade, measure].append(row[measure])
    quantiles = measure_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(
        (*k, p) for k in values_by_group for p in PERCENTS
    )
    for grade, measure, percentile, n, value in quantiles:
        sorted_values = sorted(values_by_group[grade, measure])
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert n == len(sorted_values)
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1


def test_approx_raw_profile_is_within_tolerance(spark, data_dir):
    raw_rows = load(spark, data_dir, "raw_loans").collect()
    profile = raw_profile_approx(spark, data_dir).collect()
    assert len(profile) == 15
    for column, missing_count, max_length, approx_distinct in profile:
        present_values = [
            row[column]
            for row in raw_rows
            if row[column] not in (None, *MISSING_TOKENS)
        ]
        assert missing_count == len(raw_rows) - len(present_values)
        assert max_length == max(map(len, present_values), default=None)
        assert approx_distinct == pytest.approx(len(set(present_values)), rel=0.05)
