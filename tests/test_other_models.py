"""Tests for the logistic baseline, calibration and borrower clustering against NumPy references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.ml import logistic
from loanrisk.ml.calibration import CALIBRATED_COL, with_calibrated_probability
from loanrisk.ml.clusters import cluster_borrowers
from loanrisk.operators.evaluation import with_outcome
from loanrisk.queries import model
from loanrisk.queries.folder import load
from loanrisk.queries.scores import calibrate_probabilities, calibrated_exposure
from loanrisk.schema import CATEGORIES, LABEL, MEASURES, PROBABILITY
from tests.support import (
    assert_same_rows,
    frame,
    loan,
    collect_rows,
    collect_column_values,
)


def build_standardized_feature(
    examples: pd.DataFrame, feature: str, value: str | None
) -> np.ndarray:
    if feature == "intercept":
        return np.ones(len(examples))
    column = examples[feature].to_numpy()
    if feature in CATEGORIES:
        return (column == value).astype(float)
    return (column - column.mean()) / (column.std() or 1)


@pytest.mark.parametrize(
    "tables, grade",
    [("medium_dir", "grade"), ("odd_dir", "grade"), ("small_dir", "id % 700")],
)
def test_logistic_gradient_is_zero_at_fitted_coefficients(
    spark, request, tables, grade
):
    examples = model.training_set(spark, request.getfixturevalue(tables))
    examples = examples.withColumn("grade", F.expr(grade).cast("string"))
    rows, examples = logistic.odds_ratios(examples).collect(), examples.toPandas()
    assert len(rows) == examples[list(CATEGORIES)].nunique().sum() + len(MEASURES) + 1

    design_matrix = np.column_stack(
        [build_standardized_feature(examples, row.feature, row.value) for row in rows]
    )
    coefficients = np.log([row.odds_ratio for row in rows])
    penalty_mask = np.array([row.feature != "intercept" for row in rows])
    residuals = (
        1 / (1 + np.exp(-design_matrix @ coefficients)) - examples[LABEL].to_numpy()
    )
    gradient = (
        design_matrix.T @ residuals / len(examples) + 0.01 * coefficients * penalty_mask
    )
    assert np.abs(gradient).max() < 1e-7


def test_empty_or_single_class_input_returns_no_odds_ratios(spark, odd_dir, empty_dir):
    assert model.logistic_baseline(spark, empty_dir).isEmpty()
    assert logistic.odds_ratios(
        model.training_set(spark, odd_dir).where(f"{LABEL} = 0")
    ).isEmpty()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_calibration_matches_isotonic_max_min_formula(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    outcomes = with_outcome(load(spark, data_dir, "past_scores")).toPandas()
    score_counts = outcomes.groupby((outcomes[PROBABILITY] * 100).round(2))[LABEL].agg(
        ["size", "sum"]
    )
    cum_loans, cum_risky = (
        np.append(0, score_counts[name].cumsum()) for name in ("size", "sum")
    )

    def compute_isotonic_rate(idx: int) -> float:
        return max(
            (
                (cum_risky[idx + 1 :] - cum_risky[start])
                / (cum_loans[idx + 1 :] - cum_loans[start])
            ).min()
            for start in range(idx + 1)
        )

    expected = [
        (*row, float(compute_isotonic_rate(idx)))
        for idx, row in enumerate(score_counts.itertuples())
    ]
    assert_same_rows(calibrate_probabilities(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_calibrated_exposure_matches_per_row_lookup(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rate_by_score = dict(
        collect_rows(
            calibrate_probabilities(spark, data_dir), "risk_score", CALIBRATED_COL
        )
    )
    scores = with_outcome(load(spark, data_dir, "past_scores")).toPandas()
    calibrated_rates = (scores[PROBABILITY] * 100).round(2).map(rate_by_score)
    scores = scores.assign(
        loans=1, rate=calibrated_rates, exposure=calibrated_rates * scores.loan_amnt
    )
    grade_totals = scores.groupby("grade")[
        ["loans", LABEL, PROBABILITY, "rate", "exposure"]
    ].sum()
    assert_same_rows(
        calibrated_exposure(spark, data_dir), list(grade_totals.itertuples(name=None))
    )


def test_unmapped_scores_use_next_lower_calibration_step(spark):
    steps = [(10.0, 0.02), (50.01, 0.3)]
    calibration = frame(spark, steps, f"risk_score double, {CALIBRATED_COL} double")
    scores = frame(
        spark, [(0.0,), (0.1,), (0.5,), (0.5001,), (1.0,)], f"{PROBABILITY} double"
    )
    calibrated = with_calibrated_probability(scores, calibration)
    assert collect_column_values(calibrated, CALIBRATED_COL, PROBABILITY) == [
        0.02,
        0.02,
        0.02,
        0.3,
        0.3,
    ]


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_clusters_are_compact_and_ordered_by_interest_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loans = load(spark, data_dir, "loans").toPandas()
    loans = loans.query("loan_amnt > 0 and int_rate > 0 and annual_inc > 0").set_index(
        "id"
    )
    assignments = model.borrower_clusters(spark, data_dir).toPandas().set_index("id")
    assert sorted(assignments.index) == sorted(loans.index)

    points = np.column_stack(
        [loans.int_rate, np.log(loans.loan_amnt), np.log(loans.annual_inc)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = assignments.cluster[loans.index].to_numpy() - 1
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) >= -1e-12).all()
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.995
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_clustering_is_independent_of_partitioning(spark, small_dir):
    loans = load(spark, small_dir, "loans")
    assert_same_rows(
        cluster_borrowers(loans.repartition(3, "grade")), cluster_borrowers(loans)
    )


@pytest.mark.parametrize(
    "rates, expected", [([], []), ([9.0], [1]), ([20.0, 5.0, 20.0], [2, 1, 2])]
)
def test_fewer_points_than_clusters(spark, rates, expected):
    loans = frame(
        spark, [loan(id, int_rate=rate) for id, rate in enumerate(rates)], schema.LOANS
    )
    assert collect_column_values(cluster_borrowers(loans), "cluster", "id") == expected
