"""Tests comparing value at risk (VaR) estimates with a loan-level Monte Carlo simulation."""

from statistics import NormalDist

import numpy as np
import pytest

from loanrisk.operators.tail_risk import compute_value_at_risk
from loanrisk.queries.folder import load
from loanrisk.queries.scores import portfolio_value_at_risk
from loanrisk.schema import PROBABILITY
from tests.support import assert_same_rows, frame, collect_rows

SCORES_SCHEMA = f"grade string, loan_amnt double, {PROBABILITY} double"


def simulate_sorted_losses(loans: list[tuple], correlation: float) -> np.ndarray:
    rng = np.random.default_rng(7)
    amounts = np.array([amount for _, amount, _ in loans])
    default_thresholds = [
        NormalDist().inv_cdf(min(max(p, 1e-15), 1 - 1e-15)) for *_, p in loans
    ]
    losses = []
    for _ in range(40):
        systematic = rng.normal(size=(1000, 1))
        idiosyncratic = rng.normal(size=(1000, len(loans)))
        defaults = (
            correlation**0.5 * systematic + (1 - correlation) ** 0.5 * idiosyncratic
            < default_thresholds
        )
        losses.append(defaults @ amounts)
    return np.sort(np.concatenate(losses))


@pytest.mark.parametrize("correlation, confidence", [(0.1, 0.99), (0.4, 0.95)])
def test_estimates_match_loan_level_simulation(
    spark, small_dir, correlation, confidence
):
    scores = collect_rows(
        load(spark, small_dir, "past_scores"), "loan_amnt", PROBABILITY
    )
    loans = [("AB"[index % 2], *score) for index, score in enumerate(scores)]
    loans += [
        ("B", 3e6, 0.02),
        ("B", -5e5, 0.5),
        ("B", 9e9, 0.0),
        ("A", 1.0, 1.0),
        ("A", 0.0, 0.0),
    ]
    rows = compute_value_at_risk(
        frame(spark, loans, SCORES_SCHEMA), correlation, confidence
    ).collect()
    assert {row.grade for row in rows} == {"A", "B", None}
    for grade, count, exposure, expected_loss, value_at_risk, shortfall in rows:
        grade_loans = [loan for loan in loans if grade in (None, loan[0])]
        exact_totals = (
            len(grade_loans),
            sum(amount for _, amount, _ in grade_loans),
            sum(a * p for _, a, p in grade_loans),
        )
        assert (count, exposure, expected_loss) == pytest.approx(exact_totals)
        losses = simulate_sorted_losses(grade_loans, correlation)
        low, high = np.quantile(losses, [confidence - 0.005, confidence + 0.005])
        assert low <= value_at_risk <= high
        assert shortfall == pytest.approx(
            losses[int(confidence * len(losses)) :].mean(), rel=0.03
        )


def test_value_at_risk_is_deterministic_and_handles_empty_input(
    spark, odd_dir, empty_dir
):
    recomputed_df = compute_value_at_risk(
        load(spark, odd_dir, "past_scores").repartition(3, "term")
    )
    assert_same_rows(portfolio_value_at_risk(spark, odd_dir), recomputed_df)
    assert portfolio_value_at_risk(spark, empty_dir).isEmpty()
