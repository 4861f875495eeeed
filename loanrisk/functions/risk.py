"""Identify risky loans and convert default probabilities to risk scores and segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.schema import PROBABILITY

# Statuses of delinquent or defaulted loans, matched exactly.
RISKY_STATUSES = ("Charged Off", "Default", "Late (31-120 days)", "Late (16-30 days)")

# Risk segments and the score thresholds between them.
LOW_RISK = "Low Risk"
MEDIUM_RISK = "Medium Risk"
HIGH_RISK = "High Risk"
MEDIUM_EDGE, HIGH_EDGE = 20, 50

DECISION_THRESHOLD = 0.5


def is_risky(status_column: str = "loan_status") -> Column:
    """Check whether the loan status is risky. Unknown or null statuses return false, never null."""
    return F.coalesce(F.col(status_column).isin(*RISKY_STATUSES), F.lit(False))


def predicted_class(probability_column: str = PROBABILITY) -> Column:
    """Return 1 if the probability exceeds the decision threshold, otherwise 0."""
    return (F.col(probability_column) > DECISION_THRESHOLD).cast("int")


def risk_score(probability_column: str = PROBABILITY) -> Column:
    """Convert the probability to a percentage, rounded half to even to two places."""
    # Convert to a percentage first: multiplying by 10000 in one step rounds some ties differently.
    return F.rint(F.col(probability_column) * 100 * 100) / 100


def rounded_probability(probability_column: str = PROBABILITY) -> Column:
    """Round the probability half to even to four places, as reported to applicants."""
    return F.rint(F.col(probability_column) * 10000) / 10000


def portfolio_segment(score: Column) -> Column:
    """Return an existing loan's risk segment. Boundary scores fall in the lower-risk segment."""
    return (
        F.when(score <= MEDIUM_EDGE, LOW_RISK)
        .when(score <= HIGH_EDGE, MEDIUM_RISK)
        .when(score <= 100, HIGH_RISK)
    )


def application_segment(score: Column) -> Column:
    """Return a new application's risk segment. Boundary scores fall in the higher-risk segment."""
    return (
        F.when(score < MEDIUM_EDGE, LOW_RISK)
        .when(score < HIGH_EDGE, MEDIUM_RISK)
        .when(score <= 100, HIGH_RISK)
    )


def score_bin(score: Column, num_bins: int) -> Column:
    """Return the score's 1-based equal-width bin over 0 to 100. The last bin includes 100."""
    return F.least(F.floor(score / (100 / num_bins)) + 1, F.lit(num_bins)).cast("int")
