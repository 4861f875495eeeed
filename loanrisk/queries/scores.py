"""Queries for reporting on stored scores and evaluating them against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.ml.calibration import expected_defaults
from loanrisk.operators import drift, evaluation, scores, tail_risk
from loanrisk.plans.dashboards import (
    ScoreDashboard,
    publish_dashboard,
    open_score_dashboard,
)
from loanrisk.plans.modelling import store_calibration
from loanrisk.queries.folder import load, get_table_path
from loanrisk.session import new_scratch_path


def score_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish loan count, mean score and probability, and high-risk loans, overall and by segment."""
    dashboard = open_score_dashboard(spark, get_table_path(data_dir, "past_scores"))
    return publish_dashboard(dashboard, new_scratch_path(spark, "dashboard"))["summary"]


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of risk scores with 50 equal-width bins."""
    return scores.compute_score_histogram(_load_scores(spark, data_dir))


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 scored loans with their score and segment."""
    return ScoreDashboard(_load_scores(spark, data_dir)).preview()


def risk_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert probabilities to scores and segment them by the portfolio and application rules."""
    return scores.compare_segment_rules(_load_scores(spark, data_dir), "score_id")


def high_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 loans with the highest default probability in each grade."""
    return scores.high_risk_watchlist(_load_scores(spark, data_dir), "score_id")


def exposure_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure weighted by default probability for each grade and risk segment."""
    return scores.compute_exposure_at_risk(_load_scores(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score drift of each scoring run relative to the first run."""
    return drift.score_drift(_load_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of the stored predictions."""
    return evaluation.classification_report(_load_scores_with_outcomes(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scoring run, plus an overall row with a null date."""
    return evaluation.roc_auc_with_total(
        _load_scores_with_outcomes(spark, data_dir), "scored_on"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC by grade, accurate to within 0.005."""
    return evaluation.approximate_roc_auc(
        _load_scores_with_outcomes(spark, data_dir), "grade"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve over all probability thresholds."""
    return evaluation.roc_curve(_load_scores_with_outcomes(spark, data_dir))


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table of predicted and observed risk by score decile."""
    return evaluation.gains_table(
        _load_scores_with_outcomes(spark, data_dir), "score_id"
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a non-decreasing mapping from risk score to observed default rate."""
    output_path = new_scratch_path(spark, "calibration")
    return store_calibration(
        spark, get_table_path(data_dir, "past_scores"), output_path
    )


def calibrated_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected defaults and exposure at risk by grade using calibrated probabilities."""
    return expected_defaults(
        _load_scores(spark, data_dir), calibrate_probabilities(spark, data_dir)
    )


def portfolio_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    correlation: float = 0.1,
    confidence: float = 0.99,
) -> DataFrame:
    """Compute value at risk under correlated defaults, by grade and across all scored loans."""
    return tail_risk.compute_value_at_risk(
        _load_scores(spark, data_dir), correlation, confidence
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "past_scores")


def _load_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_outcome(_load_scores(spark, data_dir))
