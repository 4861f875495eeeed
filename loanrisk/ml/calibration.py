"""Calibration of risk scores against observed default rates."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.risk import is_risky, risk_score
from loanrisk.schema import PROBABILITY
from loanrisk.session import checkpoint

CALIBRATED_COL = "calibrated_probability"

# Scores have two decimal places, so there are at most this many steps from 0 to 100.
_SCORE_STEPS = 10_000


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression of outcome on risk score and return the calibration table.

    Loans are aggregated to one weighted row per distinct score, which gives the same least-squares
    solution.
    """
    score_counts = checkpoint(
        scores.groupBy(risk_score().alias("risk_score")).agg(
            F.count("*").alias("loan_count"),
            F.count_if(is_risky()).alias("risky_loans"),
        )
    )
    points = score_counts.withColumns(
        {
            "features": array_to_vector(F.array("risk_score")),
            "label": F.col("risky_loans") / F.col("loan_count"),
        }
    )
    regression = IsotonicRegression(
        weightCol="loan_count", predictionCol=CALIBRATED_COL
    )
    return (
        regression.fit(points)
        .transform(points)
        .select(*score_counts.columns, CALIBRATED_COL)
    )


def with_calibrated_probability(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add the calibrated probability for each row's score.

    A score missing from the calibration table falls back to the next lower score, or to the lowest
    score if there is none below it.
    """
    step = F.round(F.col("risk_score") * 100).cast("int")
    score_window = Window.orderBy("risk_score")
    first_step = F.when(F.lag(step).over(score_window).isNull(), 0).otherwise(step)
    last_step = F.coalesce(F.lead(step).over(score_window) - 1, F.lit(_SCORE_STEPS))
    lookup = calibration.withColumn("steps", F.sequence(first_step, last_step)).select(
        F.explode("steps").alias("_step"), CALIBRATED_COL
    )
    keyed_scores = scores.withColumn("_step", F.round(risk_score() * 100).cast("int"))
    return keyed_scores.join(F.broadcast(lookup), "_step", "left").select(
        *scores.columns, CALIBRATED_COL
    )


def expected_defaults(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Aggregate observed defaults and raw and calibrated expected defaults by grade."""
    return (
        with_calibrated_probability(scores, calibration)
        .groupBy("grade")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if(is_risky()).alias("risky_loans"),
            F.sum(PROBABILITY).alias("raw_expected"),
            F.sum(CALIBRATED_COL).alias("calibrated_expected"),
            F.sum(F.col("loan_amnt") * F.col(CALIBRATED_COL)).alias(
                "calibrated_exposure"
            ),
        )
    )
