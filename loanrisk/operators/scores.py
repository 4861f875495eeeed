"""Reports on scored loans. Risk score and segment are derived from ``default_probability``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.ratios import percentage
from loanrisk.functions.risk import (
    HIGH_EDGE,
    HIGH_RISK,
    application_segment,
    is_risky,
    portfolio_segment,
    risk_score,
    rounded_probability,
    score_bin,
)
from loanrisk.schema import PROBABILITY


def with_portfolio_score(predictions: DataFrame) -> DataFrame:
    """Add ``risk_score`` and ``risk_segment`` using the portfolio segmentation rule."""
    scored = predictions.withColumn("risk_score", risk_score())
    return scored.withColumn("risk_segment", portfolio_segment(F.col("risk_score")))


def with_application_score(predictions: DataFrame) -> DataFrame:
    """Add the score and segment using the application rule, and round the probability."""
    scored = predictions.withColumns(
        {"risk_score": risk_score(), PROBABILITY: rounded_probability()}
    )
    return scored.withColumn("risk_segment", application_segment(F.col("risk_score")))


def compare_segment_rules(scores: DataFrame, key: str) -> DataFrame:
    """Apply both segmentation rules to each score. They differ only at the exact thresholds."""
    as_loan = portfolio_segment(risk_score())
    as_application = application_segment(risk_score())
    return scores.select(
        key,
        risk_score().alias("risk_score"),
        rounded_probability().alias("rounded_probability"),
        as_loan.alias("batch_segment"),
        as_application.alias("application_segment"),
        (as_loan != as_application).alias("rules_differ"),
    )


def summarize_segments(scores: DataFrame) -> DataFrame:
    """Compute loan count, mean score, mean probability and high-risk count per segment.

    The result includes an ``All`` row and is sorted by descending loan count.
    """
    aggregations = [
        F.count("*").alias("loans"),
        F.sum("risk_score").alias("score_sum"),
        F.sum(PROBABILITY).alias("probability_sum"),
        F.count_if(F.col("risk_segment") == HIGH_RISK).alias("high_risk"),
    ]
    scored = with_portfolio_score(scores)
    segments = scored.groupBy("risk_segment").agg(*aggregations)
    exploded = segments.withColumn(
        "risk_segment", F.explode(F.array("risk_segment", F.lit("All")))
    )
    # Empty totals guarantee an `All` row for an empty table without affecting the results.
    empty_totals = scored.limit(0).agg(
        F.lit("All").alias("risk_segment"), *aggregations
    )
    loan_count = F.sum("loans")
    return (
        exploded.unionByName(empty_totals)
        .groupBy("risk_segment")
        .agg(
            loan_count.alias("loan_count"),
            F.try_divide(F.sum("score_sum"), loan_count).alias("avg_risk_score"),
            percentage(F.sum("probability_sum"), loan_count).alias(
                "avg_default_probability_pct"
            ),
            F.sum("high_risk").alias("high_risk_loans"),
        )
        .orderBy(F.desc("loan_count"), "risk_segment")
    )


def compute_score_histogram(scores: DataFrame, bins: int = 50) -> DataFrame:
    """Count loans in ``bins`` equal-width risk score bins, including empty bins."""
    bin_width = 100 / bins
    binned = scores.select(
        score_bin(risk_score(), bins).alias("bin"), F.lit(1).alias("loans")
    )
    all_bins = scores.sparkSession.range(1, bins + 1, numPartitions=1)
    return (
        binned.union(all_bins.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("bin")
        .agg(
            ((F.col("bin") - 1) * bin_width).alias("bin_start"),
            (F.col("bin") * bin_width).alias("bin_end"),
            F.sum("loans").alias("loan_count"),
        )
    )


def high_risk_watchlist(
    scores: DataFrame, key: str, limit_per_grade: int = 100
) -> DataFrame:
    """Return each grade's top high-risk loans by default probability, larger loans first on ties.

    Spark applies the limit in each task before the shuffle, so a large grade does not cause skew.
    """
    rank_window = Window.partitionBy("grade").orderBy(
        F.desc(PROBABILITY), F.desc("loan_amnt"), key
    )
    return (
        scores.where(
            (F.col(PROBABILITY) > HIGH_EDGE / 100) & (risk_score() > HIGH_EDGE)
        )
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= limit_per_grade)
        .select("grade", "position", key, "loan_amnt", PROBABILITY)
        .withColumn("risk_score", risk_score())
    )


def compute_exposure_at_risk(scores: DataFrame) -> DataFrame:
    """Compare probability-weighted exposure with actual risky exposure by grade and segment."""
    amount = F.col("loan_amnt")
    return (
        with_portfolio_score(scores)
        .groupBy("grade", "risk_segment")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum(amount).alias("total_exposure"),
            F.sum(amount * F.col(PROBABILITY)).alias("weighted_exposure"),
            F.sum(F.when(is_risky(), amount).otherwise(0.0)).alias("risky_exposure"),
        )
    )
