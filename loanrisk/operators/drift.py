"""Drift detection for risk scores and the features of incoming applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.ratios import smoothed_share, stability_term, integer_divide
from loanrisk.functions.reshape import unpivot_columns
from loanrisk.functions.risk import HIGH_EDGE, risk_score, score_bin
from loanrisk.operators.ordered import sort_within_groups
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.schema import CATEGORIES, FEATURES, MEASURES
from loanrisk.session import checkpoint

BANDS = 10


def score_drift(scores: DataFrame) -> DataFrame:
    """Compute each scoring run's mean score, high-risk loan count and PSI against the first run."""
    band = score_bin(F.col("risk_score"), BANDS)
    shares = [
        smoothed_share(F.count_if(band == band_number), F.count("*"), BANDS)
        for band_number in range(1, BANDS + 1)
    ]
    run_stats = checkpoint(
        scores.withColumn("risk_score", risk_score())
        .groupBy("scored_on")
        .agg(
            F.count("*").alias("loan_count"),
            F.avg("risk_score").alias("avg_risk_score"),
            F.count_if(F.col("risk_score") > HIGH_EDGE).alias("high_risk_loans"),
            F.array(*shares).alias("shares"),
        )
    )
    psi_terms = F.zip_with("shares", "first_shares", stability_term)
    return (
        run_stats.withColumn(
            "first_shares", run_stats.agg(F.min_by("shares", "scored_on")).scalar()
        )
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
        )
        .drop("shares", "first_shares")
    )


def unseen_categories(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Count valid requests and their callers for each category value absent from ``training``.

    The model encodes an unseen value as no category, so it is silently ignored.
    """
    request_counts = checkpoint(
        requests.groupBy(*CATEGORIES, "caller_id").agg(
            F.count("*").alias("requests"), F.min("received_at").alias("first_seen")
        )
    )
    known_categories = training.select(
        unpivot_columns(CATEGORIES, "feature")
    ).distinct()
    return (
        request_counts.select("*", unpivot_columns(CATEGORIES, "feature"))
        .join(broadcast_if_small(known_categories), ["feature", "value"], "left_anti")
        .groupBy("feature", "value")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("caller_id").alias("callers"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn(
            "request_share",
            F.col("requests") / request_counts.agg(F.sum("requests")).scalar(),
        )
    )


def feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each feature's population stability index between training loans and valid requests.

    Categorical features get one bin per value. Measures are binned at the exact training deciles.
    """
    requests = checkpoint(requests.select(*FEATURES))
    loan_total = training.count()
    request_total = requests.count()
    combined = training.select(*FEATURES, F.lit(True).alias("is_loan")).union(
        requests.select(*FEATURES, F.lit(False))
    )
    bins = checkpoint(
        _value_counts(combined, CATEGORIES)
        .drop("value")
        .unionByName(_decile_bins(_value_counts(combined, MEASURES), loan_total))
    )
    bin_counts = bins.groupBy("feature").agg(F.count("*").cast("int").alias("bins"))
    psi_term = stability_term(
        smoothed_share(F.col("requests"), F.lit(request_total), F.col("bins")),
        smoothed_share(F.col("loans"), F.lit(loan_total), F.col("bins")),
    )
    # Both broadcast DataFrames have only one row per feature.
    feature_psi = (
        bins.join(F.broadcast(bin_counts), "feature")
        .groupBy("feature", "bins")
        .agg(F.sum(psi_term).alias("stability_index"))
    )
    return (
        _feature_names_df(training, FEATURES)
        .join(F.broadcast(feature_psi), "feature", "left")
        .fillna(0)
    )


def _value_counts(combined: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return (
        combined.select("is_loan", unpivot_columns(features, "feature"))
        .groupBy("feature", "value")
        .agg(
            F.count_if("is_loan").alias("loans"),
            F.count_if(~F.col("is_loan")).alias("requests"),
        )
    )


def _decile_bins(value_counts: DataFrame, loan_total: int) -> DataFrame:
    """Aggregate value counts into training decile bins. Boundary values fall in the lower bin."""
    ranked = sort_within_groups(
        value_counts, ["value"], within=["feature"]
    ).running_sum("so_far", F.col("loans"))
    # A value's bin index is the number of full deciles of training loans strictly below it.
    decile_index = integer_divide(
        BANDS * (F.col("so_far") - F.col("loans")), F.nullifzero(F.lit(loan_total))
    )
    top_bin = F.lit(BANDS - 1)
    binned = ranked.frame().select(
        "feature", F.least(decile_index, top_bin).alias("bin"), "loans", "requests"
    )
    # Only the top bin can be empty, because every other bin contains its upper boundary value.
    empty_top_bins = _feature_names_df(value_counts, MEASURES).select(
        "feature", top_bin, F.lit(0), F.lit(0)
    )
    return (
        binned.union(empty_top_bins)
        .groupBy("feature", "bin")
        .agg(F.sum("loans").alias("loans"), F.sum("requests").alias("requests"))
        .drop("bin")
    )


def _feature_names_df(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return df.sparkSession.tvf.explode(F.lit(list(features))).toDF("feature")
