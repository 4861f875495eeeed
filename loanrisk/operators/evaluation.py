"""Evaluation metrics for predicted default probabilities.

The metrics expect a 0/1 ``default_flag`` column and a ``default_probability`` column. The ``loans``
parameter, where present, is a sample weight: the number of loans each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loanrisk.functions.ratios import ratio_or_zero, integer_divide
from loanrisk.functions.reshape import explode_records, make_struct
from loanrisk.functions.risk import is_risky, predicted_class
from loanrisk.operators.ordered import sort_within_groups, with_row_numbers
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.schema import LABEL, PROBABILITY
from loanrisk.session import checkpoint

_REPORT_MEASURES = ("precision", "recall", "f1")


def with_outcome(df: DataFrame) -> DataFrame:
    """Add ``default_flag``: 1 for a risky status, 0 for any other status or null."""
    return df.withColumn(LABEL, is_risky().cast("int"))


def classification_report(predictions: DataFrame, loans: Column | int = 1) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    label, predicted = F.col(LABEL), predicted_class()

    def build_class_row(value: int) -> Column:
        true_positives = _count_if((label == value) & (predicted == value), loans)
        predicted_count = _count_if(predicted == value, loans)
        support = _count_if(label == value, loans)
        return make_struct(
            report_row=F.lit(str(value)),
            precision=ratio_or_zero(true_positives, predicted_count),
            recall=ratio_or_zero(true_positives, support),
            f1=ratio_or_zero(2 * true_positives, predicted_count + support),
            support=support,
        )

    negative = F.col("other")
    positive = F.col("risky")

    def build_average_row(
        name: str, negative_weight: Column, positive_weight: Column
    ) -> Column:
        means = {
            metric: ratio_or_zero(
                negative[metric] * negative_weight + positive[metric] * positive_weight,
                negative_weight + positive_weight,
            )
            for metric in _REPORT_MEASURES
        }
        return make_struct(
            report_row=F.lit(name),
            **means,
            support=negative["support"] + positive["support"],
        )

    class_metrics = predictions.agg(
        build_class_row(0).alias("other"),
        build_class_row(1).alias("risky"),
        ratio_or_zero(_count_if(label == predicted, loans), F.sum(F.lit(loans))).alias(
            "accuracy"
        ),
    )
    macro = build_average_row("macro avg", F.lit(1), F.lit(1))
    weighted = build_average_row(
        "weighted avg", negative["support"], positive["support"]
    )
    return class_metrics.select(
        explode_records([negative, positive, macro, weighted]), "accuracy"
    )


def roc_auc(
    predictions: DataFrame, group_cols: Sequence[str] = (), loans: Column | int = 1
) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if a group is missing either class.

    AUC is the fraction of positive-negative pairs in which the positive ranks higher, with ties
    counting as half. It is aggregated over distinct probabilities without materializing the pairs.
    """
    counts = _class_counts(predictions.groupBy(*group_cols, PROBABILITY), loans=loans)
    ordered = sort_within_groups(counts, [PROBABILITY], within=group_cols)
    return _aggregate_roc_auc(
        ordered.running_sum("others_so_far", F.col("other_loans"))
        .frame()
        .groupBy(*group_cols)
    )


def roc_auc_with_total(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute ``roc_auc`` per value of a non-null column, plus a grand total with a null key."""
    expanded = predictions.withColumn(
        group_col, F.explode(F.array(group_col, F.lit(None)))
    )
    # A row with a null label affects no counts, but ensures empty input still yields a total row.
    placeholder = predictions.sparkSession.range(1).select(
        F.lit(None).cast("int").alias(LABEL)
    )
    return roc_auc(
        expanded.unionByName(placeholder, allowMissingColumns=True), [group_col]
    )


def approximate_roc_auc(
    predictions: DataFrame,
    group_col: str,
    tolerance: float = 0.005,
    num_bins: int = 2048,
) -> DataFrame:
    """Estimate ROC AUC per group to within ``tolerance``, usually in a single scan.

    Probabilities are counted in equal-width bins, and pairs in the same bin are treated as ties.
    The error is at most half the fraction of such pairs. Groups whose probabilities are so tightly
    clustered that this bound exceeds the tolerance fall back to the exact computation.
    """
    binned = _class_counts(
        predictions.groupBy(
            group_col, F.floor(F.col(PROBABILITY) * num_bins).alias("bin")
        ),
        (F.min(PROBABILITY) < F.max(PROBABILITY)).alias("mixed"),
    )
    cumulative_negatives = F.sum("other_loans").over(
        Window.partitionBy(group_col).orderBy("bin")
    )
    ambiguous_pairs = (
        F.col("mixed").cast("double") * F.col("risky_loans") * F.col("other_loans")
    )
    within_tolerance = (F.sum(ambiguous_pairs) / 2 <= tolerance * _pair_count()).alias(
        "precise"
    )
    estimates = checkpoint(
        _aggregate_roc_auc(
            binned.withColumn("others_so_far", cumulative_negatives).groupBy(group_col),
            within_tolerance,
        )
    )
    accepted_estimates = estimates.where("precise").drop("precise")
    fallback_groups = estimates.where("NOT precise").select(
        F.col(group_col).alias("crowded")
    )
    if fallback_groups.isEmpty():
        return accepted_estimates
    join_condition = F.col(group_col).eqNullSafe(F.col("crowded"))
    fallback_predictions = predictions.join(
        broadcast_if_small(fallback_groups), join_condition, "left_semi"
    )
    return accepted_estimates.unionByName(roc_auc(fallback_predictions, [group_col]))


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Compute ROC points and precision using each distinct probability as an inclusive threshold."""
    counts = _class_counts(predictions.groupBy(F.col(PROBABILITY).alias("threshold")))
    ordered = sort_within_groups(counts, [F.desc("threshold")])
    total_positives, total_negatives = (
        ordered.frame().agg(F.sum("risky_loans"), F.sum("other_loans")).first()
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return (
        ordered.running_sum("true_positives", F.col("risky_loans"))
        .running_sum("false_positives", F.col("other_loans"))
        .frame()
        .select(
            "threshold",
            true_positives,
            false_positives,
            F.try_divide(true_positives, F.lit(total_positives or 0)).alias(
                "true_positive_rate"
            ),
            F.try_divide(false_positives, F.lit(total_negatives or 0)).alias(
                "false_positive_rate"
            ),
            (true_positives / (true_positives + false_positives)).alias("precision"),
        )
    )


def gains_table(predictions: DataFrame, key_col: str) -> DataFrame:
    """Compute predicted and observed risk by decile, riskiest first; ``key_col`` breaks ties."""
    ranked = with_row_numbers(
        predictions.select(key_col, LABEL, PROBABILITY),
        "rank",
        [F.desc(PROBABILITY), key_col],
    )
    decile = (
        integer_divide(10 * (F.col("rank") - 1), F.lit(max(predictions.count(), 1))) + 1
    )
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("loan_count"),
        F.sum(LABEL).alias("risky_loans"),
        F.avg(PROBABILITY).alias("avg_probability"),
        F.avg(LABEL).alias("observed_rate"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.nullifzero(F.sum("risky_loans").over(full_window))
    return deciles.withColumns(
        {
            "captured_share": F.sum("risky_loans").over(cumulative_window)
            / total_positives,
            "lift": F.col("observed_rate")
            * F.sum("loan_count").over(full_window)
            / total_positives,
        }
    )


def _count_if(condition: Column, loans: Column | int) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, loans)))


def _class_counts(
    grouped: GroupedData, *extra_aggs: Column, loans: Column | int = 1
) -> DataFrame:
    return grouped.agg(
        _count_if(F.col(LABEL) == 1, loans).alias("risky_loans"),
        _count_if(F.col(LABEL) == 0, loans).alias("other_loans"),
        *extra_aggs,
    )


def _aggregate_roc_auc(grouped_counts: GroupedData, *extra_aggs: Column) -> DataFrame:
    negatives_below = F.col("others_so_far") - F.col("other_loans") / 2
    return grouped_counts.agg(
        F.sum("risky_loans").alias("risky_loans"),
        F.sum("other_loans").alias("other_loans"),
        F.try_divide(
            F.sum(F.col("risky_loans") * negatives_below), _pair_count()
        ).alias("roc_auc"),
        *extra_aggs,
    )


def _pair_count() -> Column:
    # Cast to double: the pair count for a few billion loans overflows a 64-bit integer.
    return F.sum("risky_loans").cast("double") * F.sum("other_loans")
