"""Loan history derived from the loan snapshot and its subsequent change records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.months import month_start_date, month_number
from loanrisk.functions.ratios import percentage
from loanrisk.functions.risk import is_risky
from loanrisk.operators.changes import changed_ids, winning_changes
from loanrisk.operators.ordered import sort_within_groups
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.session import checkpoint

_CHANGE_METADATA_COLS = ("id", "changed_at", "change_id", "is_deleted")


def status_history(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of loan statuses, omitting periods when a loan was deleted.

    ``valid_from`` is null for the snapshot period and ``valid_to`` is null for the current period.
    If a loan has several changes with the same timestamp, only the last is used.
    """
    snapshot = loans.select("id", "loan_status")
    changed_loan_ids = broadcast_if_small(changed_ids(changes))
    deduped_changes = winning_changes(
        changes.select(*_CHANGE_METADATA_COLS, "loan_status"), "changed_at"
    )
    versions = _union_snapshot_and_changes(
        snapshot.join(changed_loan_ids, "id", "left_semi"), deduped_changes
    )
    state = F.struct("is_deleted", "loan_status")
    periods = (
        sort_within_groups(versions, ["changed_at"], within=["id"])
        .previous("state_before", state)
        .where(~state.eqNullSafe(F.col("state_before")))
        .following("valid_to", F.col("changed_at"))
        .frame()
        .where(~F.col("is_deleted"))
        .select(
            "id", F.col("changed_at").alias("valid_from"), "valid_to", "loan_status"
        )
    )
    unchanged = snapshot.join(changed_loan_ids, "id", "left_anti")
    history = periods.unionByName(unchanged, allowMissingColumns=True)
    return history.withColumn("is_current", F.isnull("valid_to"))


def status_change_pairs(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Pair the statuses of consecutive loan versions, dropping pairs with a delete or null status."""
    changed_loan_ids = broadcast_if_small(changed_ids(changes))
    snapshot = loans.select("id", "loan_status").join(
        changed_loan_ids, "id", "left_semi"
    )
    versions = _union_snapshot_and_changes(
        snapshot, changes.select(*_CHANGE_METADATA_COLS, "loan_status").distinct()
    )
    status = F.when(~F.col("is_deleted"), F.col("loan_status"))
    return (
        sort_within_groups(versions, ["changed_at", "change_id"], within=["id"])
        .previous("before", F.struct(status.alias("status")))
        .frame()
        .select(
            "id", F.col("before.status").alias("from_status"), status.alias("to_status")
        )
        .dropna()
    )


def status_transitions(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute transition count, distinct loans and share of outgoing transitions per status pair."""
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_status"))
    return (
        status_change_pairs(loans, changes)
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("moves"), F.count_distinct("id").alias("loan_count"))
        .withColumn("share", F.col("moves") / total_outgoing)
    )


def status_projection(
    loans: DataFrame, changes: DataFrame, steps: int = 12
) -> DataFrame:
    """Project loan counts per status after each update, using a Markov chain of past transitions.

    A status with no observed outgoing transitions is treated as an absorbing state.
    """
    transition_counts = checkpoint(
        status_change_pairs(loans, changes).groupBy("from_status", "to_status").count()
    )
    observed_statuses = transition_counts.select(
        F.explode(F.array("from_status", "to_status")), F.lit(0.0)
    )
    distribution = checkpoint(
        loans.select(
            F.col("loan_status").alias("from_status"), F.lit(1.0).alias("held")
        )
        .dropna()
        .union(observed_statuses)
        .groupBy("from_status")
        .agg(F.array(F.sum("held")).alias("path"))
    )
    transition_matrix = broadcast_if_small(
        _transition_probabilities(transition_counts, distribution.select("from_status"))
    )
    # Accumulate each status's counts in an array so the plan stays linear and runs each step once.
    previous_path = F.first(
        F.when(F.col("from_status") == F.col("to_status"), F.col("path")), True
    )
    next_count = F.sum(F.element_at("path", -1) * F.col("share"))
    for _ in range(steps):
        distribution = (
            distribution.join(transition_matrix, "from_status")
            .groupBy("to_status")
            .agg(F.array_append(previous_path, next_count).alias("path"))
            .withColumnRenamed("to_status", "from_status")
        )
    return distribution.select(
        F.col("from_status").alias("loan_status"),
        F.posexplode("path").alias("step", "expected_loans"),
    ).select("step", "loan_status", "expected_loans")


def grade_migration(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize migration from each snapshot grade to the final grade or deletion."""
    latest_changes = winning_changes(
        changes.select(*_CHANGE_METADATA_COLS, F.col("grade").alias("new_grade"))
    )
    final_states = latest_changes.select("id", "is_deleted", "new_grade")
    to_grade = F.when(F.isnull("is_deleted"), F.col("grade")).when(
        ~F.col("is_deleted"), F.col("new_grade")
    )
    starting_loans = F.sum("loan_count").over(Window.partitionBy("from_grade"))
    return (
        loans.join(broadcast_if_small(final_states), "id", "left")
        .groupBy(
            F.col("grade").alias("from_grade"),
            to_grade.alias("to_grade"),
            F.col("is_deleted").eqNullSafe(True).alias("deleted"),
        )
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("loan_amnt").alias("starting_exposure"),
        )
        .withColumn("share", F.col("loan_count") / starting_loans)
    )


def month_end_portfolio(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute month-end loan count, exposure and risk per grade for every month the changes span.

    Each loan version is valid for a range of months. Versions are aggregated by range before the
    ranges are exploded into months, so the portfolio is scanned once rather than once per month.
    """
    change_month = month_number(F.col("changed_at"))
    attribute_cols = ["grade", "loan_amnt", is_risky().alias("risky")]
    monthly_changes = changes.select(
        *_CHANGE_METADATA_COLS, *attribute_cols, change_month.alias("first_month")
    )
    latest_changes = checkpoint(winning_changes(monthly_changes, "first_month"))
    min_month, max_month = latest_changes.agg(
        F.min("first_month"), F.max("first_month")
    ).first()

    # Each loan has at most one row per month here, regardless of how often it changed.
    loan_window = Window.partitionBy("id").orderBy("first_month")
    change_versions = latest_changes.withColumn(
        "next_month", F.lead("first_month").over(loan_window)
    )
    first_change_months = latest_changes.groupBy("id").agg(
        F.min("first_month").alias("next_month")
    )
    snapshot = loans.select(
        "id", *attribute_cols, F.lit(min_month).cast("int").alias("first_month")
    ).join(broadcast_if_small(first_change_months), "id", "left")
    versions = snapshot.unionByName(
        change_versions.where(~F.col("is_deleted")).select(*snapshot.columns)
    )
    range_totals = (
        versions.withColumn(
            "last_month", F.coalesce(F.col("next_month") - 1, F.lit(max_month))
        )
        .where(F.col("first_month") <= F.col("last_month"))
        .groupBy("grade", "risky", "first_month", "last_month")
        .agg(F.count("*").alias("loans"), F.sum("loan_amnt").alias("exposure"))
    )
    risky_loans = F.sum(F.when(F.col("risky"), F.col("loans")).otherwise(0))
    return (
        range_totals.withColumn(
            "month", F.explode(F.sequence("first_month", "last_month"))
        )
        .groupBy(month_start_date(F.col("month")).alias("report_month"), "grade")
        .agg(
            F.sum("loans").alias("loan_count"),
            F.zeroifnull(F.sum("exposure")).alias("total_exposure"),
            risky_loans.alias("risky_loans"),
            percentage(risky_loans, F.sum("loans")).alias("risk_rate"),
        )
    )


def _union_snapshot_and_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot and changes. Snapshot rows have a null ``changed_at`` and sort first."""
    initial_versions = snapshot.withColumn("is_deleted", F.lit(False))
    return changes.unionByName(initial_versions, allowMissingColumns=True)


def _transition_probabilities(
    transition_counts: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Compute transition probabilities, including a self-transition for every status."""
    self_transitions = statuses.select(
        "from_status", F.col("from_status").alias("to_status"), F.lit(0)
    )
    total_outgoing = F.sum("count").over(Window.partitionBy("from_status"))
    probability = F.coalesce(F.try_divide("count", total_outgoing), F.lit(1.0))
    return (
        transition_counts.union(self_transitions)
        .groupBy("from_status", "to_status")
        .agg(F.sum("count").alias("count"))
        .select("from_status", "to_status", probability.alias("share"))
    )
