"""Survival curves and runoff projections for active loans."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.months import month_start_date, month_number
from loanrisk.functions.risk import is_risky
from loanrisk.operators.scaling import broadcast_if_small

_FULLY_PAID_STATUS = "Fully Paid"
_TERM_MONTHS = {"36 months": 36, "60 months": 60}


def compute_survival_curve(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of loans not yet risky, by grade and age in months.

    An active loan is observed from the first month of the change log or its issue month, whichever
    is later, until it is repaid, deleted or risky, or the log ends. Loans are pre-aggregated by
    observed age interval before the intervals are exploded into months.
    """
    change_month = month_number(F.col("changed_at"))
    first_month, last_month = changes.agg(
        F.min(change_month), F.max(change_month)
    ).first()
    is_terminal = is_risky() | F.col("loan_status").eqNullSafe(_FULLY_PAID_STATUS)
    is_deleted = F.col("is_deleted")
    event = F.struct(
        "changed_at", "change_id", (is_risky() & ~is_deleted).alias("turned")
    )
    exits = (
        changes.where(is_terminal | is_deleted)
        .groupBy("id")
        .agg(F.min(event).alias("exit"))
    )

    issue_month = month_number(F.col("issue_d"))
    exit_month = F.coalesce(month_number(F.col("exit.changed_at")), F.lit(last_month))
    intervals = (
        loans.where(~is_terminal)
        .join(broadcast_if_small(exits), "id", "left")
        .groupBy(
            "grade",
            (F.greatest(F.lit(first_month), issue_month) - issue_month).alias(
                "first_age"
            ),
            (exit_month - issue_month).alias("last_age"),
        )
        .agg(
            F.count("*").alias("loans"),
            F.count_if(F.col("exit.turned")).alias("turned"),
        )
        .where(F.col("first_age") <= F.col("last_age"))
    )
    events_at_age = F.when(
        F.col("age_months") == F.col("last_age"), F.col("turned")
    ).otherwise(0)
    hazard = F.col("turned_risky") / F.col("at_risk")
    age_window = Window.partitionBy("grade").orderBy("age_months")
    return (
        intervals.withColumn(
            "age_months", F.explode(F.sequence("first_age", "last_age"))
        )
        .groupBy("grade", "age_months")
        .agg(
            F.sum("loans").alias("at_risk"), F.sum(events_at_age).alias("turned_risky")
        )
        .withColumn("survival", F.product(1 - hazard).over(age_window))
    )


def project_runoff(loans: DataFrame, start_date: date) -> DataFrame:
    """Project the monthly balance, interest and principal of current loans by grade.

    The projection begins in the month of ``start_date``. Each loan is an annuity first due in the
    month after issue, with no defaults or prepayments. Payments are linear in the amount, so loans
    are pre-aggregated by issue month, term and rate before schedules are exploded into months.
    """
    term_map = F.create_map(
        *(F.lit(part) for term in _TERM_MONTHS.items() for part in term)
    )
    cohorts = (
        loans.where("loan_status = 'Current' AND loan_amnt > 0 AND int_rate > 0")
        .groupBy(
            "grade",
            month_number(F.col("issue_d")).alias("issued"),
            F.try_element_at(term_map, F.trim("term")).alias("payments"),
            (F.col("int_rate") / 1200).alias("rate"),
        )
        .agg(F.count("*").alias("loans"), F.sum("loan_amnt").alias("amount"))
    )
    rate = F.col("rate")
    payments = F.col("payments")
    amount = F.col("amount")
    first_due = F.greatest(F.col("issued") + 1, month_number(F.lit(start_date)))
    last_due = F.col("issued") + payments
    remaining = last_due - F.col("month") + 1

    # Use discount factors to avoid overflow at very high rates and cancellation at very low ones.
    log_growth = F.log1p(rate)
    term_discount = -F.expm1(-payments * log_growth)
    balance_factor = F.coalesce(
        F.try_divide(-F.expm1(-remaining * log_growth), term_discount),
        remaining / payments,
    )
    principal_factor = F.coalesce(
        F.try_divide(rate * F.exp(-remaining * log_growth), term_discount), 1 / payments
    )
    return (
        cohorts.where(first_due <= last_due)
        .withColumn("month", F.explode(F.sequence(first_due, last_due)))
        .groupBy(month_start_date(F.col("month")).alias("payment_month"), "grade")
        .agg(
            F.sum("loans").alias("loans_paying"),
            F.sum(amount * balance_factor).alias("opening_balance"),
            F.sum(amount * balance_factor * rate).alias("interest_due"),
            F.sum(amount * principal_factor).alias("principal_due"),
        )
    )
