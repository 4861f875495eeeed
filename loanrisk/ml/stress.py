"""Stress tests of predicted portfolio risk under interest rate and income shocks."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.reshape import explode_records, make_struct
from loanrisk.functions.risk import HIGH_EDGE, risk_score
from loanrisk.ml.features import filter_complete_loans
from loanrisk.ml.forest import DefaultModel
from loanrisk.ml.profiles import BIN_COLS, LOAN_COUNT_COL, PROFILE_COLS
from loanrisk.schema import FEATURES, PROBABILITY
from loanrisk.session import checkpoint

_SHOCKED_BINS = ("int_rate_bin", "annual_inc_bin")


class Scenario(NamedTuple):
    """An interest rate shift in percentage points and an income multiplier, applied to all loans."""

    rate_shift: float = 0.0
    income_factor: float = 1.0


STANDARD_SCENARIOS = {
    "base": Scenario(),
    "rate_up": Scenario(rate_shift=3.0),
    "income_down": Scenario(income_factor=0.8),
    "both": Scenario(rate_shift=3.0, income_factor=0.8),
}


def stress_by_grade(
    model: DefaultModel, loans: DataFrame, scenarios: Mapping[str, Scenario]
) -> DataFrame:
    """Compute risk metrics and transitions into and out of high risk per scenario and grade.

    Only complete loans are included. A single scan aggregates loans that share a profile in every
    scenario, and all later steps run on those aggregates.
    """
    scenario_structs = [
        make_struct(
            scenario=F.lit(name),
            **{bin_col: F.col(f"{bin_col}_{i}") for bin_col in _SHOCKED_BINS},
        )
        for i, name in enumerate(scenarios)
    ]
    fixed_cols = [name for name in PROFILE_COLS if name not in _SHOCKED_BINS]
    totals = checkpoint(
        _aggregate_scenario_totals(loans, model.binning, scenarios.values())
    )
    unstressed = checkpoint(model.predict_profiles(totals, "unstressed"))
    shocked = unstressed.select(
        *fixed_cols,
        LOAN_COUNT_COL,
        "exposure",
        "unstressed",
        explode_records(scenario_structs),
    )
    stressed = model.predict_profiles(shocked)
    is_high_risk = risk_score() > HIGH_EDGE
    was_high_risk = risk_score("unstressed") > HIGH_EDGE
    loan_count = F.col(LOAN_COUNT_COL)
    return stressed.groupBy("scenario", "grade").agg(
        F.sum(loan_count).alias("loan_count"),
        F.sum("exposure").alias("total_exposure"),
        (F.sum(loan_count * F.col(PROBABILITY)) / F.sum(loan_count)).alias(
            "avg_probability"
        ),
        F.sum(F.col("exposure") * F.col(PROBABILITY)).alias("weighted_exposure"),
        F.sum(loan_count * is_high_risk.cast("int")).alias("high_risk_loans"),
        F.sum(loan_count * (is_high_risk & ~was_high_risk).cast("int")).alias(
            "entered_high_risk"
        ),
        F.sum(loan_count * (was_high_risk & ~is_high_risk).cast("int")).alias(
            "left_high_risk"
        ),
    )


def _aggregate_scenario_totals(
    loans: DataFrame, bucketizer: Bucketizer, scenarios: Iterable[Scenario]
) -> DataFrame:
    """Aggregate loan count and exposure by profile and shocked bins, suffixed by scenario index."""
    df = filter_complete_loans(loans).select(*FEATURES)
    df = df.withColumns({"rate": F.col("int_rate"), "income": F.col("annual_inc")})
    rate = F.col("rate")
    income = F.col("income")
    group_cols = list(PROFILE_COLS)
    for i, (shift, factor) in enumerate(scenarios):
        shocked = df.withColumns(
            {"int_rate": rate + shift, "annual_inc": income * factor}
        )
        rename_map = {bin_col: f"{bin_col}_{i}" for bin_col in _SHOCKED_BINS}
        df = (
            bucketizer.transform(shocked).withColumnsRenamed(rename_map).drop(*BIN_COLS)
        )
        group_cols += rename_map.values()
    df = bucketizer.transform(df.withColumns({"int_rate": rate, "annual_inc": income}))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias(LOAN_COUNT_COL), F.sum("loan_amnt").alias("exposure")
    )
