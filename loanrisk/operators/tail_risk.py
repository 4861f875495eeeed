"""Value at risk (VaR) and expected shortfall for a scored portfolio with correlated defaults.

In the one-factor Gaussian model, defaults are independent conditional on the systematic factor.
The pooled loss of many small loans is then approximately normal, with a mean and variance derived
from sums over narrow probability bands. Spark aggregates the portfolio to those sums. Only the
largest loans, each of which can affect the tail on its own, are simulated individually.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.schema import PROBABILITY
from loanrisk.session import ship_library

_SCHEMA = (
    "grade string, loan_count bigint, total_exposure double, expected_loss double, "
    "value_at_risk double, expected_shortfall double"
)
# Bands are 2% wide in odds, so fewer than 40,000 cover every double-precision probability.
_BANDS_PER_LOG_ODDS = 50
_SYSTEMATIC_FACTOR_GRID = np.linspace(-5, 5, 201)


def compute_value_at_risk(
    scores: DataFrame,
    correlation: float = 0.1,
    confidence: float = 0.99,
    max_large_loans: int = 100,
    num_scenarios: int = 100_000,
) -> DataFrame:
    """Compute exposure, expected loss, VaR and expected shortfall per grade and overall.

    The overall row has a null grade. Loss given default is 100%. Count, exposure and expected loss
    are exact. VaR and expected shortfall are estimated from ``num_scenarios`` seeded simulations,
    with up to ``max_large_loans`` loans per group simulated individually. Rows without an amount,
    grade or probability are excluded.
    """
    if not (0 <= correlation < 1 and 0 < confidence < 1):
        raise ValueError(
            "The correlation and the confidence level must lie between 0 and 1"
        )
    ship_library(scores.sparkSession)
    amount = F.col("loan_amnt")
    probability = F.col(PROBABILITY)
    # The group key is [grade], or [] for the whole portfolio, so it works as a regular join key.
    groups = F.explode(F.array(F.array("grade"), F.array().cast("array<string>")))
    loans = (
        scores.select("grade", amount, probability).dropna().withColumn("group", groups)
    )
    # Spark applies this rank limit within each task, so a large group does not cause skew.
    size_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.abs(amount).desc())
    )
    size_thresholds = (
        loans.withColumn("place", size_rank)
        .where(F.col("place") == max_large_loans + 1)
        .select("group", F.abs(amount).alias("ordinary"))
    )
    is_large = F.isnull("ordinary") | (F.abs(amount) > F.col("ordinary"))
    band = F.round((F.log(probability) - F.log1p(-probability)) * _BANDS_PER_LOG_ODDS)
    band_totals = (
        loans.join(broadcast_if_small(size_thresholds), "group", "left")
        .groupBy(
            "group", F.when(is_large, amount).alias("large"), band, probability == 1
        )
        .agg(
            F.count("*").alias("loans"),
            F.avg(probability).alias("probability"),
            F.sum(amount).alias("exposure"),
            F.sum(amount * amount).alias("squares"),
            F.sum(amount * probability).alias("expected"),
        )
        .select(
            "group", "large", "loans", "probability", "exposure", "squares", "expected"
        )
    )

    def compute_group_metrics(bands: pd.DataFrame) -> pd.DataFrame:
        bands = bands.sort_values(["large", "probability"])
        losses = np.sort(_simulate_losses(bands, correlation, num_scenarios))
        tail = losses[math.ceil(confidence * num_scenarios) - 1 :]
        exact_totals = [bands[name].sum() for name in ("loans", "exposure", "expected")]
        grade = next(iter(bands["group"].iloc[0]), None)
        return pd.DataFrame(
            [(grade, *exact_totals, tail[0], max(tail[0], tail.mean()))]
        )

    return band_totals.groupBy("group").applyInPandas(compute_group_metrics, _SCHEMA)


def _simulate_losses(
    bands: pd.DataFrame, correlation: float, num_scenarios: int
) -> np.ndarray:
    """Simulate one loss for each equally likely scenario of the systematic factor."""
    rng = np.random.default_rng(0)
    factor_values = np.interp(
        (np.arange(num_scenarios) + 0.5) / num_scenarios,
        _normal_cdf(_SYSTEMATIC_FACTOR_GRID),
        _SYSTEMATIC_FACTOR_GRID,
    )
    thresholds = np.array(
        [[_normal_quantile(probability)] for probability in bands["probability"]]
    )
    conditional_rates = _normal_cdf(
        (thresholds - math.sqrt(correlation) * _SYSTEMATIC_FACTOR_GRID)
        / math.sqrt(1 - correlation)
    )

    def interpolate(grid_values: np.ndarray) -> np.ndarray:
        return np.interp(factor_values, _SYSTEMATIC_FACTOR_GRID, grid_values)

    is_large = bands["large"].notna().to_numpy()
    pooled_bands = bands[~is_large]
    rates = conditional_rates[~is_large]
    std_dev = np.sqrt(
        interpolate(pooled_bands["squares"].to_numpy() @ (rates * (1 - rates)))
    )
    losses = rng.normal(
        interpolate(pooled_bands["exposure"].to_numpy() @ rates), std_dev
    )
    for band, rate in zip(bands[is_large].itertuples(), conditional_rates[is_large]):
        for _ in range(band.loans):
            # Systematic sampling keeps each loan's default count within one of its expected value.
            order = rng.permutation(num_scenarios)
            cumulative_defaults = np.floor(
                np.cumsum(interpolate(rate)[order]) + rng.random()
            )
            losses[order] += band.large * np.diff(cumulative_defaults, prepend=0)
    return losses


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc)(-values / math.sqrt(2)) / 2


def _normal_quantile(probability: float) -> float:
    if probability in (0, 1):
        return math.inf if probability else -math.inf
    return NormalDist().inv_cdf(probability)
