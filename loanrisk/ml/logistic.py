"""An interpretable logistic regression of loan default, used as a baseline for the forest."""

import math
from collections.abc import Callable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.reshape import make_struct
from loanrisk.ml.features import FeatureEncoder, class_sizes, standardize
from loanrisk.schema import CATEGORIES, LABEL, MEASURES
from loanrisk.session import create_small_dataframe

_SCHEMA = "feature string, value string, odds_ratio double"
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-5
_CONJUGATE_GRADIENT_TOLERANCE = 1e-16


class _SparseSymmetricMatrix(NamedTuple):
    """The non-zero upper-triangular entries of a symmetric matrix, in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def odds_ratios(examples: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Return the odds ratio for each category value and per standard deviation of each measure.

    The model minimises the mean log loss plus ``penalty`` times the sum of squared coefficients;
    the intercept is not penalised. Returns an empty DataFrame unless both classes are present.
    """
    spark = examples.sparkSession
    class_counts = class_sizes(examples)
    if len(class_counts) < 2:
        return create_small_dataframe(spark, [], _SCHEMA)
    encoder = FeatureEncoder.fit(examples)
    slots = encoder.slots()
    design = standardize(examples, MEASURES).select(
        *encoder.slot_indexes(), *MEASURES, LABEL
    )
    initial_weights = np.append(
        np.zeros(len(slots)), math.log(class_counts[1] / class_counts[0])
    )
    coefficients = _fit_by_newton(
        design, initial_weights, penalty * sum(class_counts.values())
    )
    rows = [
        (feature, value, math.exp(coefficient))
        for (feature, value), coefficient in zip(
            [*slots, ("intercept", None)], coefficients
        )
    ]
    return create_small_dataframe(spark, rows, _SCHEMA)


def _fit_by_newton(
    design: DataFrame, initial_weights: np.ndarray, total_penalty: float
) -> np.ndarray:
    """Fit by Newton's method in about six passes and return the coefficients, intercept last.

    MLlib's solver needs about two hundred passes here, because rare category values make the
    problem ill-conditioned. Newton's method is unaffected, and its Hessian is sparse, with entries
    only for values that co-occur.
    """
    ridge = np.append(np.full(len(initial_weights) - 1, 2 * total_penalty), 0.0)
    objective = _make_objective(design, len(initial_weights))
    weights = initial_weights
    step = np.zeros(len(initial_weights))
    best_loss = math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        trial_weights = weights + step
        loss, gradient, hessian = objective(trial_weights)
        loss += ridge @ trial_weights**2 / 2
        if loss <= best_loss:
            weights, best_loss = trial_weights, loss
            step = -_solve_conjugate_gradient(
                hessian, ridge, gradient + ridge * weights
            )
        else:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights + step
    raise RuntimeError(
        f"The logistic model did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _make_objective(design: DataFrame, n_weights: int) -> Callable[[np.ndarray], tuple]:
    """Build a function of the weights that computes total log loss, gradient and Hessian in one scan.

    Each loan has only eight non-zero inputs: three category slots, the measures and the intercept
    term. Their products are summed per combination of categories, then aggregated by matrix index.
    """
    one = F.lit(1.0)
    label = F.col(LABEL)
    margin = F.col("margin")
    dense_cols = [*map(F.col, MEASURES), one]
    inputs = [(F.col(name), one) for name in CATEGORIES]
    inputs += [
        (F.lit(slot), value)
        for slot, value in enumerate(dense_cols, n_weights - len(dense_cols))
    ]
    softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    probability = F.col("chance")

    # Pack all three into one matrix: the Hessian plus an extra column of the gradient, then the loss.
    extra_idx = F.lit(n_weights)
    entries = [
        make_struct(i=extra_idx, j=extra_idx, part=F.sum(softplus - label * margin))
    ]
    entries += [
        make_struct(i=i, j=extra_idx, part=F.sum((probability - label) * x))
        for i, x in inputs
    ]
    entries += [
        make_struct(i=i, j=j, part=F.sum(probability * (1 - probability) * (x * y)))
        for (i, x), (j, y) in combinations_with_replacement(inputs, 2)
    ]
    agg_expr = F.array(*entries).alias("entries")

    def evaluate(
        weights: np.ndarray,
    ) -> tuple[float, np.ndarray, _SparseSymmetricMatrix]:
        slot_weights = F.lit(weights.tolist())
        scored = design.withColumn(
            "margin", sum(F.get(slot_weights, i) * x for i, x in inputs)
        )
        scored = scored.withColumn("chance", 1 / (1 + F.exp(-margin)))
        partial_sums = (
            scored.groupBy(*CATEGORIES).agg(agg_expr).select(F.inline("entries"))
        )
        i, j, total = map(
            np.array, zip(*partial_sums.groupBy("i", "j").sum("part").collect())
        )
        *gradient, loss = np.bincount(i[j == n_weights], total[j == n_weights])
        return (
            loss,
            np.array(gradient),
            _SparseSymmetricMatrix(
                i[j < n_weights], j[j < n_weights], total[j < n_weights]
            ),
        )

    return evaluate


def _solve_conjugate_gradient(
    hessian: _SparseSymmetricMatrix, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``(hessian + diag(ridge)) x = rhs`` by preconditioned conjugate gradients."""
    i, j, value = hessian
    diagonal = ridge + np.bincount(i, value * (i == j), len(ridge))
    value = value * (i != j)

    def matvec(x: np.ndarray) -> np.ndarray:
        return diagonal * x + sum(
            np.bincount(a, value * x[b], len(x)) for a, b in [(i, j), (j, i)]
        )

    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > _CONJUGATE_GRADIENT_TOLERANCE * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
