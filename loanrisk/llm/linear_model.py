"""L2-regularised logistic regression on a bounded in-memory sample."""

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-6
_BLOCK_ROWS = 2_048


class LinearModel(NamedTuple):
    """A model of log-odds as a linear function of the features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit ``targets`` in [0, 1] using damped Newton steps. The bias is only weakly regularised."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    l2_penalties = np.append(np.full(features.shape[1], penalty), 1e-3)

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = design_matrix @ coefficients
        log_loss = sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + l2_penalties @ coefficients**2 / 2

    params = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design_matrix @ params)
        gradient = (
            design_matrix.T @ (sample_weights * (predicted - targets))
            + l2_penalties * params
        )
        hessian = np.diag(l2_penalties)
        row_scales = np.sqrt(sample_weights * predicted * (1 - predicted))
        for start in range(0, len(design_matrix), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            # The Hessian only affects the steps, so single precision does not change the optimum.
            scaled = (design_matrix[block] * row_scales[block, None]).astype(np.float32)
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(params)
        while (
            compute_loss(params - step) > current_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        params -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return LinearModel(params[:-1], float(params[-1]))


def fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out log-odds to calibrated probabilities."""
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(labels == 0)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    calibrator = fit_logistic(log_odds[:, None], targets, np.ones(len(labels)), 0.1)
    return float(calibrator.weights[0]), calibrator.bias
