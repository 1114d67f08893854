"""Linear regression on the 0/1 label.

The gradient of a squared loss depends on the rows only through their scatter statistics. ``Design``
computes those in one distributed pass, so none of these fits reads the vectors again.
"""

from collections.abc import Callable

import numpy as np

from cohortlab.models.design import Design, ModelsByFit
from cohortlab.models.linear import LinearModel

# The study's regression runs this many gradient steps, with step size STEP_SIZE / sqrt(t) at step t.
NUM_ITERATIONS = 50
STEP_SIZE = 0.05

LASSO_PENALTY = 0.02
_LASSO_TOLERANCE = 1e-8

# Computes weights from the Gram matrix X'X / n and the vector X'y / n, for scaled features X and labels y.
Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _fit_all(
    design: Design,
    solver: Solver,
    intercept_share: float = 1.0,
    keep: np.ndarray | bool = True,
) -> ModelsByFit:
    """Train one model per fit. Scaled features have zero mean, so the intercept is fitted separately."""
    models = dict.fromkeys(design.fits)
    for fit, scatter in design.training.items():
        scaling = design.scaling(fit)
        factor = scaling.factor * keep
        gram = scatter.cross[:-1, :-1] * np.outer(factor, factor) / scatter.n
        xty = scatter.cross[:-1, -1] * factor / scatter.n
        models[fit] = LinearModel(
            scaling, solver(gram, xty) + 0.0, float(intercept_share * scatter.mean[-1])
        )
    return models


def fit_regression(
    design: Design,
    n_iterations: int = NUM_ITERATIONS,
    step_size: float = STEP_SIZE,
    keep: np.ndarray | bool = True,
) -> ModelsByFit:
    """Fit by full-batch gradient descent from zero weights, regularised by early stopping after ``n_iterations``.

    ``keep`` is a mask of the features to include; the others get weight 0.
    """
    learning_rates = step_size / np.sqrt(np.arange(1, n_iterations + 1))

    def run_gradient_descent(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
        weights = np.zeros_like(xty)
        for learning_rate in learning_rates:
            weights -= learning_rate * (gram @ weights - xty)
        return weights

    return _fit_all(
        design,
        run_gradient_descent,
        intercept_share=1 - np.prod(1 - learning_rates),
        keep=keep,
    )


def fit_ridge(design: Design, penalty: float) -> ModelsByFit:
    """Minimise the mean squared error plus ``penalty`` times the sum of squared weights."""
    return _fit_all(
        design,
        lambda gram, xty: np.linalg.solve(gram + penalty * np.eye(len(gram)), xty),
    )


def fit_lasso(design: Design, penalty: float = LASSO_PENALTY) -> ModelsByFit:
    """Minimise half the mean squared error plus ``penalty`` times the sum of absolute weights.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009), which leaves unused weights exactly 0.
    """

    def run_fista(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
        step_size = 1 / max(np.linalg.eigvalsh(gram)[-1], 1.0)
        weights = lookahead = np.zeros_like(xty)
        momentum_steps = 0
        while True:
            unthresholded = lookahead - step_size * (gram @ lookahead - xty)
            new_weights = unthresholded - np.clip(
                unthresholded, -step_size * penalty, step_size * penalty
            )
            if not np.abs(new_weights - lookahead).max() > step_size * _LASSO_TOLERANCE:
                return new_weights
            should_restart = (lookahead - new_weights) @ (new_weights - weights) > 0
            momentum_steps = 0 if should_restart else momentum_steps + 1
            weights, lookahead = new_weights, new_weights + (
                new_weights - weights
            ) * momentum_steps / (momentum_steps + 3)

    return _fit_all(design, run_fista)
