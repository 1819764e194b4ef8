"""Weighted, L2-regularized logistic regression using Newton's method, with one aggregation per iteration.

State determines region and state targets, so the features are collinear and Spark ML's L-BFGS needs 50 to
100 passes over the data for each value of C. Newton's method converges in about six passes, shared
across all C values. The Hessian is sparse: only entries that at least one row contributes to are stored.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.errors import TrainingError
from soletra.modeling.preparation import linear_predictor_expr
from soletra.storage import checkpointed

MAX_ITERATIONS = 1000
# Convergence is quadratic, so the remaining error is roughly the square of the final step size.
_STEP_TOLERANCE = 1e-3


def _compute_derivatives(df: DataFrame, coefs: np.ndarray) -> np.ndarray:
    """Return (model, i, j, loss, gradient, Hessian) for each entry in each model's sparse lower-triangular Hessian.

    The weighted log loss is read from entry (0, 0) and the gradient from the diagonal entries.
    """
    coef_expr = (
        f"from_json('{json.dumps(coefs.tolist())}', 'array<array<double>>')[model]"
    )
    derivatives_df = (
        df.selectExpr("*", f"explode(sequence(0, {len(coefs) - 1})) AS model")
        .selectExpr(
            "model", f"{linear_predictor_expr(coef_expr)} AS log_odds", *df.columns
        )
        .selectExpr(
            "model",
            "array_prepend(terms, struct(0 AS position, 1D AS value)) AS with_intercept",
            "weight * (greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - label * log_odds) AS loss",
            "weight * (1 / (1 + exp(-log_odds)) - label) AS slope",
            "weight / (2 + 2 * cosh(log_odds)) AS curvature",
        )
        .selectExpr("*", "posexplode(with_intercept) AS (place, i)")
        .selectExpr("*", "explode(slice(with_intercept, 1, place + 1)) AS j")
        .groupBy("model", "i.position", "j.position")
        .agg(
            F.expr("sum(loss)"),
            F.expr("sum(slope * i.value)"),
            F.expr("sum(curvature * i.value * j.value)"),
        )
    )
    return np.array(sorted(derivatives_df.collect()))


def _solve_conjugate_gradient(
    i: np.ndarray,
    j: np.ndarray,
    hessian_values: np.ndarray,
    penalty: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve (H + diag(penalty)) x = rhs by conjugate gradients, given the lower triangle of H in COO format."""
    diagonal = penalty + np.bincount(i, hessian_values * (i == j), len(rhs))
    off_diagonal = hessian_values * (i != j)
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(10 * len(rhs)):
        if norm_sq <= initial_norm_sq * 1e-20:
            break
        matvec = diagonal * direction + np.bincount(
            i, off_diagonal * direction[j], len(rhs)
        )
        matvec += np.bincount(j, off_diagonal * direction[i], len(rhs))
        step_size = norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def fit_logistic_coefficients(
    examples_df: DataFrame, num_features: int, c_values: Sequence[float]
) -> np.ndarray:
    """Return, for each C, the intercept and coefficients that minimize C * loss + 0.5 * ||coefficients||^2.

    The input needs `terms`, `weight` and a `label` with both classes. Steps that increase the objective are halved.
    """
    train_df = checkpointed(examples_df.select("terms", "label", "weight"))
    penalties = np.outer(
        [1 / c_value for c_value in c_values], [0] + [1] * num_features
    )
    coefs = np.zeros_like(penalties)
    steps = np.zeros_like(penalties)
    objectives = np.full(len(c_values), np.inf)
    for _ in range(MAX_ITERATIONS):
        candidates = coefs + steps
        derivatives = _compute_derivatives(train_df, candidates)
        for model_index, (candidate, penalty) in enumerate(
            zip(candidates, penalties, strict=True)
        ):
            entries = derivatives[derivatives[:, 0] == model_index]
            (i, j), (losses, gradient_values, hessian_values) = (
                entries[:, 1:3].T.astype(int),
                entries[:, 3:].T,
            )
            objective = losses[0] + penalty @ candidate**2 / 2
            if objective > objectives[model_index]:
                steps[model_index] /= 2
            else:
                coefs[model_index], objectives[model_index] = candidate, objective
                gradient = (
                    np.bincount(i, gradient_values * (i == j), len(candidate))
                    + penalty * candidate
                )
                steps[model_index] = -_solve_conjugate_gradient(
                    i, j, hessian_values, penalty, gradient
                )
        if np.abs(steps).max() < _STEP_TOLERANCE:
            return coefs + steps
    raise TrainingError(f"the logistic fit did not converge in {MAX_ITERATIONS} passes")
