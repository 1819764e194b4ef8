"""Linear support vector machines, and the calibration of their margins to probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The indices of an example's non-zero features, or slice(None) if it is dense, and their values.
Example = tuple[np.ndarray | slice, np.ndarray]


def fit_linear_svm(
    examples: Sequence[Example],
    labels: np.ndarray,
    costs: np.ndarray,
    feature_count: int,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize (|w|^2 + b^2) / 2 plus the cost-weighted hinge loss.

    Uses dual coordinate descent with shrinking (Hsieh et al., ICML 2008): examples classified correctly by a wide
    margin leave the active set, and convergence is confirmed with a full pass over all examples.
    """
    weights = np.zeros(feature_count)
    bias = 0.0
    duals = [0.0] * len(examples)
    signs = np.where(labels == 1, 1.0, -1.0).tolist()
    bounds = costs.tolist()
    hessian_diagonal = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    active = list(range(len(examples)))
    shrink_threshold = np.inf
    for _ in range(max_epochs):
        is_full_pass = len(active) == len(examples)
        order = rng.permutation(active).tolist()
        active = []
        max_violation = 0.0
        for i in order:
            indices, values = examples[i]
            gradient = signs[i] * (float(weights[indices] @ values) + bias) - 1
            if duals[i] > 0 or gradient <= shrink_threshold:
                active.append(i)
            new_dual = min(
                max(duals[i] - gradient / hessian_diagonal[i], 0.0), bounds[i]
            )
            if new_dual != duals[i]:
                step, duals[i], max_violation = (
                    (new_dual - duals[i]) * signs[i],
                    new_dual,
                    max(max_violation, abs(gradient)),
                )
                weights[indices] += step * values
                bias += step
        if max_violation <= tolerance and is_full_pass:
            break
        active, shrink_threshold = (
            (active, max_violation)
            if max_violation > tolerance
            else (list(range(len(examples))), np.inf)
        )
    return weights, bias


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps score columns to a probability."""

    intercept: float
    slopes: dict[str, float]

    def probability(self) -> Column:
        """Return the probability of label 1."""
        logit = sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-logit))


def calibrate(
    labelled: DataFrame, score_columns: Sequence[str], ridge: float = 0.02
) -> Calibration:
    """Fit Platt scaling on all rows, which must have a 0/1 `label`. With empty input, every probability is 0.5.

    Spark bins the scores in steps of 0.05 between -4 and 4, and the model is fitted to the bin counts.
    """
    bins = [
        F.expr(f"round(least(4D, greatest(-4D, {name})) * 20) / 20 AS {name}")
        for name in score_columns
    ]
    histogram = np.array(
        sorted(labelled.groupBy(*bins, "label").count().collect()), float
    ).reshape(-1, len(score_columns) + 2)
    inputs = np.column_stack([np.ones(len(histogram)), histogram[:, :-2]])
    is_positive = histogram[:, -2] == 1
    counts = histogram[:, -1]
    targets = np.where(
        is_positive,
        1 - 1 / (counts[is_positive].sum() + 2),
        1 / (counts[~is_positive].sum() + 2),
    )
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(100):
        predicted = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = inputs.T @ (counts * (predicted - targets)) + ridge * coefficients
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return Calibration(
        float(coefficients[0]),
        dict(zip(score_columns, coefficients[1:].tolist(), strict=True)),
    )
