"""Feature preparation, logistic regression and scores in plain NumPy, to check the distributed versions against."""

import numpy as np
import pandas as pd

from soletra.modeling.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def build_design_matrix(train, rows):
    columns = {}
    for feature in NUMERIC_FEATURES:
        if train[feature].nunique(dropna=False) > 1:
            filled = train[feature].fillna(train[feature].median())
            scale = filled.std(ddof=0) if filled.nunique() > 1 else 1
            columns[feature] = (
                rows[feature].fillna(train[feature].median()) - filled.mean()
            ) / scale
    for feature in CATEGORICAL_FEATURES:
        if train[feature].nunique(dropna=False) > 1:
            for value in train[feature].fillna("missing").unique():
                columns[f"{feature}={value}"] = (
                    rows[feature].fillna("missing") == value
                ).astype(float)
    return pd.DataFrame(columns, index=rows.index)


def fit_exact_logistic(train, c_value):
    """The intercept and the named coefficients, by Newton's method."""
    inputs = build_design_matrix(train, train)
    labels = train["label"].to_numpy()
    design = np.column_stack([np.ones(len(train)), inputs])
    weights = c_value * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * inputs.shape[1])
    line = np.zeros(design.shape[1])
    for _ in range(40):
        chance = 1 / (1 + np.exp(-design @ line))
        curvature = (design.T * weights * chance * (1 - chance)) @ design + penalty
        line -= np.linalg.solve(
            curvature, design.T @ (weights * (chance - labels)) + penalty @ line
        )
    return line[0], pd.Series(line[1:], inputs.columns)


def predict_probabilities(train, rows, c_value):
    intercept, coefficients = fit_exact_logistic(train, c_value)
    return 1 / (
        1 + np.exp(-intercept - build_design_matrix(train, rows) @ coefficients)
    )


def area_under_curve(labels, scores):
    differences = np.subtract.outer(
        np.asarray(scores[labels == 1]), np.asarray(scores[labels == 0])
    )
    return np.mean((differences > 0) + (differences == 0) / 2)


def f1_score(labels, predictions):
    return 2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)
