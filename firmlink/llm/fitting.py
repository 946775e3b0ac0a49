"""Fit small models to a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Objective, params: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Find the minimiser of a smooth convex `objective` returning (loss, gradient), using L-BFGS."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1.0)
        for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while (expected_change := gradient @ direction) < -1e-7 * (1 + abs(loss)):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * expected_change:
                break
            direction /= 2
        else:
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted logistic regression and return the coefficients followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design @ params
        loss = (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty @ params**2 / 2
        )
        return loss, (weights * (sigmoid(logits) - labels)) @ design + penalty * params

    return minimize(objective, np.zeros(design.shape[1]))


@dataclass(frozen=True)
class Split:
    """An internal node of a regression tree. Leaves are stored as plain floats."""

    feature: int
    limit: int
    at_most: "Split | float"
    above: "Split | float"


def boost_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Split | float]:
    """Fit trees by Newton boosting so that their predictions sum to the log odds of the label.

    Features must be small non-negative integers.
    """
    n_features = features.shape[1]
    n_bins = int(features.max(initial=0)) + 1
    bin_ids = features + n_bins * np.arange(n_features)
    logits = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ):
        def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                bin_ids[rows].ravel(),
                values[rows].repeat(n_features),
                n_features * n_bins,
            )
            return histogram.reshape(n_features, n_bins).cumsum(axis=1)

        grad_sum = gradients[rows].sum()
        hess_sum = hessians[rows].sum()
        if remaining_depth:
            g = build_cumulative_histogram(gradients)
            h = build_cumulative_histogram(hessians)
            gains = g**2 / (h + 1) + (grad_sum - g) ** 2 / (hess_sum - h + 1)
            feature, threshold = divmod(int(gains.argmax()), n_bins)
            if gains[feature, threshold] > grad_sum**2 / (hess_sum + 1) + 0.05:
                left_mask = features[rows, feature] <= threshold
                subsets = (rows[left_mask], rows[~left_mask])
                children = (
                    grow_tree(subset, gradients, hessians, remaining_depth - 1)
                    for subset in subsets
                )
                return Split(feature, threshold, *children)
        leaf_value = float(-learning_rate * grad_sum / (hess_sum + 1))
        logits[rows] += leaf_value
        return leaf_value

    ensemble = []
    for _ in range(trees):
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        ensemble.append(grow_tree(np.arange(len(labels)), gradients, hessians, depth))
    return ensemble


def predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.limit
    return np.where(
        left_mask,
        predict_tree(tree.at_most, features),
        predict_tree(tree.above, features),
    )


def tree_to_sql(tree: Split | float, features: str) -> str:
    """Build the SQL expression equivalent to `predict_tree` over an array of features."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = tree_to_sql(tree.at_most, features)
    right_sql = tree_to_sql(tree.above, features)
    return f"CASE WHEN {features}[{tree.feature}] <= {tree.limit} THEN {left_sql} ELSE {right_sql} END"
