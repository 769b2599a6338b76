"""Brute-force NumPy reference implementations for verifying the distributed ML algorithms."""

from itertools import product
from math import comb

import numpy as np


def encode(feature_specs, pdf) -> np.ndarray:
    """Encode a pandas DataFrame as a matrix of standardized and one-hot features."""
    return np.column_stack(
        [
            (
                (pdf[spec.source_column] - spec.center) / spec.spread
                if spec.category is None
                else pdf[spec.source_column] == spec.category
            )
            for spec in feature_specs
        ]
    ).astype(float)


def tree_output(tree, features: np.ndarray, node: int = 0) -> np.ndarray:
    output = np.full(len(features), tree.leaf_value[node])
    if tree.input_no[node] >= 0:
        left_mask = features[:, tree.input_no[node]] <= tree.threshold[node]
        output[left_mask] = tree_output(tree, features[left_mask], tree.left_no[node])
        output[~left_mask] = tree_output(
            tree, features[~left_mask], tree.right_no[node]
        )
    return output


def raw_output(model, features: np.ndarray) -> np.ndarray:
    linear_term = (
        features @ np.array(model.weights) if model.weights else np.zeros(len(features))
    )
    return (
        model.intercept
        + linear_term
        + sum(tree_output(tree, features) for tree in model.trees)
    )


def shapley_values(model, row: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by summing each feature's weighted marginal contribution over all coalitions."""
    n_features = len(row)
    coalitions = np.array(list(product([False, True], repeat=n_features)))
    masked_samples = np.where(coalitions[:, None, :], row, background).reshape(
        -1, n_features
    )
    payoffs = (
        raw_output(model, masked_samples).reshape(len(coalitions), -1).mean(axis=1)
    )
    weights = np.array(
        [1 / (n_features * comb(n_features - 1, size)) for size in range(n_features)]
    )
    return np.array(
        [
            (payoffs[mask] - payoffs[~mask]) @ weights[coalitions[~mask].sum(axis=1)]
            for mask in coalitions.T
        ]
    )


def logistic_optimum(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize total log loss plus half the squared L2 norm of the weights by Newton's method. Intercept is last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (p - labels) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty, gradient
        )
    return coefficients


def elastic_net_optimum(
    features: np.ndarray, labels: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Fit an elastic net by coordinate descent and return the weights followed by the intercept."""
    centred = features - features.mean(axis=0)
    gram = centred.T @ centred / len(features)
    label_covariance = centred.T @ labels / len(features)
    weights = np.zeros(features.shape[1])
    for _, j in product(range(2000), range(len(weights))):
        rho = label_covariance[j] - gram[j] @ weights + gram[j, j] * weights[j]
        weights[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (gram[j, j] + l2)
    return np.append(weights, labels.mean() - features.mean(axis=0) @ weights)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def cluster_means(points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    return np.array(
        [
            points[assignments == cluster_id].mean(axis=0)
            for cluster_id in np.unique(assignments)
        ]
    )


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(100):
            centroids = cluster_means(points, nearest_centroids(points, centroids))
        costs.append(
            ((points - centroids[nearest_centroids(points, centroids)]) ** 2).sum()
        )
    return min(costs)


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    return ((positive > negative) + (positive == negative) / 2).mean()
