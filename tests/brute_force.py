"""Naive NumPy reference implementations for logic that SQL cannot express. They share no code with the library."""

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pandas as pd

Z_95 = 1.959963984540054


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(differences).mean() + 1) / 2 if differences.size else math.nan


def standardize(train: np.ndarray, features: np.ndarray) -> np.ndarray:
    non_constant = train.max(axis=0) > train.min(axis=0)
    result = np.zeros(features.shape)
    if non_constant.any():
        result[:, non_constant] = (features - train.mean(axis=0))[
            :, non_constant
        ] / train[:, non_constant].std(axis=0, ddof=1)
    return result


def descent(
    z: np.ndarray, labels: np.ndarray, steps: int = 50, size: float = 0.05
) -> tuple[np.ndarray, float]:
    weights, intercept = np.zeros(z.shape[1]), 0.0
    for step in range(1, steps + 1):
        errors = z @ weights + intercept - labels
        weights = weights - size / math.sqrt(step) * errors @ z / len(z)
        intercept = intercept - size / math.sqrt(step) * errors.mean()
    return weights, intercept


def ridge(
    z: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    n, n_features = z.shape
    augmented = np.block(
        [
            [z, np.ones((n, 1))],
            [math.sqrt(penalty * n) * np.eye(n_features), np.zeros((n_features, 1))],
        ]
    )
    solution = np.linalg.lstsq(augmented, np.r_[labels, np.zeros(n_features)])[0]
    return solution[:-1], solution[-1]


def fit_lasso(
    z: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a lasso model by coordinate descent directly on the feature matrix."""
    weights = np.zeros(z.shape[1])
    residuals = labels - labels.mean()
    mean_squares = (z**2).mean(axis=0)
    max_change = 1.0
    while max_change > 1e-9:
        prev_weights = weights.copy()
        for j in np.flatnonzero(mean_squares):
            rho = z[:, j] @ residuals / len(z) + mean_squares[j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - penalty, 0) / mean_squares[j]
            residuals = residuals - z[:, j] * (weights[j] - prev_weights[j])
        max_change = np.abs(z @ (weights - prev_weights)).max()
    return weights, labels.mean()


def logistic(z: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Fit L2-regularized logistic regression by gradient descent until convergence."""
    if len(set(labels)) < 2:
        return None
    design = np.c_[z, np.ones(len(z))]
    step_size = 1 / (np.linalg.norm(design, 2) ** 2 / len(z) / 4 + 0.1)
    coefficients = np.zeros(design.shape[1])
    while True:
        gradient = (1 / (1 + np.exp(-design @ coefficients)) - labels) @ design / len(
            z
        ) + 0.1 * np.r_[coefficients[:-1], 0]
        if np.abs(gradient).max() < 1e-8:
            return coefficients[:-1], coefficients[-1]
        coefficients -= step_size * gradient


def svm_objective(
    weights, z, labels, regularization: float, sample_weights=None
) -> float:
    losses = np.maximum(0, 1 - (2 * labels - 1) * (z @ weights))
    return regularization / 2 * weights @ weights + np.average(
        losses, weights=sample_weights
    )


def svm(
    z, labels, regularization: float = 1.0, balanced: bool = False
) -> tuple[np.ndarray, float] | None:
    """Fit a linear SVM by dual coordinate ascent until the duality gap is within tolerance."""
    if balanced and len(set(labels)) < 2:
        return None
    sample_weights = (
        0.5 / np.bincount(labels.astype(int))[labels.astype(int)]
        if balanced
        else np.full(len(z), 1 / len(z))
    )
    signed_z = z * (2 * labels - 1)[:, None]
    duals = np.zeros(len(z))
    weights = np.zeros(z.shape[1])
    hessian_diag = np.maximum((z**2).sum(axis=1), 1e-12) / regularization
    while svm_objective(
        weights, z, labels, regularization, sample_weights
    ) + regularization / 2 * weights @ weights > (duals.sum() + 1e-7):
        dual_gradient = 1 - signed_z @ weights
        for i in np.flatnonzero(
            np.where(dual_gradient > 0, duals < sample_weights, duals > 0)
        ):
            new_dual = min(
                max(duals[i] + (1 - signed_z[i] @ weights) / hessian_diag[i], 0),
                sample_weights[i],
            )
            weights, duals[i] = (
                weights + (new_dual - duals[i]) / regularization * signed_z[i],
                new_dual,
            )
    return weights, 0.0


def score(
    fit: Callable, train: pd.DataFrame, labels: pd.Series, test: pd.DataFrame
) -> pd.Series:
    """Standardize and fit on ``train``, then score ``test``. Scores are NaN if no model can be fitted."""
    x = train.to_numpy()
    model = fit(standardize(x, x), labels[train.index].to_numpy()) if len(x) else None
    return pd.Series(
        (
            math.nan
            if model is None
            else standardize(x, test.to_numpy()) @ model[0] + model[1]
        ),
        test.index,
        float,
    )


def cross_validate(
    fit: Callable, features: pd.DataFrame, labels: pd.Series, folds: pd.Series
) -> pd.Series:
    scores = pd.Series(math.nan, features.index)
    for fold in folds.unique():
        scores[folds == fold] = score(
            fit, features[folds != fold], labels, features[folds == fold]
        )
    return scores


def assign_folds(files: pd.Index, seed: int) -> pd.Series:
    shuffled = sorted(
        files, key=lambda file: hashlib.md5(f"{seed}:{file}".encode()).hexdigest()
    )
    folds = {
        file: math.ceil(5 * idx / len(files))
        for idx, file in enumerate(shuffled, start=1)
    }
    return pd.Series(folds).reindex(files)


def modularity(edges: pd.DataFrame, community: pd.Series) -> float:
    a = edges.gene_a.map(community)
    b = edges.gene_b.map(community)
    weight = edges.weight.abs()
    strengths = weight.groupby(a).sum().add(weight.groupby(b).sum(), fill_value=0)
    return (
        weight[a == b].sum() / weight.sum()
        - ((strengths / 2 / weight.sum()) ** 2).sum()
    )


def greedy_modularity(edges: pd.DataFrame) -> float:
    """Return the modularity reached by repeatedly merging the pair of communities with the largest gain."""
    genes, (a, b) = np.unique([edges.gene_a, edges.gene_b], return_inverse=True)
    edge_fractions = np.zeros((len(genes), len(genes)))
    edge_fractions[a, b] = edge_fractions[b, a] = (
        edges.weight.abs() / 2 / edges.weight.abs().sum()
    )
    gains = edge_fractions - np.outer(
        edge_fractions.sum(axis=0), edge_fractions.sum(axis=0)
    )
    while (merge_gains := np.triu(gains, 1)).max() > 0:
        i, j = np.unravel_index(merge_gains.argmax(), merge_gains.shape)
        gains[i] += gains[j]
        gains[:, i] += gains[:, j]
        gains[j] = gains[:, j] = 0
    return np.trace(gains)


def connected_components(genes, edges) -> dict[int, int]:
    """Map each gene to the smallest gene id in its connected component."""
    components = {gene: {gene} for gene in genes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {gene: min(component) for gene, component in components.items()}


def centralities(n_nodes: int, edges) -> list[tuple]:
    """Return each node's reachable node count, closeness and betweenness, using powers of the adjacency matrix."""
    a, b = np.array(edges, int).reshape(-1, 2).T
    adjacency = np.zeros((n_nodes, n_nodes))
    path_counts = np.eye(n_nodes)
    adjacency[a, b] = adjacency[b, a] = 1
    distances = np.where(path_counts, 0, math.nan)
    walks = path_counts
    rows = []
    for length in range(1, n_nodes):
        walks = walks @ adjacency * np.isnan(distances)
        path_counts, distances[walks > 0] = path_counts + walks, length
    for node in range(n_nodes):
        reachable = distances[node] > 0
        via_node = np.outer(reachable, reachable) & (
            np.add.outer(distances[node], distances[node]) == distances
        )
        betweenness = (
            np.outer(path_counts[node], path_counts[node])[via_node]
            / path_counts[via_node]
        ).sum() / 2
        rows.append(
            (
                reachable.sum(),
                reachable.sum() / max(distances[node][reachable].sum(), 1),
                betweenness,
            )
        )
    return rows
