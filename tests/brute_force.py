"""Brute-force reference implementations of the operators and models."""

import numpy as np

from duewatch.settings import FEATURES


def pairwise_auc(scores, labels) -> float | None:
    """The share of late and on-time pairs that are ranked rightly, ties counting half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    late = scores[labels == 1]
    on_time = scores[labels == 0]
    if not len(late) or not len(on_time):
        return None
    return float(
        np.mean([np.mean((score > on_time) + (score == on_time) / 2) for score in late])
    )


def score_with_contributions(
    nodes: list[dict], rows: list
) -> list[tuple[float, list[float]]]:
    """Return the score and per-feature contributions for each row."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    roots = [node for node in nodes if node["depth"] == 0]
    return [_traverse_trees(nodes_by_id, roots, row) for row in rows]


def _traverse_trees(
    nodes_by_id: dict[int, dict], roots: list[dict], row
) -> tuple[float, list[float]]:
    total = 0.0
    contributions = dict.fromkeys(FEATURES, 0.0)
    for node in roots:
        while True:
            split = [
                node.get(key)
                for key in ("split_feature", "threshold", "left_id", "right_id")
            ]
            feature, threshold, left, right = split
            if None in split or feature not in FEATURES:
                break
            child = nodes_by_id.get(right if row[feature] > threshold else left)
            if child is None:
                break
            contributions[feature] += child["late_share"] - node["late_share"]
            node = child
        total += node["late_share"]
    return total / len(roots), [value / len(roots) for value in contributions.values()]


def logistic_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Predict probabilities from ``weights``: the intercept followed by the coefficients."""
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def log_loss(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the mean negative log-likelihood."""
    probs = logistic_probabilities(features, weights)
    return float(-np.mean(np.log(np.where(labels == 1, probs, 1 - probs))))


def fit_logistic_mle(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the maximum-likelihood intercept and coefficients using Newton's method."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probs = logistic_probabilities(features, weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        weights += np.linalg.solve(hessian, design.T @ (labels - probs))
    return weights


def all_pairs_shortest_paths(edges: list[tuple]) -> dict[tuple, float]:
    """Compute shortest-path costs between distinct nodes using Floyd-Warshall."""
    nodes = {node for edge in edges for node in edge[:2]}
    dist = {(source, target): cost for source, target, cost in edges}
    for via in nodes:
        for source in nodes:
            for target in nodes:
                cost = dist.get((source, via), np.inf) + dist.get((via, target), np.inf)
                if cost < dist.get((source, target), np.inf):
                    dist[source, target] = cost
    return {
        (source, target): cost
        for (source, target), cost in dist.items()
        if source != target
    }


def ridge_carrier_rates(rows: list[tuple], penalty: float) -> dict[str, float]:
    """Return the overall rate plus each carrier's ridge effect, from (carrier, route, late) rows."""
    carriers = sorted({row[0] for row in rows})
    col_index = {
        key: i for i, key in enumerate(carriers + sorted({row[1] for row in rows}))
    }
    design = np.zeros((len(rows), len(col_index)))
    for i, (carrier, route, _) in enumerate(rows):
        design[i, [col_index[carrier], col_index[route]]] = 1
    labels = np.array([row[2] for row in rows], float)
    normal_matrix = design.T @ design + penalty * np.eye(len(col_index))
    effects = np.linalg.solve(normal_matrix, design.T @ (labels - labels.mean()))
    return {
        carrier: labels.mean() + effects[col_index[carrier]] for carrier in carriers
    }
