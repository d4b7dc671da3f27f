"""In-memory reference implementations of the models, used to verify distributed training."""

import numpy as np


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return logistic regression probabilities. The last weight is the intercept."""
    return np.exp(-np.logaddexp(0, -(features @ weights[:-1] + weights[-1])))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit logistic regression by minimising c * log loss + 0.5 * ||w||^2 with damped Newton steps."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for damping in [0.3] * 25 + [1.0] * 10:
        p = probabilities(features, weights)
        hessian = c * design.T @ (design * (p * (1 - p))[:, None]) + np.eye(
            len(weights)
        )
        weights -= damping * np.linalg.solve(
            hessian, c * design.T @ (p - labels) + weights
        )
    return weights


def fit_predict_boosted_trees(
    features,
    labels,
    n_trees: int,
    learning_rate: float,
    depth: int,
    l2_penalty: float,
    sample_masks=None,
):
    """Fit gradient-boosted trees by exhaustive split search and return training-set probabilities.

    ``sample_masks`` holds one (row mask, column mask) pair per tree for subsampling.
    """

    def score_node(node_mask) -> float:
        return gradient[node_mask].sum() ** 2 / (hessian[node_mask].sum() + l2_penalty)

    def grow_tree(node_mask, remaining_depth: int) -> None:
        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in features.T[column_mask]
            for threshold in np.unique(column)
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child_mask].sum() for child_mask in split) >= 1
        ]
        # Round so that ties resolve to the first split regardless of floating-point noise.
        best_split = max(
            splits,
            key=lambda split: round(sum(map(score_node, split)), 9),
            default=None,
        )
        if (
            remaining_depth
            and best_split
            and sum(map(score_node, best_split)) - score_node(node_mask) > 1e-6
        ):
            for child_mask in best_split:
                grow_tree(child_mask, remaining_depth - 1)
        else:
            logits[node_mask] -= (
                learning_rate
                * gradient[node_mask].sum()
                / (hessian[node_mask].sum() + l2_penalty)
            )

    logits = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for row_mask, column_mask in sample_masks or [(1, slice(None))] * n_trees:
        p = 1 / (1 + np.exp(-logits))
        gradient, hessian = row_mask * (p - labels), row_mask * p * (1 - p)
        grow_tree(np.ones(len(labels), bool), depth)
    return 1 / (1 + np.exp(-logits))


def log_loss(labels: np.ndarray, p: np.ndarray) -> float:
    return -np.log(np.where(labels == 1, p, 1 - p).clip(1e-15)).mean()


def area_under_roc(labels: np.ndarray, p: np.ndarray) -> float:
    return (p[labels == 1][:, None] > p[labels == 0]).mean()
