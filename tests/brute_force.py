"""Naive single-machine reference implementations of the models and metrics under test."""

import numpy as np


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(scores):
    clipped = np.clip(scores, 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def auc(labels, scores):
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def log_loss(labels, scores):
    likelihoods = np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
    return -np.log(np.clip(likelihoods, 2.0**-52, 1 - 2.0**-52)).mean()


def logistic_loss(features, labels, weights, intercept, penalty):
    log_odds = features @ weights + intercept
    return (
        np.logaddexp(0, log_odds) - labels * log_odds
    ).sum() + penalty * weights @ weights / 2


def fit_logistic_regression(features, labels, penalty):
    """Fit L2-regularised logistic regression by damped Newton steps; return (weights, intercept)."""
    design_matrix = np.c_[features, np.ones(len(labels))]
    penalties = np.r_[np.full(features.shape[1], penalty), 0]
    weights = np.zeros(design_matrix.shape[1])
    for iteration in range(80):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(penalties)
        gradient = design_matrix.T @ (probabilities - labels) + penalties * weights
        weights -= np.linalg.solve(hessian, gradient) * (0.5 if iteration < 10 else 1)
    return weights[:-1], weights[-1]


def platt(labels, scores):
    """Fit Platt scaling and return the calibration function."""
    (slope,), intercept = fit_logistic_regression(
        logit(np.asarray(scores))[:, None], np.asarray(labels), 1e-6
    )
    return lambda new_scores: sigmoid(slope * logit(np.asarray(new_scores)) + intercept)


def isotonic(labels, scores):
    """Fit isotonic regression with the max-min formula and return the calibration function."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_counts = np.r_[0, np.cumsum(np.bincount(knot_indices))]
    cum_positives = np.r_[0, np.cumsum(np.bincount(knot_indices, labels))]
    sizes = cum_counts[1:] - cum_counts[:-1, None]
    rates = np.where(
        sizes > 0,
        (cum_positives[1:] - cum_positives[:-1, None]) / np.maximum(sizes, 1),
        -np.inf,
    )
    fitted = np.minimum.accumulate(rates[:, ::-1], axis=1)[:, ::-1].max(axis=0)
    return lambda new_scores: np.interp(new_scores, knots, fitted)


def assign_deciles(ids, scores):
    """Return the risk decile of each row."""
    rank = np.argsort(np.lexsort((ids, -np.asarray(scores))))
    return np.maximum(-(-10 * rank // max(len(rank) - 1, 1)), 1)


def boosted_log_odds(features, labels, num_rounds, params):
    """Fit Friedman's gradient boosting with greedy regression trees; return the training log-odds.

    The split search is exhaustive, with no sampling or binning. Every threshold is tried with
    missing values (NaN) on either side.
    """

    def build_leaf_masks(node_mask, depth):
        def compute_gain(split_mask):
            children = [node_mask & split_mask, node_mask & ~split_mask]
            if min(child.sum() for child in children) < params["minInstancesPerNode"]:
                return -1
            children_sse = sum(
                child.sum() * residuals[child].var() for child in children
            )
            return residuals[node_mask].var() - children_sse / node_mask.sum()

        best_split = max(split_masks, key=compute_gain)
        if not depth or compute_gain(best_split) <= params["minInfoGain"]:
            return [node_mask]
        return build_leaf_masks(node_mask & best_split, depth - 1) + build_leaf_masks(
            node_mask & ~best_split, depth - 1
        )

    splits = [
        (column, threshold) for column in features.T for threshold in np.unique(column)
    ]
    split_masks = [
        mask
        for column, threshold in splits
        for mask in (column <= threshold, column > threshold)
    ]
    log_odds, residuals, step_size = np.zeros(len(labels)), 2.0 * labels - 1, 1
    for _ in range(num_rounds):
        for leaf_mask in build_leaf_masks(
            np.ones(len(labels), bool), params["maxDepth"]
        ):
            log_odds[leaf_mask] += 2 * step_size * residuals[leaf_mask].mean()
        residuals, step_size = 4 * (labels - sigmoid(log_odds)), params["stepSize"]
    return log_odds
