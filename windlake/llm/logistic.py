"""Logistic regression on hashed word counts and a few dense features, for bounded samples."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 22

# Critical value of the G-test at p = 0.001.
_MIN_CHI_SQUARED = 10.83
_L2_PENALTY = 1.0
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class WordCounts:
    """A sparse matrix in COO format: text `rows[i]` has `values[i]` for feature `features[i]`."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """Weights for the selected hashed features and for the dense features."""

    features: np.ndarray
    word_weights: np.ndarray
    dense_weights: np.ndarray

    def weight_table(self) -> np.ndarray:
        """Return a dense lookup table of weights, indexed by hashed feature."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.word_weights
        return table

    def probabilities(self, words: WordCounts, dense: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of `dense`."""
        weighted = self.weight_table()[words.features] * words.values
        return sigmoid(
            np.bincount(words.rows, weighted, len(dense)) + dense @ self.dense_weights
        )


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def fit_logistic(
    words: WordCounts, dense: np.ndarray, positive: np.ndarray, negative: np.ndarray
) -> LinearModel:
    """Fit on the rows selected by the `positive` and `negative` masks, ignoring all other rows.

    Only features associated with the positive class are used, so benign words cannot outweigh
    harmful ones. Each is scaled by its log count ratio, so weak features are regularized most
    strongly; see Wang and Manning, "Baselines and Bigrams" (ACL 2012).
    """
    features, log_ratios = _select_features(words, positive, negative)
    is_selected = np.isin(words.features, features)
    rows = words.rows[is_selected]
    columns = np.searchsorted(features, words.features[is_selected])
    values = words.values[is_selected] * log_ratios[columns]
    is_labelled = positive | negative
    n_sparse = len(features)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(rows, values * weights[columns], len(dense))
            + dense @ weights[n_sparse:]
        )
        errors = (sigmoid(logits) - positive) * is_labelled
        loss = (np.logaddexp(0, logits) - logits * positive) @ is_labelled
        gradient = np.append(
            np.bincount(columns, values * errors[rows], n_sparse), errors @ dense
        )
        return (
            loss + _L2_PENALTY * (weights @ weights) / 2,
            gradient + _L2_PENALTY * weights,
        )

    weights = _minimize(loss_and_gradient, np.zeros(n_sparse + dense.shape[1]))
    return LinearModel(features, weights[:n_sparse] * log_ratios, weights[n_sparse:])


def _select_features(
    words: WordCounts, positive: np.ndarray, negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in positive texts, and their log ratios."""
    if not (positive.any() and negative.any()):
        return np.zeros(0, np.int32), np.zeros(0)
    features, pos_counts = np.unique(
        words.features[positive[words.rows]], return_counts=True
    )
    neg_counts = np.bincount(
        words.features[negative[words.rows]], minlength=1 << FEATURE_BITS
    )
    class_sizes = np.array([[positive.sum()], [negative.sum()]])
    counts = np.stack([pos_counts, neg_counts[features]])
    rates = (counts + 0.1) / (class_sizes + 0.2)
    pooled = (counts.sum(0) + 0.2) / (class_sizes.sum() + 0.4)
    g_statistic = 2 * (
        counts * np.log(rates / pooled)
        + (class_sizes - counts) * np.log((1 - rates) / (1 - pooled))
    ).sum(0)
    log_ratios = np.log(rates[0] / rates[1])
    is_selected = (g_statistic >= _MIN_CHI_SQUARED) & (log_ratios > 0)
    return features[is_selected], log_ratios[is_selected]


def _minimize(objective: Callable, x: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective until convergence."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while new_loss > loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(x + step)
        if loss - new_loss <= _TOLERANCE * max(loss, 1.0):
            return x + step
        history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
