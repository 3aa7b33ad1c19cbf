"""Linear classifiers fitted on bounded samples by Newton's method. Each returns its weights followed by its bias."""

from collections.abc import Callable

import numpy as np

# Maps signed margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit a linear support vector machine. The hinge loss is smoothed, as Newton's method requires."""

    def loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - margins, 0)
        slope = np.minimum(slack, 1)
        return slope * (slack - slope / 2), -slope, (slack > 0) & (slack <= 1)

    return _minimize(loss, features, is_positive, l2_penalty)


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Fit an L2-regularized logistic regression."""

    def loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimize(loss, features, is_positive, l2_penalty)


def _minimize(
    loss: Loss, features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> np.ndarray:
    signed_features = (
        np.column_stack([features, np.ones(len(features))])
        * np.where(is_positive, 1.0, -1.0)[:, None]
    )
    ridge = np.append(np.full(features.shape[1], l2_penalty), l2_penalty / 100)

    def objective(coefs: np.ndarray) -> float:
        return loss(signed_features @ coefs)[0].sum() + ridge @ coefs**2 / 2

    coefs = np.zeros(len(ridge))
    for _ in range(50):
        _, slopes, curvatures = loss(signed_features @ coefs)
        gradient = slopes @ signed_features + ridge * coefs
        active_rows = signed_features[curvatures > 0]
        step = np.linalg.solve(
            (active_rows.T * curvatures[curvatures > 0]) @ active_rows + np.diag(ridge),
            gradient,
        )
        if gradient @ step < 1e-2:
            break
        current_objective = objective(coefs)
        while objective(coefs - step) > current_objective:
            step /= 2
        coefs -= step
    return coefs
