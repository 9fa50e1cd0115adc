"""Positive-unlabelled (PU) learning: fit a linear classifier without negative examples.

Examples are rows of a feature matrix whose first column is 1 (the bias term). The labelled
positives must be a representative sample of the positives in the unlabelled set.
"""

from collections.abc import Callable

import numpy as np

_NUM_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 3e-3


def fit_pu_classifier(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabelled rows and return its weights.

    The model ranks examples like the true classifier, but its decision threshold is uncalibrated.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _weighted_mean(positives, _sigmoid(-positives @ weights))
        return (
            _weighted_mean(unlabelled, _sigmoid(unlabelled @ weights)) - positive_term
        )

    return _minimize_with_adam(gradient, np.zeros(positives.shape[1]))


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled set from descending score histograms.

    Above a high enough threshold all examples are positive, so the fraction of unlabelled rows
    above it equals the prior times the fraction of positives above it. The threshold with the lowest
    upper confidence bound on that ratio is used (best bin estimation; Garg et al., 2021).
    """
    positive_tail, unlabelled_tail = (
        counts.cumsum() / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    unlabelled_tail = unlabelled_tail[positive_tail > 0]
    positive_tail = positive_tail[positive_tail > 0]
    error_margin = positive_counts.sum() ** -0.5 + unlabelled_counts.sum() ** -0.5
    best_bin = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(unlabelled_tail[best_bin] / positive_tail[best_bin])


def fit_non_negative_pu(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk (Kiryo et al., 2017).

    The negative-class risk is the risk on unlabelled rows minus the positives' contribution. An
    estimate below zero indicates overfitting, so that step does gradient ascent on it instead.
    Classes are weighted equally, so predicting all positive is penalized even if negatives are rare.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_probs = _sigmoid(positives @ weights)
        unlabelled_probs = _sigmoid(unlabelled @ weights)
        positive_grad = _weighted_mean(positives, positive_probs * (1 - positive_probs))
        negative_risk_grad = (
            _weighted_mean(unlabelled, unlabelled_probs * (1 - unlabelled_probs))
            - prior * positive_grad
        ) / (1 - prior)
        if unlabelled_probs.mean() < prior * positive_probs.mean():
            return -negative_risk_grad
        return negative_risk_grad - positive_grad

    return _minimize_with_adam(gradient, initial_weights)


def _minimize_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, and weight decay on all but the bias."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _NUM_STEPS + 1):
        grad = gradient(weights) + _WEIGHT_DECAY * np.append(0, weights[1:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
    return weights


def _weighted_mean(examples: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
    return sample_weights @ examples / len(examples)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
