"""Positive-unlabelled (PU) learning: training a classifier without labelled negatives.

Unlabelled data is a mixture of both classes, so the negative risk is the unlabelled risk minus the
contribution of the positives. This estimate is unbiased, but a model can overfit by driving it below
zero, so it is constrained to be non-negative. See Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator" (2017).
"""

import math
from collections.abc import Callable

import numpy as np

_NUM_STEPS = 400
_LEARNING_RATE = 0.2
# L2 penalties of the initial and final models, before dividing by the number of positives.
_INITIAL_L2_PENALTY = 10.0
_L2_PENALTY = 0.003
# Standard deviation of the margins when the final model is initialized.
_INITIAL_SPREAD = 2.0
# Candidate fractions of the positives that are assumed to score above every negative.
_TOP_SHARES = (0.5, 0.7, 0.9)
# Pseudo-count of positives added to the unlabelled rows to smooth the prior estimate.
_PRESUMED_POSITIVE_PERCENT = 70


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior: the fraction of positives among the ``unlabelled`` rows.

    An initial model is fitted to separate the two samples. Its top-scoring region is assumed to hold
    only positives, so the ratio of the samples' masses there is the prior. The threshold with the
    lowest upper confidence bound is used (Garg et al., 2021). On small samples the model overfits
    and the ratio is too low, so it is smoothed towards 1: nothing is rejected without evidence of
    negatives.
    """
    weights = _fit_logistic_regression(positives, unlabelled)
    estimates = []
    for top_share in _TOP_SHARES:
        threshold = np.quantile(positives @ weights, 1 - top_share)
        masses = [
            np.mean(features @ weights >= threshold)
            for features in (positives, unlabelled)
        ]
        std_error = math.sqrt(
            (1 - top_share) / top_share / len(positives)
            + 0.25 / top_share**2 / len(unlabelled)
        )
        estimates.append((masses[1] / masses[0] + std_error, masses[1] / masses[0]))
    estimated_positives = min(min(estimates)[1], 1) * len(unlabelled)
    return float(
        (estimated_positives + _PRESUMED_POSITIVE_PERCENT)
        / (len(unlabelled) + _PRESUMED_POSITIVE_PERCENT)
    )


def fit_non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return linear model weights that minimize the non-negative PU risk under the sigmoid loss.

    The first feature must be the constant 1 (the intercept). The loss is flat around the model that
    predicts all positives, so training starts from one that classifies a fraction ``prior`` of the
    unlabelled rows as positive.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_score, positive_grad = _mean_score_and_gradient(positives, weights)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            unlabelled, weights
        )
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score - prior * positive_score < 0:
            return -negative_risk_grad
        return negative_risk_grad - prior * positive_grad

    initial_weights = _fit_logistic_regression(positives, unlabelled)
    initial_weights[0] -= np.quantile(unlabelled @ initial_weights, 1 - prior)
    initial_weights *= _INITIAL_SPREAD / max(np.std(unlabelled @ initial_weights), 0.1)
    return _gradient_descent(
        gradient, initial_weights, ridge=_L2_PENALTY / len(positives)
    )


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive versus unlabelled rows."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return unlabelled_grad - sigmoid(-(positives @ weights)) @ positives / len(
            positives
        )

    return _gradient_descent(
        gradient,
        np.zeros_like(positives[0]),
        ridge=_INITIAL_L2_PENALTY / len(positives),
    )


def _mean_score_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score, which is the loss of labelling the rows negative, and its gradient."""
    scores = sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Run gradient descent with momentum, normalizing steps by the running RMS gradient norm."""
    momentum = np.zeros_like(weights)
    second_moment = 0.0
    for step in range(1, _NUM_STEPS + 1):
        grad = gradient_fn(weights) + ridge * weights
        momentum = 0.9 * momentum + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * float(grad @ grad)
        rms_norm = math.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        weights = weights - _LEARNING_RATE / rms_norm * momentum
    return weights
