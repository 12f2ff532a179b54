"""Cumulative-link (proportional odds) regression on sparse binary features, following McCullagh (1980).

A row's score is the sum of its features' weights, and P(label > k) = sigmoid(score - thresholds[k]).
"""

import numpy as np

# Learning rate and moment decay rates (beta1, beta2) of the Adam optimiser.
_STEP, _MOMENTUM, _SPREAD = 0.2, 0.9, 0.9


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(label > k) for each score and each threshold k."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - thresholds) / 2)


def likelihood_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    tail_probs = tail_probabilities(scores, cutpoints)
    p_at_least, p_above = (
        tail_probs[np.arange(len(labels)), cut_indices]
        for cut_indices in (labels, labels + 1)
    )
    gap_term = (1 / np.expm1(np.minimum(np.diff(cutpoints), 700)))[labels]
    lower_terms = np.bincount(labels, 1 - p_at_least + gap_term, len(cutpoints))
    upper_terms = np.bincount(labels + 1, p_above + gap_term, len(cutpoints))
    return p_at_least + p_above - 1, (lower_terms - upper_terms)[1:-1]


def prior_scales(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    labels: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Return half of each feature's maximum absolute univariate log odds ratio over all thresholds.

    As a prior scale, this allows large weights for rare, informative features and keeps common ones from overfitting.
    """
    counts = np.zeros((n_features, labels.max() + 1))
    np.add.at(counts, (feature_indices, labels[row_indices]), 1)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    counts_below = counts.cumsum(axis=1)[:, :-1] + label_cdf
    counts_above = counts.sum(axis=1, keepdims=True) + 1 - counts_below
    return (
        np.abs(np.log(counts_below / counts_above * (1 - label_cdf) / label_cdf)).max(
            axis=1
        )
        / 2
    )


def fit_cumulative_link(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    n_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit MAP weights and thresholds, using normal priors on the weights with standard deviations `scales`.

    Row `row_indices[i]` has feature `feature_indices[i]`. Labels start at 0 and every level must occur. Thresholds
    are parameterised as the first threshold plus exponentiated log gaps, which keeps them ordered.
    """
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    marginal_logits = np.log(label_cdf / (1 - label_cdf))
    parameters = np.concatenate(
        [np.zeros(len(scales)), marginal_logits[:1], np.log(np.diff(marginal_logits))]
    )
    unscaled_weights, first_threshold, log_gaps = np.split(
        parameters, [len(scales), len(scales) + 1]
    )
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, n_steps + 1):
        gaps = np.exp(log_gaps)
        scores = np.bincount(
            row_indices, (scales * unscaled_weights)[feature_indices], len(labels)
        )
        score_grad, threshold_grad = likelihood_gradients(
            scores, np.cumsum(np.append(first_threshold, gaps)), labels
        )
        weight_grad = (
            scales * np.bincount(feature_indices, score_grad[row_indices], len(scales))
            + unscaled_weights
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        gradient = np.concatenate(
            [weight_grad, grad_suffix_sums[:1], grad_suffix_sums[1:] * gaps]
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SPREAD) * (gradient**2 - second_moment)
        learning_rate = (
            _STEP
            * (1 - step / (n_steps + 1))
            * np.sqrt(1 - _SPREAD**step)
            / (1 - _MOMENTUM**step)
        )
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return scales * unscaled_weights, np.cumsum(
        np.append(first_threshold, np.exp(log_gaps))
    )
