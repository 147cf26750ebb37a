"""Weak supervision from noisy labelers, based on Ratner et al., "Data Programming" (2016).

The inputs are distinct feature vectors with their counts, so their size is bounded by the number
of features rather than the corpus size.
"""

import numpy as np

PRIOR_RELIABILITY = 0.8

# Prior strengths, as pseudo-counts of votes and spans.
_PRIOR_VOTES = 10.0
_PRIOR_SPANS = 1.0

_MAX_STEPS = 10_000
_TOLERANCE = 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on the spans it votes on, using expectation-maximisation.

    Labelers are assumed to make independent errors and to be no worse than random. A single vote
    carries no information about accuracy, so only spans with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        pii_probs = _sigmoid(votes @ _logit(reliability))[:, None]
        n_correct = counts @ ((votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs))
        n_votes = counts @ (votes != 0) + _PRIOR_VOTES
        updated = np.maximum(
            (n_correct + _PRIOR_VOTES * PRIOR_RELIABILITY) / n_votes, 0.5
        )
        reliability, max_delta = updated, np.abs(updated - reliability).max()
        if max_delta < _TOLERANCE:
            break
    return reliability


def compute_soft_labels(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Return the probability that each span is PII, or 0 for spans with no positive vote."""
    return _sigmoid(votes @ _logit(reliability)) * (votes > 0).any(axis=1)


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, reliability: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to `compute_soft_labels` and return its weights and bias.

    The votes must be the first feature columns. The model is regularised towards a weighted vote
    and reduces to one on a very small corpus.
    """
    labels = compute_soft_labels(features[:, : len(reliability)], reliability)
    inputs = np.column_stack([features, np.ones(len(features))])
    prior = np.zeros(inputs.shape[1])
    prior[: len(reliability)], prior[-1] = _logit(reliability), -1.0

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        log_loss = counts @ (np.logaddexp(0, margins) - labels * margins)
        return log_loss + _PRIOR_SPANS / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (probs - labels)) + _PRIOR_SPANS * (
            weights - prior
        )
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + _PRIOR_SPANS * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights[:-1], float(weights[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
