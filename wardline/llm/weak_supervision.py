"""Weak supervision from noisy labeler votes. The inputs are small summaries computed in Spark."""

import numpy as np

# Class prior: a candidate on which all labelers abstain is more likely to be a negative.
PRIOR = 0.3
# Prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20


def log_odds(probability):
    return np.log(probability / (1 - probability))


def posterior(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float = PRIOR
) -> np.ndarray:
    """Return the probability that each span is positive, given its row of votes (1, -1, or 0 to abstain)."""
    return _logistic(log_odds(prior) + votes @ log_odds(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the accuracy of each labeler (column), excluding abstentions, by expectation-maximisation.

    ``counts`` is the number of spans with each vote pattern. As in the Dawid-Skene model, labeler errors are
    assumed independent. Estimates are clipped so that no labeler is worse than chance or perfect. A uniform
    class prior is used so that only agreement matters: a labeler that votes alone is not penalised for the
    class balance of the corpus.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        probs = posterior(votes, reliabilities, prior=0.5)[:, None]
        expected_correct = (
            counts @ ((votes > 0) * probs + (votes < 0) * (1 - probs))
            + _PRIOR_VOTES * _PRIOR_RELIABILITY
        )
        previous = reliabilities
        reliabilities = np.clip(
            expected_correct / (counts @ (votes != 0) + _PRIOR_VOTES), 0.5, 0.99
        )
        if np.abs(reliabilities - previous).max() < 1e-7:
            return reliabilities


def fit_span_weights(
    votes: np.ndarray,
    features: np.ndarray,
    reliabilities: np.ndarray,
    feature_count: int,
    steps: int = 300,
) -> np.ndarray:
    """Fit a logistic regression to the posteriors and return the bias, labeler weights and hashed feature weights.

    The training set includes a copy of each span with its votes masked, so the classifier learns to predict
    from features alone and can detect spans on which all labelers abstain. An L2 penalty shrinks the
    weights towards those of the label model, which are returned unchanged if there are no spans.
    """
    num_dense = 1 + votes.shape[1]
    initial_weights = np.r_[
        log_odds(PRIOR), log_odds(reliabilities), np.zeros(feature_count)
    ]
    target = np.tile(posterior(votes, reliabilities), 2)
    dense_inputs = np.column_stack(
        [np.ones(len(target)), np.vstack([votes, np.zeros_like(votes)])]
    )
    features = np.vstack([features, features])
    weights = initial_weights.copy()
    squared_gradient_sum = np.ones_like(initial_weights)
    for _ in range(steps):
        error = (
            _logistic(
                dense_inputs @ weights[:num_dense]
                + weights[num_dense:][features].sum(axis=1)
            )
            - target
        )
        feature_gradient = np.bincount(
            features.ravel(), np.repeat(error, features.shape[1]), feature_count
        )
        gradient = (
            np.r_[error @ dense_inputs, feature_gradient] + weights - initial_weights
        )
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
