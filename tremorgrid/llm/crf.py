"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: their rows are concatenated, and `lengths` gives the number of
rows in each. A row's emission score depends on its own features and those of the adjacent rows.
"""

import numpy as np

from tremorgrid.llm.fitting import Weights, minimize, sigmoid
from tremorgrid.llm.words import concat_ranges

_STEPS, _RATE, _PENALTY = 200, 0.2, 0.05


def marginals(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 for each row."""
    scores = _add_neighbour_features(features, lengths) @ weights["emission"]
    forward, backward = _forward_backward(scores, weights["transition"], lengths)
    return sigmoid(forward + backward - scores)


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> Weights:
    """Fit weights by maximising the conditional likelihood of `labels` with L2 regularisation."""
    inputs = _add_neighbour_features(features, lengths)

    def compute_penalized_gradients(weights: Weights) -> Weights:
        gradients = loss_gradients(weights, inputs, labels, lengths)
        return {name: gradients[name] + _PENALTY * weights[name] for name in weights}

    initial_weights = {"emission": np.zeros(inputs.shape[1]), "transition": np.eye(2)}
    return minimize(initial_weights, compute_penalized_gradients, _STEPS, _RATE)


def loss_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> Weights:
    """Return the gradients of the negative log-likelihood: expected minus observed counts."""
    scores = inputs @ weights["emission"]
    transition = weights["transition"]
    forward, backward = _forward_backward(scores, transition, lengths)
    non_first_rows = np.flatnonzero(concat_ranges(lengths))
    alpha = forward[non_first_rows - 1]
    beta = backward[non_first_rows]
    pair_scores = np.stack([np.zeros(len(non_first_rows)), beta, alpha, alpha + beta])
    pair_scores += transition.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    observed_counts = np.bincount(
        2 * labels[non_first_rows - 1] + labels[non_first_rows], minlength=4
    )
    return {
        "emission": (sigmoid(forward + backward - scores) - labels) @ inputs,
        "transition": (
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - observed_counts
        ).reshape(2, 2),
    }


def _add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append a bias term, then the previous and next rows' values, zero-padded at sequence ends."""
    current = np.c_[features, np.ones(len(features))]
    has_previous = (concat_ranges(lengths) > 0)[:, None]
    previous = np.roll(current, 1, axis=0) * has_previous
    following = np.roll(current * has_previous, -1, axis=0)
    return np.c_[current, previous, following]


def _forward_backward(
    scores: np.ndarray, transition: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's forward and backward log-odds. Both include the row's own score."""
    backward = _forward(scores[::-1], transition.T, lengths[::-1])[::-1]
    return _forward(scores, transition, lengths), backward


def _forward(
    scores: np.ndarray, transition: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    log_odds = scores.copy()
    ends = np.cumsum(lengths)
    rows = ends - lengths
    while (has_next := rows + 1 < ends).any():
        rows, ends = rows[has_next] + 1, ends[has_next]
        messages = np.logaddexp(transition[0], log_odds[rows - 1, None] + transition[1])
        log_odds[rows] += messages[:, 1] - messages[:, 0]
    return log_odds
