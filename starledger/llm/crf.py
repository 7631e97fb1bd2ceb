"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging.

Each token is a column of feature indices. Every sequence is assumed to be preceded and followed by
an ``OUTSIDE`` tag.
"""

from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


class LinearChainCRF(NamedTuple):
    """Emission weights indexed by (feature, tag) and transition weights by (tag, next tag)."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute each token's emission scores by summing its feature weights per tag."""
        return sum(self.emission.take(feature_ids, axis=0) for feature_ids in features)


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    feature_count: int,
    epochs: int = 60,
    l2_penalty: float = 0.05,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad."""
    model = LinearChainCRF(
        np.zeros((feature_count, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    accumulators = [np.full_like(weights, 1.0) for weights in model]
    one_hot = np.eye(len(TAGS))[tags]
    is_end = np.roll(is_start, -1)
    observed_counts = np.zeros_like(model.transition)
    np.add.at(observed_counts, (np.where(is_start, OUTSIDE, np.roll(tags, 1)), tags), 1)
    observed_counts[:, OUTSIDE] += one_hot[is_end].sum(axis=0)
    for _ in range(epochs):
        marginals, expected_counts = forward_backward(
            model.scores(features), model.transition, is_start
        )
        errors = np.tile((one_hot - marginals).T, len(features))
        tag_gradients = [
            np.bincount(features.ravel(), error, feature_count) for error in errors
        ]
        gradients = np.stack(tag_gradients, axis=1), observed_counts - expected_counts
        for weights, gradient, accumulator in zip(model, gradients, accumulators):
            gradient -= l2_penalty * weights
            accumulator += gradient**2
            weights += gradient / np.sqrt(accumulator)
    return model


def forward_backward(
    scores: np.ndarray, transition: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal tag probabilities and the expected transition counts."""
    emit = _normalise_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))
    trans = np.exp(transition)
    # Forward messages (alpha) are over the previous token's tags, backward (beta) over the current.
    alpha = np.tile(np.eye(len(TAGS))[OUTSIDE], (len(scores), 1))
    beta = np.tile(trans[:, OUTSIDE], (len(scores), 1))
    timesteps = _group_by_position(is_start)[1:]
    for idx in timesteps:
        alpha[idx] = _normalise_rows(alpha[idx - 1] @ trans * emit[idx - 1])
    for idx in reversed(timesteps):
        beta[idx - 1] = _normalise_rows((emit[idx] * beta[idx]) @ trans.T)
    scaled_beta = emit * beta / (alpha @ trans * emit * beta).sum(axis=1, keepdims=True)
    marginals = alpha @ trans * scaled_beta
    expected_counts = alpha.T @ scaled_beta * trans
    expected_counts[:, OUTSIDE] += marginals[np.roll(is_start, -1)].sum(axis=0)
    return marginals, expected_counts


def decode(
    scores: np.ndarray, transition: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Find the most likely tags for each sequence with the Viterbi algorithm.

    If a token's ``OUTSIDE`` score leads by more than any transitions could offset, it has that tag
    in every optimal path. These tokens are pruned, and only the independent runs between them are
    decoded.
    """
    max_gain = (transition - transition[:, [OUTSIDE]]).max(axis=0)
    max_gain += (transition - transition[OUTSIDE]).max(axis=1)
    span_upper_bound = np.maximum(
        *(scores[:, tag] + max_gain[tag] for tag in (BEGIN, INSIDE))
    )
    candidates = np.flatnonzero(span_upper_bound >= scores[:, OUTSIDE])
    is_run_start = is_start[candidates] | (np.diff(candidates, prepend=-2) > 1)

    trellis = scores[candidates] + is_run_start[:, None] * transition[OUTSIDE]
    backpointers = np.zeros(trellis.shape, np.int8)
    timesteps = _group_by_position(is_run_start)[1:]
    for idx in timesteps:
        path_scores = trellis[idx - 1, :, None] + transition
        backpointers[idx] = path_scores.argmax(axis=1)
        trellis[idx] += path_scores.max(axis=1)
    best_tags = (trellis + transition[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(timesteps):
        best_tags[idx - 1] = backpointers[idx, best_tags[idx]]
    tags = np.full(len(scores), OUTSIDE, np.int8)
    tags[candidates] = best_tags
    return tags


def _group_by_position(is_start: np.ndarray) -> list[np.ndarray]:
    """Group token indices by their position within a sequence, in position order."""
    position = (
        np.arange(len(is_start)) - np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
    )
    return np.split(np.argsort(position), np.cumsum(np.bincount(position))[:-1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
