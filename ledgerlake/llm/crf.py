"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on ragged batches.

Sequences are concatenated, and each time step advances all sequences that have not yet ended.
`emissions` has a score per (position, tag), and `transitions` has one per (tag, next tag). Tag 0 is
the start and end state of every sequence.
"""

import numpy as np

from ledgerlake.llm.arrays import counts_to_offsets
from ledgerlake.llm.training import softmax


def _steps(lengths: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the positions per time step (at least one step) and each sequence's last position."""
    offsets = counts_to_offsets(lengths)
    sorted_starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
    steps = [sorted_starts[:count] + step for step, count in enumerate(active_counts)]
    return steps, offsets[1:][lengths > 0] - 1


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the tags on the highest-scoring path for each sequence."""
    (first, *later_steps), last = _steps(lengths)
    scores = emissions.copy()
    scores[first] += transitions[0]
    for positions in later_steps:
        prev_scores = np.ascontiguousarray(scores[positions - 1].T)
        scores[positions] += (
            (prev_scores[:, None] + transitions[:, :, None]).max(axis=0).T
        )
    tags = np.zeros(len(scores), np.int64)
    tags[last] = (scores[last] + transitions[:, 0]).argmax(axis=1)
    for positions in reversed(later_steps):
        tags[positions - 1] = (
            scores[positions - 1] + transitions.T[tags[positions]]
        ).argmax(axis=1)
    return tags


def likelihood_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients of the negative log-likelihood of `tags`.

    Each gradient is the expected counts, from forward-backward, minus the observed counts.
    """
    (first, *later_steps), last = _steps(lengths)
    emission_probs = softmax(emissions.astype(np.float64))
    transition_weights = np.exp(transitions.astype(np.float64))
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    forward[first] *= transition_weights[0]
    backward[last] = transition_weights[:, 0]
    for positions in later_steps:
        forward[positions] *= forward[positions - 1] @ transition_weights
        forward[positions] /= forward[positions].sum(axis=1, keepdims=True)
    transition_grads = np.zeros_like(transition_weights)
    for positions in reversed(later_steps):
        weighted_backward = emission_probs[positions] * backward[positions]
        prev_backward = weighted_backward @ transition_weights.T
        normalizer = (forward[positions - 1] * prev_backward).sum(axis=1, keepdims=True)
        backward[positions - 1] = prev_backward / normalizer
        transition_grads += transition_weights * (
            forward[positions - 1].T @ (weighted_backward / normalizer)
        )
        np.subtract.at(transition_grads, (tags[positions - 1], tags[positions]), 1)
    emission_grads = forward * backward
    emission_grads /= emission_grads.sum(axis=1, keepdims=True)
    emission_grads[np.arange(len(tags)), tags] -= 1
    transition_grads[0] += emission_grads[first].sum(axis=0)
    transition_grads[:, 0] += emission_grads[last].sum(axis=0)
    return emission_grads, transition_grads
