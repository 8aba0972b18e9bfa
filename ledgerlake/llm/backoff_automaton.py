"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each n-gram is an outgoing arc of its history's
state. If a state has no arc for the next token, traversal follows its failure arc to the state of a
shorter history and adds the backoff weight.

Smoothing is interpolated: P(w | h) = (c(hw) + a(h) P(w | h')) / (c(h) + a(h)), where h' drops the
oldest word and the empty history uses add-one smoothing. As in Witten-Bell smoothing, a(h) grows
with the number of distinct words following h, which is estimated from c(h) using Heaps' law.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# a(h) = _BACKOFF_SCALE * c(h) ** _BACKOFF_GROWTH
_BACKOFF_SCALE = 20.0
_BACKOFF_GROWTH = 0.7

# Start and end tokens of every text. BEGIN is context only and is never predicted.
BEGIN, END = 0, 1

_ROOT_STATE = 0

# Maximum number of token stream chunks (lanes) traversed in parallel.
_LANES = 8192


def backoff_mass(history_counts: np.ndarray) -> np.ndarray:
    return _BACKOFF_SCALE * np.maximum(history_counts, 1) ** _BACKOFF_GROWTH


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams of one order, with their training counts and last tokens.

    `prefixes` and `suffixes` index the (n-1)-grams without the last and first token, respectively.
    """

    counts: np.ndarray
    tokens: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray


class BackoffAutomaton:
    """Backoff automaton over zero-based token ids, whose training counts are in `token_counts`.

    `higher_orders` holds the bigrams, trigrams and so on. `unigram_total` is the unigram
    denominator: the training token count, plus one per known token and one for the unknown token.
    """

    def __init__(
        self,
        token_counts: np.ndarray,
        higher_orders: Sequence[Ngrams],
        unigram_total: int,
    ):
        self._tokens = len(token_counts)
        self._memory = len(higher_orders)
        self._unknown = -np.log10(unigram_total)
        token_ids = np.arange(self._tokens)
        root = np.zeros_like(token_ids)
        levels = [Ngrams(token_counts, token_ids, root, root), *higher_orders]

        keys, weights, targets = [], [], []
        failures = [np.array([_ROOT_STATE])]
        failure_weights = [np.zeros(1)]
        states = np.array([_ROOT_STATE])
        counts = None
        probabilities = None
        for level in levels:
            if counts is None:
                probabilities = (level.counts + 1) / unigram_total
            else:
                history_counts = counts[level.prefixes]
                backoff_probs = probabilities[level.suffixes]
                mass = backoff_mass(history_counts)
                probabilities = (level.counts + mass * backoff_probs) / (
                    history_counts + mass
                )
            counts = level.counts
            observed = np.flatnonzero(level.counts)
            keys.append(
                states[level.prefixes[observed]] * self._tokens + level.tokens[observed]
            )
            weights.append(np.log10(probabilities[observed]))
            suffix_states = states[level.suffixes[observed]]
            if level is levels[-1]:
                targets.append(suffix_states)
            else:
                states = np.full(len(counts), _ROOT_STATE)
                states[observed] = sum(map(len, failures)) + np.arange(len(observed))
                mass = backoff_mass(counts[observed])
                targets.append(states[observed])
                failures.append(suffix_states)
                failure_weights.append(np.log10(mass / (counts[observed] + mass)))
        self._arcs = pd.Index(np.concatenate(keys))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, in place, and return the accumulated arc weights."""
        log_probs = np.zeros(len(states))
        active = np.arange(len(states))
        while len(active):
            arcs = self._arcs.get_indexer(
                states[active] * self._tokens + tokens[active]
            )
            matched = active[arcs >= 0]
            active = active[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            at_root = states[active] == _ROOT_STATE
            log_probs[active[at_root]] += self._unknown
            active = active[~at_root]
            log_probs[active] += self._failure_weights[states[active]]
            states[active] = self._failures[states[active]]
        return log_probs

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in texts delimited by `BEGIN` and `END`.

        A state depends only on the last n - 1 tokens, so the stream is split into lanes that start
        that many tokens early. A single left-to-right pass advances all lanes together.
        """
        steps = -(-len(stream) // _LANES)
        positions = (
            np.arange(0, len(stream), steps) + np.arange(-self._memory, steps)[:, None]
        )
        states = np.full(positions.shape[1], _ROOT_STATE)
        step_log_probs = [
            self._advance(states, tokens)
            for tokens in stream.take(positions, mode="clip")
        ]
        log_probs = np.column_stack(step_log_probs[self._memory :]).ravel()[
            : len(stream)
        ]
        return np.where(stream == BEGIN, 0.0, log_probs)
