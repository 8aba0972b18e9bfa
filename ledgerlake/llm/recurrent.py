"""Forward and backward passes of a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
(step, direction, feature, window), so each step is vectorized over both directions and all windows.
"""

import numpy as np

from ledgerlake.llm.training import Weights, random_weights, sigmoid, softmax

_HIDDEN_SIZE = 10
_ATTENTION_SIZE = 6


def initial_weights(rng: np.random.Generator, inputs: int) -> Weights:
    return {
        "input": random_weights(rng, 0.5, 2, 3 * _HIDDEN_SIZE, inputs),
        "state": random_weights(rng, 0.1, 2, 3 * _HIDDEN_SIZE, _HIDDEN_SIZE),
        "gate_bias": np.zeros((2, 3 * _HIDDEN_SIZE, 1), np.float32),
        "attention": random_weights(rng, 0.5, _ATTENTION_SIZE, 2 * _HIDDEN_SIZE),
        "query": random_weights(rng, 0.5, _ATTENTION_SIZE),
        "output": random_weights(rng, 0.5, 2 * _HIDDEN_SIZE),
        "output_bias": np.zeros(1, np.float32),
    }


def _stack_bidirectional(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


class RecurrentPass:
    """Forward pass over `inputs` of shape (step, window, feature). `mask` is False for padding."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs, inputs)
        num_steps, num_windows = mask.shape
        self._states = np.zeros(
            (num_steps + 1, 2, _HIDDEN_SIZE, num_windows), inputs.dtype
        )
        self._cells = []
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * _HIDDEN_SIZE] + state_proj[:, : 2 * _HIDDEN_SIZE]
            )
            update = gates[:, :_HIDDEN_SIZE]
            reset = gates[:, _HIDDEN_SIZE:]
            recurrent_term = state_proj[:, -_HIDDEN_SIZE:]
            candidate = np.tanh(input_proj[:, -_HIDDEN_SIZE:] + reset * recurrent_term)
            self._states[step + 1] = candidate + update * (state - candidate)
            self._cells.append((update, reset, recurrent_term, candidate))
        self._read = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["attention"] @ self._read)
        scores = np.where(mask, weights["query"] @ self._keys, -1e4)
        self._shares = softmax(scores, axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._shares, self._read)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient at the logits and return weight and input gradients."""
        weights = self._weights
        grad_pooled = weights["output"][:, None] * grad_logits
        grad_scores = self._shares * np.einsum(
            "fw,sfw->sw", grad_pooled, self._read - self._pooled
        )
        grad_keys = (
            grad_scores[:, None] * weights["query"][:, None] * (1 - self._keys**2)
        )
        grad_outputs = (
            self._shares[:, None] * grad_pooled + weights["attention"].T @ grad_keys
        )
        grad_states = _stack_bidirectional(
            grad_outputs[:, :_HIDDEN_SIZE], grad_outputs[:, _HIDDEN_SIZE:]
        )

        grad_input_proj = []
        grad_state_proj = []
        grad_state = 0
        for step in reversed(range(len(self._cells))):
            update, reset, recurrent_term, candidate = self._cells[step]
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (self._states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_state_proj.append(
                np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
            )
            grad_state = grad_state * update + weights["state"].mT @ grad_state_proj[-1]
        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_state_proj = np.stack(grad_state_proj[::-1])

        grad_inputs = grad_input_proj.mT @ weights["input"]
        gradients = {
            "input": (grad_input_proj @ self._inputs).sum(axis=0),
            "state": (grad_state_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": (grad_keys @ self._read.mT).sum(axis=0),
            "query": np.einsum("sw,saw->a", grad_scores, self._keys),
            "output": self._pooled @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]
