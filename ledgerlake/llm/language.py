"""Language identification with a byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths over a fixed-length window, max-pooled
and classified with a softmax. Sliding windows cover the whole text, and their probabilities are
averaged, weighted by the number of bytes in each window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import (
    sliding_windows,
    from_binary,
    counts_to_offsets,
    row_sums,
    window_counts,
)
from ledgerlake.llm.documents import apply_text_udf
from ledgerlake.llm.training import (
    Adam,
    Weights,
    sample_labelled_documents,
    random_weights,
    softmax,
)

UNDETERMINED = "und"

_FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8

# Windows overlap enough for the widest filter to cover every byte n-gram.
_WINDOW_SIZE = 128
_STRIDE = _WINDOW_SIZE - max(_FILTER_WIDTHS) + 1

# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF

# Windows per forward pass, for both training and inference.
_BATCH_SIZE = 64


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows and the count per text, padded so a filter can start at every byte."""
    data, lengths = from_binary(texts, np.uint8)
    pad_length = max(_FILTER_WIDTHS) - 1
    padded = np.insert(
        data, np.repeat(counts_to_offsets(lengths)[1:], pad_length), _PAD_BYTE
    )
    windows = sliding_windows(
        padded, lengths + pad_length, _WINDOW_SIZE, _STRIDE, _PAD_BYTE
    )
    return windows, window_counts(lengths + pad_length, _WINDOW_SIZE, _STRIDE)


def init_weights(rng: np.random.Generator, n_languages: int) -> Weights:
    n_features = len(_FILTER_WIDTHS) * _FILTERS_PER_WIDTH
    filters = {
        f"filters_{width}": random_weights(
            rng, 0.2, width * _EMBEDDING_SIZE, _FILTERS_PER_WIDTH
        )
        for width in _FILTER_WIDTHS
    }
    return {
        "embedding": random_weights(rng, 0.5, 256, _EMBEDDING_SIZE),
        **filters,
        "filter_bias": np.zeros(n_features, np.float32),
        "output": random_weights(rng, 0.1, n_features, n_languages),
        "output_bias": np.zeros(n_languages, np.float32),
    }


class ForwardPass:
    """A forward pass over a batch of windows that caches the activations for backpropagation."""

    def __init__(self, weights: Weights, windows: np.ndarray):
        self._weights = weights
        # Position is the leading axis, so max pooling reduces over contiguous slices.
        self._bytes = np.lib.stride_tricks.sliding_window_view(
            windows.T, max(_FILTER_WIDTHS), axis=0
        )
        self._inputs = weights["embedding"].take(self._bytes, axis=0)
        flat = self._inputs.reshape(_STRIDE * len(windows), -1)
        self._responses = [
            (flat[:, : width * _EMBEDDING_SIZE] @ weights[f"filters_{width}"]).reshape(
                _STRIDE, len(windows), -1
            )
            for width in _FILTER_WIDTHS
        ]
        pooled = np.hstack([response.max(axis=0) for response in self._responses])
        self._features = np.maximum(pooled + weights["filter_bias"], 0)
        self.probabilities = softmax(
            self._features @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, targets: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss for language indices `targets`."""
        weights = self._weights
        rows = np.arange(len(targets))
        logit_grads = self.probabilities.copy()
        logit_grads[rows, targets] -= 1
        logit_grads /= len(targets)
        feature_grads = (logit_grads @ weights["output"].T) * (self._features > 0)
        gradients = {
            "embedding": np.zeros_like(weights["embedding"]),
            "filter_bias": feature_grads.sum(axis=0),
            "output": self._features.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }
        by_width = zip(
            _FILTER_WIDTHS,
            self._responses,
            np.hsplit(feature_grads, len(_FILTER_WIDTHS)),
        )
        for width, response, grad in by_width:
            max_indices = (response.argmax(axis=0), rows[:, None], slice(width))
            inputs = self._inputs[max_indices]
            flat = inputs.reshape(*grad.shape, -1)
            gradients[f"filters_{width}"] = np.einsum("wfi,wf->if", flat, grad)
            input_grads = (grad[:, :, None] * weights[f"filters_{width}"].T).reshape(
                inputs.shape
            )
            np.add.at(gradients["embedding"], self._bytes[max_indices], input_grads)
        return gradients


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: Sequence[str]
    weights: Weights

    def predict_texts(self, texts: pa.Array) -> pa.StructArray:
        windows, counts = _build_windows(texts)
        batches = (
            windows[start : start + _BATCH_SIZE]
            for start in range(0, len(windows), _BATCH_SIZE)
        )
        probs = np.vstack(
            [ForwardPass(self.weights, batch).probabilities for batch in batches]
        )
        sizes = np.maximum(np.count_nonzero(windows != _PAD_BYTE, axis=1), 1)
        totals = row_sums(probs * sizes[:, None], counts)
        labels = pa.array(self.languages, pa.string()).take(totals.argmax(axis=1))
        scores = totals.max(axis=1) / totals.sum(axis=1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def prediction(self) -> Column:
        """Return a struct of `lang_pred` and its probability `score` for the `text` column.

        Texts that are null or have no letters get `UNDETERMINED` with score 0, as do all texts if
        the model has no languages. Ties are broken by language name, ascending.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return unknown
        predicted = apply_text_udf(self.predict_texts, "lang_pred string, score double")
        return F.when(F.col("text").rlike(r"\p{L}"), predicted).otherwise(unknown)


def fit_language_identifier(
    docs: DataFrame, max_rows: int = 8_000, max_bytes: int = 32 << 20, steps: int = 800
) -> LanguageIdentifier:
    """Train on a sample of the documents that have a `lang`, an id and a letter in their text.

    The sample is capped at `max_rows` texts and `max_bytes` bytes, and balanced across languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_documents(
        docs.filter(F.col("text").rlike(r"\p{L}")), labels, max_rows, max_bytes
    )
    if not sample.num_rows:
        return LanguageIdentifier([], {})
    languages, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    windows, counts = _build_windows(sample["text"])
    window_offsets = counts_to_offsets(counts)
    rng = np.random.default_rng(0)
    weights = init_weights(rng, len(languages))
    optimizer = Adam(weights, rate=0.02, steps=steps)
    for _ in range(steps):
        rows = rng.integers(len(counts), size=_BATCH_SIZE)
        batch = windows[window_offsets[rows] + rng.integers(counts[rows])]
        # Randomly truncate most windows so the model also learns to classify short texts.
        batch[
            np.arange(_WINDOW_SIZE)
            >= rng.integers(8, 3 * _WINDOW_SIZE // 2, (_BATCH_SIZE, 1))
        ] = _PAD_BYTE
        optimizer.step(ForwardPass(weights, batch).gradients(targets[rows]))
    return LanguageIdentifier(languages.tolist(), weights)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` per row, in one shuffle-free pass over full texts.

    See `LanguageIdentifier.prediction` for edge cases. Each row is classified independently, even
    if its id is null or duplicated. Empty input returns no rows, and other columns are ignored.
    """
    return docs.select("doc_id", identifier.prediction().alias("found")).select(
        "doc_id", "found.*"
    )
