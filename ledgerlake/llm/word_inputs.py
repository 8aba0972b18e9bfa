"""Word-level input features for a network: whole words and character n-grams.

Both use learned embeddings over a vocabulary built from the training texts. A word's n-gram
embeddings are max-pooled, so an unseen inflection of a predictive word gets a similar embedding.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.arrays import from_binary, counts_to_offsets, ragged_range
from ledgerlake.llm.words import PUNCTUATION, fingerprint_words

# N-gram sizes in UTF-8 bytes. Words are padded with a space on each side before extraction.
_NGRAM_BYTES = (4, 6)

# Parallel arrays of word indices and feature keys, sorted by word index.
Features = tuple[np.ndarray, np.ndarray]


def normalize_words(words: pa.StringArray) -> pa.StringArray:
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def whole_words(words: pa.StringArray) -> Features:
    return np.arange(len(words)), fingerprint_words(words)


def character_ngrams(words: pa.StringArray) -> Features:
    data, lengths = from_binary(
        pc.binary_join_element_wise("", words, "", " "), np.uint8
    )
    rows, positions = ragged_range(np.maximum(lengths - min(_NGRAM_BYTES) + 1, 1))
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    windows = uint64_view[counts_to_offsets(lengths)[rows] + positions]
    remaining = lengths[rows] - positions
    masks = np.array([(1 << 8 * size) - 1 for size in range(8)], np.uint64)
    # Store the size in the top byte so n-grams truncated at the end of a word keep distinct keys.
    keys = [
        windows & masks[np.minimum(remaining, size)] | (size << 56)
        for size in _NGRAM_BYTES
    ]
    return np.repeat(rows, len(keys)), np.column_stack(keys).ravel()


@dataclass(frozen=True)
class Bags:
    """A ragged array of the vocabulary indices of each word's features."""

    numbers: np.ndarray
    offsets: np.ndarray

    def of(self, words: np.ndarray) -> "Bags":
        counts = self.offsets[words + 1] - self.offsets[words]
        rows, positions = ragged_range(counts)
        return Bags(
            self.numbers[self.offsets[words][rows] + positions],
            counts_to_offsets(counts),
        )

    def pooled(self, embeddings: np.ndarray) -> np.ndarray:
        """Max-pool each word's feature embeddings, returning zeros for words with no features."""
        non_empty = np.diff(self.offsets) > 0
        pooled = np.zeros((len(non_empty), embeddings.shape[1]), embeddings.dtype)
        pooled[non_empty] = np.maximum.reduceat(
            embeddings[self.numbers], self.offsets[:-1][non_empty]
        )
        return pooled

    def gradient(self, embeddings: np.ndarray, grad_pooled: np.ndarray) -> np.ndarray:
        rows, _ = ragged_range(np.diff(self.offsets))
        entries, columns = np.nonzero(
            embeddings[self.numbers] == self.pooled(embeddings)[rows]
        )
        flat_indices = self.numbers[entries] * embeddings.shape[1] + columns
        sums = np.bincount(
            flat_indices, grad_pooled[rows[entries], columns], embeddings.size
        )
        return sums.reshape(embeddings.shape)


@dataclass(frozen=True)
class Vocabulary:
    """A feature extractor and the keys of its features that have an embedding."""

    features_of: Callable[[pa.StringArray], Features]
    keys: pd.Index

    def bags(self, words: pa.StringArray) -> Bags:
        """Return each word's feature bag, followed by an empty bag for padding."""
        rows, keys = self.features_of(words)
        feature_ids = self.keys.get_indexer(keys)
        counts = np.bincount(rows[feature_ids >= 0], minlength=len(words) + 1)
        return Bags(feature_ids[feature_ids >= 0], counts_to_offsets(counts))


def select_discriminative_features(
    extractor: Callable[[pa.StringArray], Features],
    words: pa.StringArray,
    pos_doc_freqs: np.ndarray,
    neg_doc_freqs: np.ndarray,
    prior: float,
    top_k: int,
) -> tuple[Vocabulary, np.ndarray]:
    """Select the `top_k` features most predictive of the positive class, plus a few common ones.

    Returns the vocabulary and its log odds. `pos_doc_freqs` and `neg_doc_freqs` give each word's
    document frequency per class. Odds are smoothed with `prior` positive pseudocounts and a
    proportional number of negative ones.
    """
    rows, keys = extractor(words)
    codes, unique_keys = pd.factorize(keys)
    pos_counts, neg_counts = (
        np.bincount(codes, freqs[rows]) for freqs in (pos_doc_freqs, neg_doc_freqs)
    )
    expected = neg_counts * (pos_doc_freqs.sum() + 1) / (neg_doc_freqs.sum() + 1)
    log_odds = np.log((pos_counts + prior) / (expected + prior))
    selected = np.union1d(
        np.argsort(-log_odds)[:top_k], np.argsort(-neg_counts)[: top_k // 16]
    )
    return Vocabulary(extractor, pd.Index(unique_keys[selected])), log_odds[selected]
