"""Score document toxicity with a recurrent network over overlapping word windows.

A document's score is its maximum window score, so long benign text cannot dilute a toxic passage.
Labels are document-level and do not locate the toxic content. Training therefore alternates
between selecting each document's highest-scoring window under the current weights and fitting
those windows to the document labels (multiple-instance learning).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import (
    sliding_windows,
    counts_to_offsets,
    ragged_range,
    window_counts,
)
from ledgerlake.llm.documents import apply_text_udf
from ledgerlake.llm.recurrent import RecurrentPass, initial_weights
from ledgerlake.llm.training import (
    Adam,
    Weights,
    sample_labelled_documents,
    random_weights,
    sigmoid,
)
from ledgerlake.llm.word_inputs import (
    Bags,
    Vocabulary,
    character_ngrams,
    normalize_words,
    select_discriminative_features,
    whole_words,
)
from ledgerlake.llm.words import Words, split_words

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3

_WINDOW_SIZE = 40
_STRIDE = 32

_FEATURE_EXTRACTORS = {"words": whole_words, "characters": character_ngrams}
_VOCABULARY_SIZE = 2048
_EMBEDDING_SIZE = 6

# Fraction of whole-word features masked in training, so the model learns to score
# out-of-vocabulary words from character n-grams alone.
_WORD_DROPOUT = 0.5

_SEARCHES = 3
_TRAINING_BATCH_SIZE = 64
_SCORING_BATCH_SIZE = 512


def _build_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows, padded with code `len(words.distinct)`, and the window count per text."""
    windows = sliding_windows(
        words.codes, words.counts, _WINDOW_SIZE, _STRIDE, len(words.distinct)
    )
    return windows, window_counts(words.counts, _WINDOW_SIZE, _STRIDE)


def _embed_words(weights: Weights, bags: Mapping[str, Bags]) -> np.ndarray:
    return np.hstack([bags[name].pooled(weights[name]) for name in _FEATURE_EXTRACTORS])


def _window_logits(
    weights: Weights, bags: Mapping[str, Bags], windows: np.ndarray
) -> np.ndarray:
    embeddings = _embed_words(weights, bags)
    logits = []
    for start in range(0, len(windows), _SCORING_BATCH_SIZE):
        codes = windows[start : start + _SCORING_BATCH_SIZE].T
        inputs = embeddings.take(codes, axis=0)
        logits.append(
            RecurrentPass(weights, inputs, codes < len(embeddings) - 1).logits
        )
    return np.concatenate(logits)


@dataclass(frozen=True)
class ToxicityModel:
    vocabularies: Mapping[str, Vocabulary]
    weights: Weights

    def score_texts(self, texts: pa.Array) -> pa.DoubleArray:
        words = split_words(texts)
        normalized, (windows, counts) = normalize_words(words.distinct), _build_windows(
            words
        )
        bags = {
            name: vocab.bags(normalized) for name, vocab in self.vocabularies.items()
        }
        logits = _window_logits(self.weights, bags, windows).astype(np.float64)
        max_logits = np.maximum.reduceat(logits, counts_to_offsets(counts)[:-1])
        return pa.array(sigmoid(max_logits) * (words.counts > 0))

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that the `text` column is toxic.

        Null texts and texts with no words score 0. All texts score 0 if training lacked a class.
        """
        return (
            apply_text_udf(self.score_texts, "double") if self.weights else F.lit(0.0)
        )


def _compute_gradients(
    weights: Weights,
    bags: Mapping[str, Bags],
    codes: np.ndarray,
    dropout_mask: np.ndarray,
    targets: np.ndarray,
) -> Weights:
    pad_code = len(bags["words"].offsets) - 2
    input_codes = {
        "words": np.where(dropout_mask, pad_code, codes),
        "characters": codes,
    }
    batch_bags = {
        name: bags[name].of(input_codes[name].ravel()) for name in _FEATURE_EXTRACTORS
    }
    inputs = _embed_words(weights, batch_bags).reshape(*codes.shape, -1)
    forward = RecurrentPass(weights, inputs, codes < pad_code)
    gradients, grad_inputs = forward.gradients(
        (sigmoid(forward.logits) - targets) / len(targets)
    )
    for name, grad_pooled in zip(
        _FEATURE_EXTRACTORS,
        np.hsplit(grad_inputs.reshape(codes.size, -1), len(_FEATURE_EXTRACTORS)),
    ):
        gradients[name] = batch_bags[name].gradient(weights[name], grad_pooled)
    return gradients


def train(
    texts: pa.Array, is_toxic: np.ndarray, sample_probs: np.ndarray, steps: int
) -> ToxicityModel:
    """Fit the network on texts of both classes, sampled according to `sample_probs`."""
    rng = np.random.default_rng(0)
    words = split_words(texts)
    normalized, (windows, counts) = normalize_words(words.distinct), _build_windows(
        words
    )
    doc_word_pairs = np.unique(
        ragged_range(words.counts)[0] * (len(normalized) + 1) + words.codes
    )
    doc_indices, codes = np.divmod(doc_word_pairs, len(normalized) + 1)
    doc_freqs = [
        np.bincount(codes, mask[doc_indices], len(normalized))
        for mask in (is_toxic, ~is_toxic)
    ]

    # Initialize one embedding dimension to grow steeply with the feature's log odds. This guides
    # the first window selection, which cannot be learned from scratch from a few long texts.
    network = initial_weights(rng, len(_FEATURE_EXTRACTORS) * _EMBEDDING_SIZE)
    embeddings = {}
    vocabularies = {}
    for name, extractor in _FEATURE_EXTRACTORS.items():
        vocabularies[name], log_odds = select_discriminative_features(
            extractor,
            normalized,
            *doc_freqs,
            1 + is_toxic.sum() / 100,
            _VOCABULARY_SIZE,
        )
        embeddings[name] = random_weights(rng, 0.01, len(log_odds), _EMBEDDING_SIZE)
        embeddings[name][:, 0] += np.maximum(log_odds, 0) ** 3 / 10
    weights = network | embeddings
    bags = {name: vocab.bags(normalized) for name, vocab in vocabularies.items()}

    # Use a lower learning rate for the embeddings to avoid overfitting.
    optimizers = [Adam(network, 0.02, steps), Adam(embeddings, 0.001, steps)]
    window_to_doc, _ = ragged_range(counts)
    for search_round in range(_SEARCHES):
        if search_round:
            scores = _window_logits(weights, bags, windows)
        else:
            scores = _embed_words(weights, bags).max(axis=1)[windows].max(axis=1)
        top_windows = windows[
            np.lexsort((scores, window_to_doc))[counts_to_offsets(counts)[1:] - 1]
        ]
        for batch in rng.choice(
            len(top_windows), (steps // _SEARCHES, _TRAINING_BATCH_SIZE), p=sample_probs
        ):
            dropout_mask = rng.random((_WINDOW_SIZE, len(batch))) < _WORD_DROPOUT
            gradients = _compute_gradients(
                weights, bags, top_windows[batch].T, dropout_mask, is_toxic[batch]
            )
            for optimizer in optimizers:
                optimizer.step(gradients)
    return ToxicityModel(vocabularies, weights)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
    steps: int = 450,
) -> ToxicityModel:
    """Train on a sample of the documents covered by `labels` (`doc_id`, `toxic` as 0 or 1).

    The sample is limited to `max_rows` untruncated texts and `max_bytes` bytes. Null labels are
    ignored, and a text with both labels counts as an example of each class.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("label")
    )
    sample = sample_labelled_documents(docs, binary_labels, max_rows, max_bytes)
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel({}, {})
    # The sample is class-balanced; restore the class priors so scores are calibrated probabilities.
    sample_weights = (
        sample["population"].to_numpy() / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    return train(sample["text"], is_toxic, sample_weights / sample_weights.sum(), steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` per row, in one pass over all windows with no shuffle.

    See `ToxicityModel.score` for edge cases. Each row is scored independently, even if its ID is
    null or duplicated; empty input returns no rows. Other columns are ignored.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score() < threshold)
