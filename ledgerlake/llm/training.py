"""Shared training utilities for the small classifiers: bounded sampling and the optimizer."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.documents import select_id_and_text
from ledgerlake.llm.stages import stored
from ledgerlake.operators.joins import lookup
from ledgerlake.storage import temporary_folder

Weights = dict[str, np.ndarray]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to `max_rows` untruncated texts totalling at most `max_bytes`.

    Classes are balanced where possible. `labels` has `doc_id` and `label`; rows where either is
    null are ignored. Texts are deduplicated, and sampling is deterministic, based on a hash of the
    text. Returns `text`, `label` and `population`, the number of distinct texts with that label.
    """
    hashed_docs = select_id_and_text(docs).withColumn("draw", F.xxhash64("text"))
    metadata = (
        hashed_docs.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .filter(F.col("size") <= max_bytes)
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    )
    with temporary_folder(docs.sparkSession) as folder:
        metadata = stored(metadata, folder)
        label_counts = metadata.groupBy("label").agg(
            F.count(F.lit(1)).alias("population")
        )
        # Estimate each text's rank within its label from its hash to avoid a sort.
        approx_rank = F.pmod("draw", 1 << 52) / (1 << 52) * F.col("population")
        candidates = (
            lookup(metadata, label_counts, ["label"])
            .withColumn("turn", approx_rank)
            .filter(F.col("turn") < max_rows)
            .orderBy("turn", "label")
            .limit(max_rows)
            .toArrow()
        )
    selected = candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)
    sample = hashed_docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected)), ["doc_id", "draw"]
    )
    collected = (
        sample.select("text", "label", "population", "turn").distinct().toArrow()
    )
    return collected.sort_by(
        [("turn", "ascending"), ("label", "ascending")]
    ).drop_columns("turn")


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return (scale * rng.standard_normal(shape)).astype(np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates `weights` in place.

    The learning rate decays linearly from `rate` to zero over `steps`. `memory` is the decay
    factor of the second-moment estimate (beta2).
    """

    def __init__(
        self, weights: Weights, rate: float, steps: int, memory: float = 0.999
    ):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._memory = memory
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._taken = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one update, ignoring gradients for weights this optimizer does not manage."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - self._memory**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, weights in self._weights.items():
            gradient = gradients[name]
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += (1 - self._memory) * (gradient * gradient - mean_square)
            weights -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
