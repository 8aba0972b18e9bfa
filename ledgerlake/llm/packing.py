"""Pack documents into training sequences using best-fit-decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, into full windows and a remainder. The pieces are hash-partitioned into
shards. Spark sorts each shard by descending length, and a task then places the pieces one at a
time, keeping only the ids of its open windows as state. The result is independent of the input
partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.arrays import ragged_range, to_binary, window_counts
from ledgerlake.llm.documents import select_id_and_text, iter_text_batches
from ledgerlake.llm.vocabularies import Encoder

SEQUENCE_TOKENS = 1024

# A shard this size has dozens of pieces of every length, so it packs as well as the full corpus.
DOCUMENTS_PER_SHARD = 50_000


class OpenWindows:
    """Partially filled windows, indexed by a segment tree with one leaf per remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit window, or a new one, and return (window id, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no window of {self._capacity}"
            )
        if self._most_room[1] >= length:
            remaining = self._least_room(length)
            window = self._by_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, window = self._capacity, self._opened
            self._opened += 1
        if remaining > length:
            self._by_room[remaining - length].append(window)
            self._refresh(remaining - length)
        return window, self._capacity - remaining

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        node_max = remaining if self._by_room[remaining] else 0
        while node and self._most_room[node] != node_max:
            self._most_room[node] = node_max
            node, node_max = node // 2, max(node_max, self._most_room[node ^ 1])


def _split_batches(
    encoder: Encoder, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], np.uint32)
    for batch in iter_text_batches(batches):
        encoded = encoder.encode(batch["text"])
        doc_lengths = np.array([len(ids) + 1 for ids in encoded])
        ids = np.concatenate(
            [part for ids in encoded for part in (ids, end_token)], dtype="<u4"
        )
        rows, piece_indices = ragged_range(
            window_counts(doc_lengths, capacity, capacity)
        )
        lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": piece_indices * capacity,
                "length": lengths,
                "token_ids": to_binary(ids, lengths),
                "doc_tokens": doc_lengths[rows],
            }
        )


def split_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into full windows and a remainder.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`,
    `token_ids` (little-endian uint32) and `doc_tokens`. A null or empty text yields one piece
    containing only `end_id`. Each row is split independently, even if its id is null or duplicated.
    Texts are never truncated, and other columns are ignored.
    """
    schema = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint"
    return select_id_and_text(docs).mapInArrow(
        partial(_split_batches, encoder, capacity, end_id), schema
    )


def _pack_batches(
    capacity: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, windows = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["_shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                windows = OpenWindows(capacity)
            window, offset = windows.place(length)
            sequence_ids.append(window * shards + shard)
            offsets.append(offset)
        yield (
            batch.drop_columns("_shard")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )


def shard_count(docs: DataFrame) -> int:
    return max(1, ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `split_documents`, preserving other columns.

    Each sequence is filled contiguously from offset 0. Ties in length are broken by `doc_id`.
    """
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return (
        pieces.withColumn(
            "_shard", F.pmod(F.xxhash64("doc_id", "start", "length"), shards)
        )
        .repartitionById(shards, F.col("_shard").cast("int"))
        .sortWithinPartitions("_shard", F.desc("length"), *pieces.columns)
        .mapInArrow(partial(_pack_batches, capacity, shards), schema)
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Run `split_documents` followed by `pack_pieces`. Empty input returns no rows."""
    return pack_pieces(
        split_documents(docs, encoder, capacity, end_id), shard_count(docs), capacity
    )


def assemble_sequences(packed: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return one training-ready row per sequence, with its token ids and document offsets.

    `token_ids` is padded to `capacity` with id 0, unless `n_tokens` is a power of two.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (4 * padded_length).cast("int"), F.lit(b"\0")).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
