"""Hash bucketing to group equal fingerprints across a corpus with one fingerprint per word.

One Spark row per fingerprint would be several times the size of the text. Instead, each task
deduplicates within its batch, which also mitigates hot-key skew, and emits one row per hash bucket
with the fingerprints as a packed array. The bucket count scales to keep each bucket small.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.arrays import from_binary, run_bounds, to_binary
from ledgerlake.llm.documents import iter_text_batches

# About two million words per bucket, and at most six million.
TEXT_BYTES_PER_BUCKET = 12 << 20

# Sentinel position for a key that counts toward duplicate detection but is never reported.
NO_POSITION = -1


def bucket_count(text_bytes: float) -> int:
    return max(1, ceil(text_bytes / TEXT_BYTES_PER_BUCKET))


def sort_by_bucket(
    routing_hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort entries by hash bucket, and the sorted bucket ids."""
    bucket_ids = ((routing_hashes >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]


def pack_buckets(
    routing_hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty `bucket`, with each column's values packed as binary."""
    order, bucket_ids = sort_by_bucket(routing_hashes, buckets)
    bounds = run_bounds(bucket_ids)
    packed = {
        name: to_binary(values[order], np.diff(bounds))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[bounds[:-1]].astype(np.int64), **packed}
    )


@dataclass(frozen=True)
class KeyBatch:
    """Fingerprints from a batch of documents, each with its row index and position in that row.

    `routes` is an optional second fingerprint of the same content. If set, it determines the
    bucket, which increases the effective hash width.
    """

    fingerprints: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    routes: np.ndarray | None = None


def _partition_keys(
    keys_of: Callable[[pa.RecordBatch], KeyBatch],
    buckets: int,
    key_type: type,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        keys = keys_of(batch)
        codes, distinct = pd.factorize(keys.fingerprints)
        source_indices = np.empty(len(distinct), np.int64)
        source_indices[codes] = np.arange(len(codes))
        routing_hashes = (
            distinct if keys.routes is None else keys.routes[source_indices]
        )
        is_candidate = (np.bincount(codes) == 1) & (
            keys.places[source_indices] != NO_POSITION
        )
        yield pack_buckets(
            routing_hashes[is_candidate],
            buckets,
            keys=distinct[is_candidate].astype(key_type),
            doc_ids=batch["doc_id"].to_numpy()[keys.rows[source_indices[is_candidate]]],
            places=keys.places[source_indices[is_candidate]].astype(np.int32),
        )
        non_candidates = pack_buckets(
            routing_hashes[~is_candidate],
            buckets,
            keys=distinct[~is_candidate].astype(key_type),
        )
        nulls = pa.nulls(non_candidates.num_rows, pa.binary())
        yield non_candidates.append_column("doc_ids", nulls).append_column(
            "places", nulls
        )


def _find_singletons_in_bucket(key_type: type, bucket: pa.Table) -> pa.Table:
    candidates = bucket.drop_null()
    non_candidates = bucket.filter(bucket["doc_ids"].is_null())
    candidate_keys, other_keys = (
        from_binary(part["keys"], key_type)[0] for part in (candidates, non_candidates)
    )
    is_singleton = (
        ~pd.Series(np.concatenate([candidate_keys, other_keys]))
        .duplicated(False)
        .to_numpy()[: len(candidate_keys)]
    )
    doc_ids, _ = from_binary(candidates["doc_ids"], np.int64)
    positions, _ = from_binary(candidates["places"], np.int32)
    return pa.table({"doc_id": doc_ids[is_singleton], "place": positions[is_singleton]})


def find_singleton_positions(
    docs: DataFrame,
    keys_of: Callable[[pa.RecordBatch], KeyBatch],
    buckets: int,
    key_type: type,
) -> DataFrame:
    """Return the `doc_id` and `place` of each key that occurs exactly once across `docs`.

    Fingerprints are cast to `key_type` before the shuffle. Collisions in a narrow type can hide a
    singleton, but never make a duplicate key look unique. The result is independent of batching,
    so a retried task can safely batch rows differently.
    """
    schema = "bucket bigint, keys binary, doc_ids binary, places binary"
    return (
        docs.mapInArrow(partial(_partition_keys, keys_of, buckets, key_type), schema)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_singletons_in_bucket(key_type, bucket),
            "doc_id bigint, place int",
        )
    )
