"""Substring deduplication: remove repeated passages from a corpus using fixed-block anchors.

A repeat of at least `window` words contains a full block of half that length, regardless of block
alignment. Only non-overlapping blocks are therefore indexed, and every block-length n-gram probes
the index. Matched blocks are extended to the candidate windows that contain them, and these are
compared with each other. Duplicate windows are then merged into maximal repeats.

Occurrences are never joined pairwise, so a passage shared by a third of all documents costs no more
than any other. The texts are shuffled once, and all three passes reuse that shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import (
    from_binary,
    counts_to_offsets,
    ragged_range,
    row_sums,
    mix64,
    to_binary,
    to_lists,
)
from ledgerlake.llm.buckets import (
    NO_POSITION,
    KeyBatch,
    bucket_count,
    find_singleton_positions,
)
from ledgerlake.llm.documents import deduplicate_by_id, iter_text_batches, text_bytes
from ledgerlake.llm.words import Words, rolling_fingerprints, split_words

WINDOW_WORDS = 35


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _build_block_keys(window: int, batch: pa.RecordBatch) -> KeyBatch:
    """Fingerprint every block-length n-gram. Only aligned blocks carry a position to look up."""
    words = split_words(batch["text"])
    block_size = _block_length(window)
    rows, positions = ragged_range(np.maximum(words.counts - block_size + 1, 0))
    fingerprints = rolling_fingerprints(
        words.fingerprints(),
        counts_to_offsets(words.counts)[rows] + positions,
        block_size,
    )
    return KeyBatch(
        fingerprints,
        rows,
        np.where(positions % block_size == 0, positions, NO_POSITION),
    )


def _position_mask(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Return a mask over all words that is True at the positions listed for each text."""
    mask = np.zeros(len(words.codes), bool)
    rows = pc.list_parent_indices(positions).to_numpy()
    mask[counts_to_offsets(words.counts)[rows] + positions.flatten().to_numpy()] = True
    return mask


def _find_candidate_windows(
    window: int, batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and start positions of windows whose first full block matched a probe."""
    block_size = _block_length(window)
    rows, positions = ragged_range(np.maximum(words.counts - window + 1, 0))
    anchors = (
        counts_to_offsets(words.counts)[rows]
        + (positions + block_size - 1) // block_size * block_size
    )
    has_match = ~_position_mask(words, batch["lone_blocks"])[anchors]
    return rows[has_match], positions[has_match]


def _build_window_keys(window: int, batch: pa.RecordBatch) -> KeyBatch:
    words = split_words(batch["text"])
    rows, positions = _find_candidate_windows(window, batch, words)
    starts = counts_to_offsets(words.counts)[rows] + positions
    fingerprints = words.fingerprints()
    bucket_hashes = rolling_fingerprints(mix64(fingerprints), starts, window)
    return KeyBatch(
        rolling_fingerprints(fingerprints, starts, window),
        rows,
        positions,
        bucket_hashes,
    )


def _find_maximal_repeats(
    window: int, batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge duplicate windows into maximal word spans and return their rows, starts and ends."""
    rows, positions = _find_candidate_windows(window, batch, words)
    is_duplicate = ~_position_mask(words, batch["lone_windows"])[
        counts_to_offsets(words.counts)[rows] + positions
    ]
    rows = rows[is_duplicate]
    positions = positions[is_duplicate]
    is_start = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(positions, prepend=0) > window
    )
    return (
        rows[is_start],
        positions[is_start],
        positions[np.roll(is_start, -1)] + window,
    )


def _remove_spans(
    texts: pa.Array,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.StringArray:
    """Remove the given word spans and their trailing whitespace from the texts."""
    data, lengths = from_binary(texts, np.uint8)
    word_offsets = counts_to_offsets(words.counts)[rows]
    word_starts = np.append(words.starts, len(data))
    byte_starts = words.starts[word_offsets + starts]
    byte_ends = np.minimum(
        word_starts[word_offsets + ends], counts_to_offsets(lengths)[rows + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = row_sums(
        byte_ends - byte_starts, np.bincount(rows, minlength=len(texts))
    )
    return to_binary(data[keep_mask], lengths - removed_bytes).view(pa.string())


def _remove_repeats_in_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        words = split_words(batch["text"])
        rows, starts, ends = _find_maximal_repeats(window, batch, words)
        counts = np.bincount(rows, minlength=batch.num_rows)
        repeats = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": row_sums(ends - starts, counts),
                "repeats": to_lists(repeats, counts),
                "text": _remove_spans(batch["text"], words, rows, starts, ends),
            }
        )


def _with_positions(
    documents: DataFrame, col_name: str, singletons: DataFrame
) -> DataFrame:
    positions_by_doc = singletons.groupBy("doc_id").agg(
        F.collect_list("place").alias(col_name)
    )
    return documents.join(positions_by_doc, "doc_id", "left")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Windows of the original input
    are compared word for word, case-sensitively, using a 64-bit fingerprint in addition to the
    bucket hash. Returns one row per document with `doc_id`, `n_words`, `n_removed`, `repeats` (word
    offsets, end exclusive) and the remaining `text` with its original whitespace.

    Null text is treated as empty, and texts shorter than `window` words are unchanged. Rows are
    deduplicated by id, keeping the greatest text, and rows with a null id are dropped. Empty input
    returns no rows. Texts are never truncated, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    unique_docs = deduplicate_by_id(docs)
    num_buckets = bucket_count(text_bytes(docs))
    # A false positive only adds candidate windows, so 32-bit fingerprints suffice for probing.
    singleton_blocks = find_singleton_positions(
        unique_docs, partial(_build_block_keys, window), num_buckets, np.uint32
    )
    with_blocks = _with_positions(unique_docs, "lone_blocks", singleton_blocks)
    singleton_windows = find_singleton_positions(
        with_blocks, partial(_build_window_keys, window), num_buckets, np.uint64
    )
    with_windows = _with_positions(with_blocks, "lone_windows", singleton_windows)
    schema = """
        doc_id bigint, n_words bigint, n_removed bigint,
        repeats array<struct<start: bigint, end: bigint>>, text string
    """
    return with_windows.mapInArrow(partial(_remove_repeats_in_batches, window), schema)
