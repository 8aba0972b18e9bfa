"""Detect benchmark items in documents, including edited or partially quoted copies.

Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to one
space. Items are split into overlapping passages, and a document is contaminated if any substring is
within a passage's edit distance budget.

Candidates are filtered as in Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All
Epsilon-Matches over a Given Length" (2006). A passage of m characters that matches with k edits
shares at least m + 1 - q(k + 1) q-grams with the text, all on k + 1 adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands, and only bands that reach this bound
are aligned. The filter has no false negatives, and every reported match is verified.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import (
    counts_to_offsets,
    ragged_range,
    run_bounds,
    slice_by_size,
    window_counts,
)
from ledgerlake.llm.documents import (
    select_id_and_text,
    apply_text_udf,
    iter_text_batches,
    sanitize_text,
)
from ledgerlake.llm.duplicate_groups import content_digest
from ledgerlake.llm.stages import stored
from ledgerlake.operators.joins import lookup, union_all
from ledgerlake.storage import temporary_folder

# Approximate characters per benchmark block. Each block requires one pass over the corpus.
BLOCK_CHARACTERS = 2_000_000

_MAX_QGRAM_SIZE = 8
_QGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Separator between concatenated texts. It never appears in normalized text.
_GAP = 0

# Small batches keep the per-character arrays in the CPU cache.
_BATCH_BYTES = 1 << 20
_HITS_AT_ONCE = 2_000_000
_BAND_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class MatchRule:
    """Match passages of `passage_length` characters with up to `edit_rate` edits per character.

    A shorter item is a single passage. Items under `min_length` would appear in clean text by
    chance, so they must match the entire normalized text exactly.
    """

    passage_length: int = 80
    edit_rate: float = 0.1
    min_length: int = 30

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5 and 2 <= self.min_length <= self.passage_length
        ):
            raise ValueError(
                "needs 0 <= edit_rate < 0.5 and 2 <= min_length <= passage_length"
            )


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize and trim texts, returning their concatenated code points and their lengths."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    seen = np.zeros(code_points.max(initial=0) + 1, bool)
    seen[code_points] = True
    char_map = np.zeros(len(seen), np.uint32)
    characters = map(chr, np.flatnonzero(seen))
    char_map[seen] = [
        ord(char.lower()[0] if char.isalnum() else " ") for char in characters
    ]
    code_points = char_map.take(code_points)
    is_alnum = code_points != ord(" ")
    keep_indices = np.flatnonzero(is_alnum | np.append(False, is_alnum[:-1]))
    bounds = np.searchsorted(
        keep_indices,
        counts_to_offsets(np.array([len(text) + 1 for text in texts], int)),
    )
    is_nonempty = np.diff(bounds) > 0
    return (
        np.delete(code_points[keep_indices], bounds[1:][is_nonempty] - 1),
        np.diff(bounds) - is_nonempty,
    )


def _iter_short_texts(
    code_points: np.ndarray, sizes: np.ndarray, limit: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the row index and bytes of each non-empty normalized text shorter than `limit`."""
    bounds = counts_to_offsets(sizes)
    for row in np.flatnonzero((sizes > 0) & (sizes < limit)):
        yield row, code_points[bounds[row] : bounds[row + 1]].tobytes()


def _hash_qgrams(code_points: np.ndarray, size: int) -> np.ndarray:
    """Hash each q-gram of `size` code points. A collision only costs an extra alignment."""
    count = max(len(code_points) - size + 1, 0)
    code_points_u64 = code_points.astype(np.uint64)
    hashes = np.zeros(count, np.uint64)
    for shift in range(size):
        hashes *= _QGRAM_HASH_BASE
        hashes += code_points_u64[shift : shift + count]
    return hashes


class PassageIndex:
    """Inverted q-gram index over the passages of one benchmark block."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self._item_ids = items["item_id"].combine_chunks()
        self._points, sizes = _normalize_texts(items["text"].to_pylist())
        stride = rule.passage_length // 2
        counts = window_counts(sizes, rule.passage_length, stride) * (
            sizes >= rule.min_length
        )
        self._items, window_indices = ragged_range(counts)
        self._lengths = np.minimum(sizes[self._items], rule.passage_length)
        window_offsets = np.minimum(
            window_indices * stride, sizes[self._items] - self._lengths
        )
        self._starts = counts_to_offsets(sizes)[self._items] + window_offsets
        self._budgets = (self._lengths * rule.edit_rate + 1e-9).astype(int)

        # Use the largest q for which every match is guaranteed to share a q-gram.
        self._gram = int(
            (self._lengths // (self._budgets + 1)).min(initial=_MAX_QGRAM_SIZE)
        )
        self._least_shared = self._lengths + 1 - self._gram * (self._budgets + 1)
        # Bands are two steps wide and start at every step, so any alignment fits within one band.
        self._step = int(self._budgets.max(initial=0)) + 1
        self._reach = rule.passage_length + 2 * self._step

        passages, positions = ragged_range(self._lengths - self._gram + 1)
        hashes = _hash_qgrams(self._points, self._gram)[
            self._starts[passages] + positions
        ]
        order = np.argsort(hashes)
        self._bounds = run_bounds(hashes[order])
        self._hashes = pd.Index(hashes[order][self._bounds[:-1]])
        self._passages, self._places = (
            values[order].astype(np.int32) for values in (passages, positions)
        )

        self._min_length = rule.min_length
        self._short_passages = {}
        short_items = dict(_iter_short_texts(self._points, sizes, rule.min_length))
        for passage, encoded_text in enumerate(short_items.values(), len(self._items)):
            self._short_passages.setdefault(encoded_text, []).append(passage)
        self._items = np.append(self._items, np.fromiter(short_items, np.int64))

    def _promising_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage indices and starting diagonals of bands with enough shared q-grams."""
        qgram_ids = self._hashes.get_indexer(_hash_qgrams(text, self._gram))
        positions = np.flatnonzero(qgram_ids >= 0)
        posting_starts = self._bounds[qgram_ids[positions]]
        posting_counts = self._bounds[qgram_ids[positions] + 1] - posting_starts
        for chunk in slice_by_size(posting_counts, _HITS_AT_ONCE):
            stop = np.searchsorted(positions, positions[chunk.stop - 1] + self._reach)
            hits, offsets = ragged_range(posting_counts[chunk.start : stop])
            postings = posting_starts[chunk.start :][hits] + offsets
            steps = (
                positions[chunk.start :][hits] - self._places[postings]
            ) // self._step
            bins = self._passages[postings] * np.int64(len(text)) + steps
            bins, bin_counts = np.unique(bins, return_counts=True)
            band_counts = bin_counts + np.append(
                bin_counts[1:] * (np.diff(bins) == 1), 0
            )
            min_shared = self._least_shared[bins // len(text)]
            bands = np.union1d(
                bins[band_counts >= min_shared], bins[bin_counts >= min_shared] - 1
            )
            for start in range(0, len(bands), _BAND_BATCH_SIZE):
                passages, steps = np.divmod(
                    bands[start : start + _BAND_BATCH_SIZE], len(text)
                )
                yield passages, steps * self._step

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance within its band and the alignment's end."""
        band_offsets = np.arange(2 * self._step, dtype=np.int32)[:, None]
        lengths = self._lengths[passages]
        starts = self._starts[passages]
        region = text.take(diagonals + np.arange(self._reach)[:, None], mode="clip")
        costs = np.zeros((len(band_offsets), len(passages)), np.int32)
        for row in range(lengths.max()):
            passage_chars = self._points.take(starts + row, mode="clip")
            next_costs = costs + (
                region[row : row + len(band_offsets)] != passage_chars
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            np.copyto(costs, next_costs, where=row < lengths)
        return costs.min(axis=0), diagonals + costs.argmin(axis=0) + lengths

    def _matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices, passage indices and edit distances of all matches."""
        code_points, sizes = _normalize_texts(texts.to_pylist())
        for row, encoded_text in _iter_short_texts(
            code_points, sizes, self._min_length
        ):
            if exact_matches := self._short_passages.get(encoded_text):
                yield np.full(len(exact_matches), row), np.array(
                    exact_matches
                ), np.zeros(len(exact_matches), np.int32)
        text = np.insert(
            code_points, np.repeat(counts_to_offsets(sizes), self._reach), _GAP
        )
        next_starts = counts_to_offsets(sizes + self._reach)[1:] + self._reach
        for passages, diagonals in self._promising_bands(text):
            edits, ends = self._align(text, passages, diagonals)
            is_match = edits <= self._budgets[passages]
            yield np.searchsorted(next_starts, ends[is_match]), passages[
                is_match
            ], edits[is_match]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            for rows, passages, edits in self._matches(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "item_id": self._item_ids.take(self._items[passages]),
                        "passage": passages,
                        "edits": edits,
                    }
                )

    def is_clean(self, texts: pa.Array) -> pa.BooleanArray:
        clean = np.ones(len(texts), bool)
        for rows, _, _ in self._matches(texts):
            clean[rows] = False
        return pa.array(clean)


def _split_benchmark(benchmark: DataFrame, block_characters: int) -> Iterator[pa.Table]:
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    with temporary_folder(benchmark.sparkSession) as temp_dir:
        items = stored(items, temp_dir)
        num_blocks = ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_characters
        )
        for block in range(num_blocks):
            yield items.where(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
            ).toArrow()


def _materialize_block_matches(
    blocks: Iterable[pa.Table], find_matches: Callable[[pa.Table], DataFrame]
) -> list[DataFrame]:
    """Materialize each block's matches in turn, so no query plan holds every block's index."""
    return [stored(find_matches(items)) for items in blocks]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    Output columns are `doc_id`, `item_id`, `n_passages` (number of matched passages) and
    `min_edits` (smallest edit distance). Only match rows are shuffled, never document text.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id bigint, item_id {item_type}, passage bigint, edits int"

    def find_matches(items: pa.Table) -> DataFrame:
        return select_id_and_text(docs).mapInArrow(
            PassageIndex(items, rule).search, schema
        )

    blocks = _split_benchmark(benchmark, block_characters)
    matches = union_all(
        [find_matches(next(blocks)), *_materialize_block_matches(blocks, find_matches)]
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.size(F.collect_set("passage")).alias("n_passages"),
        F.min("edits").alias("min_edits"),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `n_passages` and `min_edits` for each row.

    `min_edits` is null for clean rows. Documents and items with no alphanumeric characters match
    nothing, as does an empty benchmark. Null text is treated as empty, and duplicate items count
    once. Rows with the same id, including null, share their matches. Empty input returns no rows.
    Texts are never truncated, and other columns are ignored.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy(F.array("doc_id").alias("_id"))
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("n_passages").alias("n_passages"),
            F.min("min_edits").alias("min_edits"),
        )
    )
    ids = select_id_and_text(docs).select("doc_id", F.array("doc_id").alias("_id"))
    return lookup(ids, match_stats, ["_id"]).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("n_passages", F.lit(0)).alias("n_passages"),
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop rows whose own text matches a `benchmark` passage, preserving all columns.

    The first benchmark block is applied as a filter. Texts that match any later block are removed
    by an anti-join on their digests. Edge cases are handled as in `contamination_report`.
    """

    def is_clean(items: pa.Table) -> Column:
        return apply_text_udf(
            PassageIndex(items, rule).is_clean, "boolean", _BATCH_BYTES
        )

    digest = content_digest("text").alias("digest")
    blocks = _split_benchmark(benchmark, block_characters)
    filtered_docs = docs.where(is_clean(next(blocks)))
    rejected_digests = _materialize_block_matches(
        blocks, lambda items: docs.where(~is_clean(items)).select(digest)
    )
    if not rejected_digests:
        return filtered_docs
    rows = filtered_docs.select(digest, F.struct("*").alias("row"))
    return lookup(
        rows, union_all(rejected_digests).distinct(), ["digest"], "left_anti"
    ).select("row.*")
