"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from a count-vector R-tree and are verified against the shingle sets. A single
tree over the whole corpus would not fit in a task, and its bounding boxes would overlap too much to
prune. Lossless filters therefore decide first which sets are indexed together:

1. Documents with too many corpus-unique shingles to reach the threshold are pruned, and identical
   sets are deduplicated to one representative.
2. Prefix filtering: similar sets must share one of their rarest shingles. The sets containing each
   such shingle are indexed by count vector only, and pairs that pass the tree's bound are merged
   into candidate components.
3. Each candidate component is indexed again, now with its shingles, and pairs that pass the bound
   are verified.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import (
    from_binary,
    counts_to_offsets,
    ragged_range,
    row_sums,
    run_bounds,
    mix64,
    slice_by_size,
    to_binary,
    to_lists,
)
from ledgerlake.llm.buckets import KeyBatch, bucket_count, find_singleton_positions
from ledgerlake.llm.count_rtree import GROUPS, CountRTree, count_vectors, is_similar
from ledgerlake.llm.documents import deduplicate_by_id, iter_text_batches, text_bytes
from ledgerlake.llm.duplicate_groups import content_digest, find_duplicate_groups
from ledgerlake.llm.stages import stored
from ledgerlake.llm.tiles import Links, link_within_groups
from ledgerlake.llm.words import rolling_fingerprints, split_words
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.latest import first_per_key

# Approximate limits on the sets and shingles per page. A task compares two pages at a time.
PAGE_SETS = 1024
PAGE_SHINGLES = 500_000

_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityRule:
    """The shingle size in words and the minimum Jaccard similarity for two documents to link."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "needs shingles of at least one word and 0 < threshold <= 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def screened_share(self) -> float:
        """The fraction of the shingle hash space that is screened for corpus-unique shingles.

        Screened shingles are counted over the whole corpus. The rest are assumed to be shared,
        which can only keep extra documents as candidates.
        """
        return min(1.0, 3 * (1 - self.threshold) + 0.02)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of each text's distinct shingles and the row index of each one."""
    words = split_words(pc.ascii_lower(texts))
    rows, positions = ragged_range(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    starts = counts_to_offsets(words.counts)[rows] + positions
    lengths = np.minimum(words.counts, width)[rows]
    shingles = rolling_fingerprints(words.fingerprints(), starts, lengths)
    is_first = ~pd.Series(shingles + rows.view(np.uint64)).duplicated().to_numpy()
    return shingles[is_first], rows[is_first]


def _screen_shingles(rule: SimilarityRule, batch: pa.RecordBatch) -> KeyBatch:
    shingles, rows = _shingle_sets(batch["text"], rule.shingle_words)
    screened = mix64(shingles) >> np.uint64(48) < rule.screened_share * (1 << 16)
    return KeyBatch(
        shingles[screened],
        rows[screened],
        np.zeros(np.count_nonzero(screened), np.int32),
    )


def _build_set_features(
    rule: SimilarityRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size, plus its shingles and count vector (both empty if pruned)."""
    for batch in iter_text_batches(batches):
        shingles, rows = _shingle_sets(batch["text"], rule.shingle_words)
        sizes = np.bincount(rows, minlength=batch.num_rows)
        max_overlap = sizes - batch["n_own"].fill_null(0).to_numpy()
        can_link = (sizes > 0) & is_similar(
            max_overlap, sizes + max_overlap, rule.ratio
        )
        shingles = shingles[can_link[rows]].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "shingles": to_lists(shingles, sizes * can_link),
                "point": to_binary(count_vectors(shingles, sizes[can_link]), can_link),
            }
        )


def _build_document_sets(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one row per document with a `digest` of its shingle set (null if it cannot link)."""
    deduplicated = deduplicate_by_id(docs)
    buckets = bucket_count(text_bytes(docs) * rule.screened_share)
    singletons = find_singleton_positions(
        deduplicated, partial(_screen_shingles, rule), buckets, np.uint32
    )
    singleton_counts = singletons.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_own")
    )
    features = deduplicated.join(singleton_counts, "doc_id", "left").mapInArrow(
        partial(_build_set_features, rule),
        "doc_id bigint, n_shingles bigint, shingles array<bigint>, point binary",
    )
    return features.withColumn("shingles", F.sort_array("shingles")).select(
        "doc_id",
        "n_shingles",
        F.struct("n_shingles", "shingles", "point").alias("content"),
        F.when(F.size("shingles") > 0, content_digest("shingles")).alias("digest"),
    )


def _select_prefix_shingles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each `node`'s prefix as `group`: enough rare shingles that similar sets share one.

    The overlap covers a larger fraction of a pair's smaller set, so the shared shingle must be in
    that set's shorter indexing prefix. Shingles outside it are marked `inner` (Xiao et al., 2008).
    """
    exploded = sets.select("node", "n_shingles", F.explode("shingles").alias("group"))
    shared = (
        exploded.groupBy("group")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "group")

    def is_in_prefix(overlap: Fraction) -> Column:
        return (
            F.col("rank") * overlap.denominator
            >= F.col("n_shingles") * overlap.numerator
        )

    return (
        lookup(exploded, shared, ["group"], "inner")
        .withColumn("rank", F.row_number().over(frequency_window).cast("bigint"))
        .where(is_in_prefix(ratio))
        .select(
            "node",
            "group",
            "n_shingles",
            (~is_in_prefix(2 * ratio / (1 + ratio))).alias("inner"),
        )
    )


class _ShingleBitsets:
    """Sets encoded as bitsets, with one bit per shingle shared by at least two sets in the tile."""

    def __init__(self, tiles: pa.RecordBatch):
        rows = pc.list_parent_indices(tiles["shingles"]).to_numpy()
        tile_ids, _ = ragged_range(np.diff(run_bounds(tiles["tile"].to_numpy())))
        # Codes are assigned in order of appearance, so each tile's codes are contiguous.
        codes, _ = pd.factorize(tiles["shingles"].flatten().to_numpy() + tile_ids[rows])
        is_shared = np.bincount(codes) > 1
        tile_by_code = np.empty(len(is_shared), np.int64)
        tile_by_code[codes] = tile_ids[rows]
        bits_per_tile = np.bincount(tile_by_code[is_shared], minlength=tile_ids[-1] + 1)
        rows = rows[is_shared[codes]]
        codes = codes[is_shared[codes]]
        bits = (np.cumsum(is_shared) - 1)[codes] - counts_to_offsets(bits_per_tile)[
            tile_ids[rows]
        ]
        self._widths = ((bits_per_tile + 63) // 64)[tile_ids]
        self._starts = counts_to_offsets(self._widths)
        self._words = np.zeros(self._starts[-1], np.uint64)
        masks = np.uint64(1) << (bits % 64).astype(np.uint64)
        np.add.at(self._words, self._starts[rows] + bits // 64, masks)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        widths = self._widths[left]
        overlaps = np.zeros(len(left), np.int64)
        for batch in slice_by_size(widths, _WORDS_PER_BATCH):
            pairs, word_offsets = ragged_range(widths[batch])
            intersection = self._words[self._starts[left[batch]][pairs] + word_offsets]
            intersection &= self._words[
                self._starts[right[batch]][pairs] + word_offsets
            ]
            overlaps[batch] = row_sums(np.bitwise_count(intersection), widths[batch])
        return overlaps


def _search_tiles(ratio: Fraction, all_links: bool, tiles: pa.RecordBatch) -> Links:
    """Link pairs that pass the R-tree bound, verifying their overlap if the tiles have shingles.

    Unless `all_links` is set, pairs that are already connected are skipped.
    """
    links = Links(tiles["node"].to_numpy(), tiles["copies"].to_numpy())
    sides = tiles["side"].to_numpy()
    sizes = tiles["n_shingles"].to_numpy()
    points = from_binary(tiles["point"], np.uint8)[0].reshape(-1, GROUPS)
    tree = CountRTree(points, sizes, tiles["tile"].to_numpy())
    bitsets = _ShingleBitsets(tiles) if "shingles" in tiles.schema.names else None

    def should_compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (sides[left] == -sides[right]) & (all_links or links.apart(left, right))

    for left, right in tree.candidate_pairs(ratio, should_compare):
        if bitsets:
            is_match = is_similar(
                bitsets.overlaps(left, right), sizes[left] + sizes[right], ratio
            )
            left, right = left[is_match], right[is_match]
        links.add(left, right)
    return links


def _find_similarity_links(
    ratio: Fraction, all_links: bool, sets: DataFrame, folder: str
) -> DataFrame:
    """Return the `Links.summary` of the pairs of distinct sets that meet the threshold."""
    prefixes = stored(_select_prefix_shingles(sets, ratio), folder)
    by_shingle = prefixes.select(
        "node", "group", "inner", F.lit(1 / PAGE_SETS).alias("share")
    )
    check_bound = partial(_search_tiles, ratio, False)
    candidates = link_within_groups(
        by_shingle, sets.drop("shingles"), check_bound, folder, False
    )

    page_fraction = F.greatest(
        F.max("n_shingles") / PAGE_SHINGLES, F.lit(1 / PAGE_SETS)
    )
    by_component = (
        prefixes.groupBy("node")
        .agg(F.bool_and("inner").alias("inner"), page_fraction.alias("share"))
        .join(connected_components(candidates, folder), "node", "left")
        .select("node", F.coalesce("group_id", "node").alias("group"), "inner", "share")
    )
    verify_pairs = partial(_search_tiles, ratio, all_links)
    return link_within_groups(by_component, sets, verify_pairs, folder, all_links)


def find_similar_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), count_links: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) per document.

    `count_links` adds `n_links`, the number of directly linked documents. This requires verifying
    every pair in a group of distinct near-duplicates, whereas components alone need only about one
    link per document.

    ASCII letters are lowercased, and shingles are identified by 64-bit fingerprints. The threshold
    is inclusive. A text shorter than a shingle yields one shingle of all its words; a null or blank
    text yields none and never links. Duplicate ids are resolved by keeping the greatest text; rows
    with a null id are dropped. Empty input returns no rows. Texts are never truncated, and other
    columns are ignored.
    """
    find_links = partial(_find_similarity_links, rule.ratio, count_links)
    groups = find_duplicate_groups(
        _build_document_sets(docs, rule), "doc_id", find_links
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the document with the smallest id in each `find_similar_groups` group, with all columns.

    If several rows share that id, the one with the greatest text is kept. Rows with a null id are
    all kept.
    """
    canonical_ids = (
        find_similar_groups(docs, rule).where("doc_id = component_id").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    deduplicated = first_per_key(rows, ["doc_id"], [F.desc("row.text")], 1, "copy")
    return deduplicated.select("row.*").union(docs.where(F.col("doc_id").isNull()))
