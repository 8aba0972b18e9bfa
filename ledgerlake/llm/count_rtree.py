"""An R-tree over count vectors that bounds set overlap without comparing set elements.

As in Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search" (2020), tokens
are hashed into groups and each set is represented by its vector of per-group counts. The overlap of
two sets is at most the sum of their element-wise minima. The same bound holds for the upper corners
of two bounding boxes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

GROUPS = 256

# Each coordinate is one byte. Overflow is tracked in an extra coordinate, `excess`.
_MAX_COUNT = 255

_FANOUT = 4
_PAIR_BATCH_SIZE = 1024

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the count vector for each set of 64-bit fingerprints."""
    flat_indices = (
        np.repeat(np.arange(len(sizes)), sizes) * GROUPS
        + tokens.view(np.int64) % GROUPS
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * GROUPS)
    return np.minimum(counts, _MAX_COUNT).astype(np.uint8).reshape(-1, GROUPS)


def is_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity is at least `threshold`, using integer arithmetic."""
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


@dataclass(frozen=True)
class _Boxes:
    """One tree level: each node's upper corner, set size range and partition id range."""

    corners: np.ndarray
    excess: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    first_part: np.ndarray
    last_part: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.excess), _FANOUT)
        return _Boxes(
            np.maximum.reduceat(self.corners, starts),
            np.maximum.reduceat(self.excess, starts),
            np.minimum.reduceat(self.least_size, starts),
            np.maximum.reduceat(self.most_size, starts),
            self.first_part[starts],
            np.maximum.reduceat(self.last_part, starts),
        )

    def may_match(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs that may contain similar sets. Requires `left <= right`."""
        size_sums = self.least_size[left] + self.least_size[right]
        size_bound = np.minimum(self.most_size[left], self.most_size[right])
        is_candidate = self.last_part[left] >= self.first_part[right]
        is_candidate &= is_similar(size_bound, size_sums, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
        size_sums = size_sums[is_candidate]
        minima = np.minimum(self.corners[left], self.corners[right]).sum(
            axis=1, dtype=np.uint16
        )
        count_bound = minima + np.minimum(self.excess[left], self.excess[right])
        is_candidate = is_similar(count_bound, size_sums, threshold)
        return left[is_candidate], right[is_candidate]


class CountRTree:
    """A packed R-tree of sets, sorted by partition first. Sets are paired only within a partition."""

    def __init__(
        self, vectors: np.ndarray, sizes: np.ndarray, partition_ids: np.ndarray
    ):
        self._order = np.lexsort((sizes, partition_ids))
        vectors = vectors[self._order]
        sizes = sizes[self._order]
        partition_ids = partition_ids[self._order]
        excess = sizes - vectors.sum(axis=1, dtype=np.int64)
        self._levels = [
            _Boxes(vectors, excess, sizes, sizes, partition_ids, partition_ids)
        ]
        while len(self._levels[-1].excess) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(
        self, threshold: Fraction, pair_filter: PairFilter
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct pairs that pass `pair_filter` and whose upper bound meets `threshold`.

        The tree is self-joined depth first and yields a few thousand pairs at a time, so memory
        use does not grow with the number of pairs.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)] if len(self._levels) > 1 else []
        left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        while stack:
            height, left, right = stack.pop()
            children = self._levels[height - 1]
            left = (left[:, None] * _FANOUT + left_offsets).ravel()
            right = (right[:, None] * _FANOUT + right_offsets).ravel()
            is_valid = (left <= right) & (right < len(children.excess))
            left, right = left[is_valid], right[is_valid]
            if height == 1:
                is_eligible = (left != right) & pair_filter(
                    self._order[left], self._order[right]
                )
                left, right = children.may_match(
                    left[is_eligible], right[is_eligible], threshold
                )
                yield self._order[left], self._order[right]
            else:
                left, right = children.may_match(left, right, threshold)
                for start in range(0, len(left), _PAIR_BATCH_SIZE):
                    chunk = slice(start, start + _PAIR_BATCH_SIZE)
                    stack.append((height - 1, left[chunk], right[chunk]))
