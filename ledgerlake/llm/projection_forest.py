"""A forest of random-projection spill trees that routes similar unit vectors to a common leaf.

Each node splits its vectors with a random hyperplane, and vectors near the hyperplane go to both
children (Dasgupta and Sinha, "Randomized Partition Trees", 2013). The hyperplane is derived from
the node's path, so trees are never stored and any task can route any vector. All hyperplanes pass
through the origin, so the probability of separating two vectors depends only on their angle.
"""

from dataclasses import dataclass, field
from math import acos, ceil, log, pi, tan
from statistics import NormalDist

import numpy as np

from ledgerlake.llm.arrays import mix64

MIN_TREES = 8

# Projections of unit vectors are standard normal, so this margin routes 8% to both children.
SPILL = 0.1

_DIRECTIONS = 4096


def separation_probability(cosine: float) -> float:
    """Return an upper bound on the probability that one split separates vectors at this cosine."""
    scale = max(tan(acos(cosine) / 2), 1e-9)
    normal = NormalDist()
    z_score = SPILL / scale
    expected_excess = 2 * scale * (normal.pdf(z_score) - z_score * normal.cdf(-z_score))
    return min(2 * normal.pdf(0) * expected_excess, acos(cosine) / pi)


def required_tree_count(cosine: float, depth: int, miss_rate: float) -> int:
    """Return the number of trees needed to meet `miss_rate` for pairs at exactly this cosine."""
    tree_miss_rate = max(1 - (1 - separation_probability(cosine)) ** depth, miss_rate)
    return max(MIN_TREES, ceil(log(miss_rate) / log(tree_miss_rate)))


@dataclass(frozen=True)
class ProjectionForest:
    """A forest with `trees` trees per scope. Vectors in different scopes never share a leaf."""

    trees: int
    _directions: dict[int, np.ndarray] = field(default_factory=dict, compare=False)

    def _normals(self, dimensions: int) -> np.ndarray:
        if dimensions not in self._directions:
            rng = np.random.default_rng(dimensions)
            self._directions[dimensions] = rng.standard_normal(
                (_DIRECTIONS, dimensions)
            )
        return self._directions[dimensions]

    def leaves(
        self,
        unit_vectors: np.ndarray,
        scopes: np.ndarray,
        depths: np.ndarray,
        trees: range | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and leaf ids, with one entry for each leaf a vector is routed to."""
        trees = np.asarray(range(self.trees) if trees is None else trees)
        # Trees of depth 0 are identical, so only the first is needed.
        rows, tree_indices = np.nonzero((depths[:, None] > 0) | (trees == 0))
        paths = mix64(scopes[rows] + trees[tree_indices])
        normals = self._normals(unit_vectors.shape[1])
        for level in range(depths.max(initial=0)):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], normals[paths % np.uint64(_DIRECTIONS)]
            )
            is_split = depths[rows] > level
            below = is_split & (projections < SPILL)
            above = is_split & (projections > -SPILL)
            rows = np.concatenate([rows[~is_split], rows[below], rows[above]])
            children = np.concatenate(
                [paths[below] + np.uint64(1), paths[above] + np.uint64(2)]
            )
            paths = np.concatenate([paths[~is_split], mix64(children)])
        return rows, paths.view(np.int64)
