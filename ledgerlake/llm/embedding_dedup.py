"""Group near-duplicate embeddings using a forest of random-projection trees.

Vectors within each leaf are compared by exact cosine similarity, and the resulting links are merged
into connected components. A pair that shares several leaves is counted only in the one with the
smallest id, so link counts are exact without materializing the pairs. Three measures limit task
skew in dense regions:

- Identical vectors are deduplicated to one representative.
- A dense cluster (the `crowd` column) holds the vectors within half the threshold angle of a
  centroid. By the triangle inequality they all link to each other, so their links are counted
  without comparisons. Centroids are sampled from the largest leaves of one tree, so detection
  depends on a cluster's absolute size rather than its fraction of the table.
- A leaf that is still oversized is split into pages and compared page by page.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import acos, cos, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.search import lookup_value
from ledgerlake.functions.text import null_as_false
from ledgerlake.llm.arrays import run_bounds
from ledgerlake.llm.duplicate_groups import content_digest, find_duplicate_groups
from ledgerlake.llm.projection_forest import ProjectionForest, required_tree_count
from ledgerlake.llm.stages import stored
from ledgerlake.llm.tiles import Links, link_within_tiles
from ledgerlake.operators.joins import lookup, union_all
from ledgerlake.operators.latest import latest_per_key

LEAF_VECTORS = 128
PAGE_VECTORS = 1024

# Sample size for detecting dense clusters and estimating the typical angle. Only affects cost.
SAMPLE_VECTORS = 2048
_SAMPLED_LEAVES = 128
_MIN_SAMPLED_CLUSTER_SIZE = 8

_ELEMENTS_PER_BATCH = 1 << 18

# The (scope, centroid) of a dense cluster.
_Cluster = tuple[int, np.ndarray]


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """Scale vectors of the same dimension to unit length in double precision."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _batch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            subset, step = batch.filter(dims == dim), _ELEMENTS_PER_BATCH // dim + 1
            yield from (
                subset[start : start + step]
                for start in range(0, subset.num_rows, step)
            )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per id with its comparison `scope` and a `digest` (null if it cannot link)."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    can_link = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    scope = F.xxhash64("label", F.size("embedding")).alias("scope")
    return latest_per_key(
        rows.dropna(subset="vec_id"), ["vec_id"], ["label", "embedding"]
    ).select(
        "vec_id",
        F.struct(scope, "embedding").alias("content"),
        F.when(can_link, content_digest("label", "embedding")).alias("digest"),
    )


def _sample_by_scope(
    points: DataFrame, fraction: Column | float
) -> Iterator[tuple[int, np.ndarray]]:
    """Sample `fraction` of the points by hash and yield each scope with its unit vectors."""
    sampled = points.filter(F.pmod(F.xxhash64("node"), 1 << 52) / (1 << 52) < fraction)
    table = sampled.select("scope", "node", "embedding").distinct().toArrow()
    table = table.sort_by([("scope", "ascending"), ("node", "ascending")])
    scopes = table["scope"].to_numpy()
    for start, stop in pairwise(run_bounds(scopes)):
        yield scopes[start], _l2_normalize(
            table["embedding"][start:stop].combine_chunks()
        )


def _estimate_tree_depths(points: DataFrame, threshold: float) -> DataFrame:
    """Estimate the `depth` that gives the target leaf size for each `scope` that needs splits."""
    dissimilar_cosines = [np.zeros(1)]
    for _, unit_vectors in _sample_by_scope(
        points, SAMPLE_VECTORS / max(points.count(), 1)
    ):
        cosines = unit_vectors @ unit_vectors.T
        dissimilar_cosines.append(cosines[cosines < threshold])
    collision_prob = (
        1 - acos(np.clip(np.concatenate(dissimilar_cosines).mean(), 0, 0.7)) / pi
    )
    splits = F.ceil(F.log(F.count(F.lit(1)) / LEAF_VECTORS) / -log(collision_prob))
    return (
        points.groupBy("scope")
        .agg(splits.cast("int").alias("depth"))
        .filter("depth > 0")
    )


def _find_dense_clusters(points: DataFrame, threshold: float) -> list[_Cluster]:
    """Detect dense clusters by sampling the first tree's largest leaves that exceed a page."""
    routed = _with_leaf(points, ProjectionForest(1), 0)
    leaf_sizes = routed.groupBy("leaf").count().filter(F.col("count") > PAGE_VECTORS)
    largest = dict(leaf_sizes.orderBy(F.desc("count"), "leaf").take(_SAMPLED_LEAVES))
    if not largest:
        return []
    fraction = SAMPLE_VECTORS / len(largest) / lookup_value(F.col("leaf"), largest)
    clusters = []
    for scope, unit_vectors in _sample_by_scope(routed, fraction):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_SAMPLED_CLUSTER_SIZE:
            centroid = unit_vectors[members].sum(axis=0)
            clusters.append((scope, centroid / np.linalg.norm(centroid)))
            adjacency[members] = adjacency[:, members] = False
    return clusters


def _assign_clusters(
    crowds: Sequence[_Cluster], threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_cosine = cos(acos(threshold) / 2) + 1e-9
    for batch in _batch_by_dimension(batches):
        unit_vectors = _l2_normalize(batch["embedding"])
        scopes = batch["scope"].to_numpy()
        cluster_ids = np.full(batch.num_rows, -1, np.int32)
        for index, (scope, centroid) in enumerate(crowds):
            if len(rows := np.flatnonzero((scopes == scope) & (cluster_ids < 0))):
                # Unlike a matrix product, this rounds identically regardless of batching.
                cluster_ids[
                    rows[(unit_vectors[rows] * centroid).sum(axis=1) >= min_cosine]
                ] = index
        yield batch.append_column("crowd", pa.array(cluster_ids, mask=cluster_ids < 0))


def _with_cluster(
    points: DataFrame, crowds: Sequence[_Cluster], threshold: float
) -> DataFrame:
    unclustered = points.withColumn("crowd", F.lit(None).cast("int"))
    assign = partial(_assign_clusters, crowds, threshold)
    return points.mapInArrow(assign, unclustered.schema) if crowds else unclustered


def _route_to_leaves(
    forest: ProjectionForest,
    trees: Iterable[int],
    columns: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_dimension(batches):
        scopes = batch["scope"].to_numpy()
        depths = batch["depth"].to_numpy()
        unit_vectors = _l2_normalize(batch["embedding"])
        for tree in trees:
            rows, leaves = forest.leaves(
                unit_vectors, scopes, depths, range(tree, tree + 1)
            )
            yield batch.select(columns).take(rows).append_column(
                "leaf", pa.array(leaves)
            )


def _with_leaf(points: DataFrame, forest: ProjectionForest, tree: int) -> DataFrame:
    route = partial(_route_to_leaves, forest, [tree], points.columns)
    return points.mapInArrow(route, f"{points.schema.toDDL()}, leaf bigint")


def _find_oversized_leaves(points: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Return the leaves of any tree that exceed a page, with page counts and largest cluster."""
    route = partial(_route_to_leaves, forest, range(forest.trees), ["crowd"])
    cluster_size = F.when(F.col("crowd").isNotNull(), F.col("count")).otherwise(0)
    outer_count = F.sum("count") - F.max(cluster_size)
    return (
        points.mapInArrow(route, "crowd int, leaf bigint")
        .groupBy("leaf", "crowd")
        .count()
        .groupBy("leaf")
        .agg(
            F.sum("count").alias("members"),
            F.max_by("crowd", cluster_size).alias("largest_crowd"),
            F.ceil(F.max(cluster_size) / PAGE_VECTORS).alias("inner_pages"),
            F.ceil(outer_count / PAGE_VECTORS).alias("outer_pages"),
        )
        .filter(F.col("members") > PAGE_VECTORS)
    )


def _paginate_leaves(routed: DataFrame, oversized_leaves: DataFrame) -> DataFrame:
    """Add page counts to leaf members. Pairs within a leaf's largest cluster need no comparison."""
    is_inner = null_as_false(F.col("crowd") == F.col("largest_crowd"))
    members = lookup(routed, oversized_leaves, ["leaf"])
    return members.withColumns({"group": F.col("leaf"), "inner": is_inner}).drop(
        "largest_crowd"
    )


def _shared_leaf_mask(count: int, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    unique_leaves, columns = np.unique(leaves, return_inverse=True)
    membership = np.zeros((count, len(unique_leaves)), np.float32)
    membership[rows, columns] = 1
    membership = membership[:, membership.sum(axis=0) > 1]
    return membership @ membership.T > 0


def _verify_candidates(
    forest: ProjectionForest, threshold: float, tiles: pa.RecordBatch
) -> Links:
    links = Links(tiles["node"].to_numpy(), tiles["copies"].to_numpy())
    names = ("side", "crowd", "scope", "depth", "leaf")
    columns = [tiles[name].fill_null(-1).to_numpy() for name in names]
    for start, stop in pairwise(run_bounds(tiles["tile"].to_numpy())):
        sides, cluster_ids, scopes, depths, tile_leaf = (
            column[start:stop] for column in columns
        )
        unit_vectors = _l2_normalize(tiles["embedding"][start:stop])
        left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
        is_pair = (left < right) & (sides[left] == -sides[right])
        is_pair &= (cluster_ids[left] < 0) | (cluster_ids[left] != cluster_ids[right])
        if is_pair.any():
            linked, pairs = np.unique(
                [left[is_pair], right[is_pair]], return_inverse=True
            )
            rows, leaves = forest.leaves(
                unit_vectors[linked], scopes[linked], depths[linked]
            )
            is_lower = leaves < tile_leaf[0]
            is_duplicate = _shared_leaf_mask(
                len(linked), rows[is_lower], leaves[is_lower]
            )[tuple(pairs)]
            links.add(*(start + linked[pairs[:, ~is_duplicate]]))
    return links


def _build_cluster_links(points: DataFrame) -> DataFrame:
    members = points.filter("crowd IS NOT NULL").select("node", "copies", "crowd")
    clusters = members.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    joined = lookup(members, clusters, ["crowd"])
    return joined.selectExpr("node", "other", "total - copies AS n_links")


def _find_similarity_links(
    threshold: float, miss_rate: float, distinct: DataFrame, folder: str
) -> DataFrame:
    """Return the `Links.summary` of the pairs of distinct vectors found to meet the threshold."""
    depths = stored(_estimate_tree_depths(distinct, threshold), folder)
    points = lookup(distinct, depths, ["scope"]).fillna(0, "depth")
    clusters = _find_dense_clusters(points, threshold)
    points = _with_cluster(points, clusters, threshold)
    max_depth = depths.agg(F.max("depth")).first()[0]
    forest = ProjectionForest(
        required_tree_count(threshold, max_depth, miss_rate) if max_depth else 1
    )
    oversized_leaves = stored(_find_oversized_leaves(points, forest), folder)
    link_dfs = [stored(_build_cluster_links(points), folder)] if clusters else []
    # Each tree shuffles all vectors. Running one job per tree limits disk usage to one shuffle.
    for tree in range(forest.trees):
        members = _paginate_leaves(_with_leaf(points, forest, tree), oversized_leaves)
        verified = link_within_tiles(
            members, partial(_verify_candidates, forest, threshold)
        )
        link_dfs.append(stored(verified, folder))
    return union_all(link_dfs)


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, miss_rate: float = 0.001
) -> DataFrame:
    """Link same-label rows (`vec_id`, `embedding`, `label`) with cosine similarity >= `threshold`.

    Returns one row per vector with `vec_id`, `n_links`, `component_id` (the smallest id in its
    connected component) and `kept` (whether the vector has that id). Pairs below the threshold
    never link. A pair exactly at the threshold is missed with probability at most `miss_rate`, and
    more similar pairs are missed far less often.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have no label
    never link, nor do vectors of different dimensions. Duplicate ids are resolved by keeping the
    row with the greatest (label, embedding); rows with a null id are dropped. Empty input returns
    no rows, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("needs 0 < threshold <= 1 and 0 < miss_rate < 1")
    find_links = partial(_find_similarity_links, threshold, miss_rate)
    groups = find_duplicate_groups(_prepare_vectors(vectors), "vec_id", find_links)
    return groups.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )
