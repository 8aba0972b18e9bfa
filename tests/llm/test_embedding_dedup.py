import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import embedding_dedup
from ledgerlake.llm.embedding_dedup import find_near_duplicate_vectors
from ledgerlake.llm.projection_forest import ProjectionForest, required_tree_count
from tests.helpers import assert_rows
from tests.llm.corpora import find_connected_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines
) -> np.ndarray:
    """Generate a random vector with the given cosine similarity to each unit vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return unit_vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def test_deep_forest_meets_target_recall_at_threshold():
    rng, depth = np.random.default_rng(1), 14
    vectors = normalize_vectors(rng.standard_normal((2000, 32)))
    forest = ProjectionForest(required_tree_count(0.93, depth, miss_rate=0.01))
    base_leaves, neighbor_leaves = (
        set(zip(*forest.leaves(batch, np.zeros(2000, int), np.full(2000, depth))))
        for batch in (vectors, generate_vectors_at_cosine(rng, vectors, 0.93))
    )
    assert len({row for row, _ in base_leaves & neighbor_leaves}) >= 0.985 * 2000
    assert len({leaf for _, leaf in base_leaves}) > 0.6 * len(base_leaves)


def test_link_counts_and_clusters_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF_VECTORS", 50)
    monkeypatch.setattr(embedding_dedup, "PAGE_VECTORS", 60)
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((300, 16)))
    cluster = generate_vectors_at_cosine(
        rng, base_vectors[[0] * 400], rng.uniform(0.94, 1, 400)
    )
    neighbors = generate_vectors_at_cosine(
        rng, base_vectors, rng.uniform(0.9, 0.97, 300)
    )
    vectors = np.vstack(
        [base_vectors, neighbors, cluster, cluster[[5] * 100], base_vectors[:40]]
    )
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = zip(range(len(vectors)), (3 * vectors).tolist(), labels.tolist())
    assert_rows(
        find_near_duplicate_vectors(frame(EMBEDDING_SCHEMA, *rows), miss_rate=1e-7),
        *[
            (i, degree, components[i], components[i] == i)
            for i, degree in enumerate(adjacency.sum(1))
        ],
    )


def test_cluster_too_rare_for_uniform_sampling_is_counted_without_pairwise_comparison(
    frame, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SAMPLE_VECTORS", 64)
    monkeypatch.setattr(embedding_dedup, "LEAF_VECTORS", 8)
    monkeypatch.setattr(embedding_dedup, "PAGE_VECTORS", 100)
    empty_edges_df = frame("node bigint, other bigint, n_links bigint")
    monkeypatch.setattr(
        embedding_dedup,
        "link_within_tiles",
        lambda members_df, find_edges: empty_edges_df,
    )
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((6000, 48)))
    vectors = np.vstack(
        [
            generate_vectors_at_cosine(rng, base_vectors[[0] * 150], 0.999),
            base_vectors[1:],
        ]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    assert_rows(
        find_near_duplicate_vectors(frame(EMBEDDING_SCHEMA, *rows)).filter(
            "n_links > 0"
        ),
        *[(vec_id, 149, 0, vec_id == 0) for vec_id in range(150)],
    )


def test_invalid_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    unmatched = [
        *((vector, 1) for vector in invalid_vectors * 2),
        *[([1.0, 0.0], None)] * 2,
        ([1.0, 0.0, 0.0], 1),
    ]
    matched = [(20, [1e300, 0.0], 1), (21, [1e-300, 0.0], 1), (21, [1e-300, 0.0], 1)]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(unmatched)),
        *matched,
        (None, [1.0, 0.0], 1),
    ]
    conflicting_df = frame(EMBEDDING_SCHEMA, *rows).withColumns(
        dict.fromkeys(["scope", "node", "kept"], F.lit(0))
    )
    assert_rows(
        find_near_duplicate_vectors(conflicting_df),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(unmatched))],
        (20, 1, 20, True),
        (21, 1, 20, False),
    )
    assert find_near_duplicate_vectors(frame(EMBEDDING_SCHEMA)).isEmpty()
