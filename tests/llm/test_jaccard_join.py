import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import jaccard_join, queries, sql, tiles
from ledgerlake.llm.count_rtree import CountRTree, count_vectors
from ledgerlake.llm.jaccard_join import (
    SimilarityRule,
    drop_near_duplicates,
    find_similar_groups,
)
from ledgerlake.session import settings
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    find_connected_components,
    generate_words,
    run_sql_on_documents,
    split_words,
)


def cluster_brute_force(texts: list[str | None], rule: SimilarityRule) -> list[tuple]:
    shingles = [
        set(
            zip(
                *[words[shift:] for shift in range(min(rule.shingle_words, len(words)))]
            )
        )
        for words in (split_words(ascii_lower(text)) for text in texts)
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if shingles[i]
        and len(shingles[i] & shingles[j])
        >= rule.ratio * len(shingles[i] | shingles[j])
    ]
    components = find_connected_components(range(len(shingles)), edges)
    degrees = Counter(np.ravel(edges).tolist())
    return [
        (i, len(shingle_set), components[i], degrees[i])
        for i, shingle_set in enumerate(shingles)
    ]


def generate_near_duplicates(rng: random.Random, vocab_size: int) -> list[str]:
    """Generate texts by repeated small edits so similarities fall either side of any threshold."""
    texts = []
    for _ in range(25):
        words = generate_words(rng, rng.choice([2, 6, 30, 120]), vocab_size)
        for _ in range(rng.choice([1, 3, 30])):
            pos = rng.randrange(len(words) + 1)
            new_words = generate_words(rng, rng.randrange(3), vocab_size)
            words = words[:pos] + new_words + words[pos + rng.randrange(2) :]
            texts.append(rng.choice([str, str.upper])(" ".join(words)))
    return texts


@pytest.mark.parametrize(
    ("rule", "vocabulary"),
    [
        (SimilarityRule(), 500),
        (SimilarityRule(3, 0.9), 4),
        (SimilarityRule(1, 0.5), 200),
    ],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, documents, monkeypatch, rule, vocabulary
):
    monkeypatch.setattr(jaccard_join, "PAGE_SETS", 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(random.Random(vocabulary), vocabulary),
    ]
    texts += [texts[-1]] * (len(texts) // 2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        clusters_df = find_similar_groups(
            documents(enumerate(texts)), rule, count_links=True
        )
        assert_rows(clusters_df, *cluster_brute_force(texts, rule))


@pytest.mark.parametrize("rule", [SimilarityRule(), SimilarityRule(1, 0.5)])
def test_two_pass_search_of_large_clusters_matches_brute_force(
    documents, monkeypatch, rule
):
    monkeypatch.setattr(jaccard_join, "PAGE_SETS", 3)
    monkeypatch.setattr(tiles, "FEW_PAGES", 1)
    texts = generate_near_duplicates(random.Random(12), 200)
    expected = [row[:3] for row in cluster_brute_force(texts, rule)]
    assert_rows(find_similar_groups(documents(enumerate(texts)), rule), *expected)


@pytest.mark.parametrize("own_words", [1, 20])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, own_words
):
    monkeypatch.setattr(jaccard_join, "PAGE_SETS", 16)
    verified_count = spark.sparkContext.accumulator(0)
    original_search = jaccard_join._search_tiles

    def search_spy(ratio, all_links, batch):
        verified_count.add(batch.num_rows * ("shingles" in batch.schema.names))
        return original_search(ratio, all_links, batch)

    monkeypatch.setattr(jaccard_join, "_search_tiles", search_spy)
    # All documents share document 777's 100 words. With 20 unique words added, each matches only 777.
    positions_sql = f"sequence(1, if(id = 777, 100, 100 + {own_words}))"
    words_sql = (
        f"transform({positions_sql}, place -> place + if(place > 100, id * 1000, 0))"
    )
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", f"array_join({words_sql}, ' ') AS text"
    )
    assert_rows(find_similar_groups(docs_df).select("component_id").distinct(), (0,))
    assert verified_count.value < 5 * 2000


def test_rtree_prunes_dissimilar_sets_and_keeps_similar_sets_of_any_size():
    rng = np.random.default_rng(3)
    sets = [rng.integers(2**62, size=size) for size in [*[100] * 200, 90_000]]
    sets += [sets[0][:80], sets[200][:72_000], sets[1][:79]]
    sizes = np.array([len(hashes) for hashes in sets])
    tree = CountRTree(
        count_vectors(np.concatenate(sets), sizes), sizes, np.zeros_like(sizes)
    )
    candidates = tree.candidate_pairs(
        Fraction(4, 5), lambda left, _: np.ones(len(left), bool)
    )
    assert sorted(sorted(pair) for batch in candidates for pair in zip(*batch)) == [
        [0, 201],
        [200, 202],
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(documents):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (4, "x"),
        (4, "y"),
        (5, None),
        (6, None),
    ]
    rows.append((None, "y"))
    deduped_df = drop_near_duplicates(documents(rows))
    assert deduped_df.columns == documents(rows).columns
    assert_rows(
        deduped_df["doc_id", "text"],
        (2, "A B"),
        (4, "y"),
        (5, None),
        (6, None),
        (None, "y"),
    )


def test_query_matches_reference_sql(spark, medium_data):
    docs_table = queries.read_table(spark, medium_data, "documents").toArrow()
    expected = run_sql_on_documents(docs_table, sql.SHINGLE_COMPONENTS)
    assert_rows(queries.shingle_components(spark, medium_data), *collect_rows(expected))
