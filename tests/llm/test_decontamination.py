import random
import re

import numpy as np
import pytest

from ledgerlake.llm import decontamination, queries
from ledgerlake.llm.decontamination import (
    MatchRule,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_syllable_text

ITEM_SCHEMA = "item_id bigint, text string"


def folded(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def compute_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of `text`, computing the full DP table."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def find_matches_brute_force(
    texts: list[str], items: list[str], rule: MatchRule
) -> list[tuple]:
    matches = []
    for item_id, item in enumerate(map(folded, items)):
        length = min(len(item), rule.passage_length)
        starts = {
            *range(0, len(item) - length, rule.passage_length // 2),
            len(item) - length,
        }
        for doc_id, text in enumerate(map(folded, texts)):
            if length < rule.min_length and text != item:
                continue
            distances = [
                compute_substring_edit_distance(item[start : start + length], text)
                for start in starts
            ]
            if match_distances := [
                d for d in distances if d <= length * rule.edit_rate + 1e-9
            ]:
                matches.append(
                    (doc_id, item_id, len(match_distances), min(match_distances))
                )
    return matches


def corrupt_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Text that is corrupted on purpose for the test."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "É"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(24, 0.2, 10)])
def test_matches_equal_brute_force_alignment(frame, documents, monkeypatch, rule):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 200)
    rng = random.Random(4)
    items = [generate_syllable_text(rng, length) for length in (1, 7, 9, 14, 20, 35)]
    excerpts = [
        rng.choice(items)[rng.choice([0, 0, 5, 40]) :] or "-" for _ in range(90)
    ]
    texts = [
        f"{generate_syllable_text(rng, n % 3)} {corrupt_text(rng, excerpt, n % 18)} {generate_syllable_text(rng, n % 2)}"
        for n, excerpt in enumerate(excerpts)
    ]
    expected = find_matches_brute_force(texts, items, rule)
    benchmark_df = frame(ITEM_SCHEMA, *enumerate(items))
    assert 15 < len({doc_id for doc_id, *_ in expected}) < 80
    assert_rows(
        find_benchmark_matches(documents(enumerate(texts)), benchmark_df, rule, 300),
        *expected,
    )


def test_handles_edge_cases_in_documents_and_benchmark(frame, documents):
    item = generate_syllable_text(random.Random(5), 12)
    benchmark_df = frame(
        ITEM_SCHEMA, (1, item), (1, item), (2, None), (3, ""), (None, "one")
    )
    clean_rows = [
        *enumerate(text for text in EDGE_CASE_TEXTS if text != "one"),
        (19, "one more"),
    ]
    duplicate_rows = [(21, item.replace(" ", ",\n"))] * 2
    contaminated_rows = [
        (20, "y" * 1_200_000 + item.upper()),
        *duplicate_rows,
        (None, item),
        (22, " One!"),
    ]
    docs_df = documents(clean_rows + contaminated_rows)
    assert_rows(
        contamination_report(docs_df, benchmark_df),
        *[(doc_id, False, 0, 0, None) for doc_id, _ in clean_rows],
        *[(doc_id, True, 1, 1, 0) for doc_id, _ in contaminated_rows],
    )
    assert_rows(
        drop_contaminated(docs_df, benchmark_df), *collect_rows(documents(clean_rows))
    )
    assert drop_contaminated(docs_df, frame(ITEM_SCHEMA)).count() == len(
        clean_rows + contaminated_rows
    )
    assert contamination_report(documents([]), benchmark_df).isEmpty()


def test_multi_block_benchmark_keeps_one_index_in_query_plan(frame, documents):
    rng = random.Random(6)
    items = [generate_syllable_text(rng, 12) for _ in range(9)]
    benchmark_df = frame(ITEM_SCHEMA, *enumerate(items))
    block_size = sum(map(len, items)) // 3
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_syllable_text(rng, 30))]
    docs_df = documents(
        [*clean_rows, *enumerate(items), *((None, item) for item in items)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_characters=block_size)
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, block_characters=block_size
    )
    assert_rows(clean_df, *collect_rows(documents(clean_rows)))
    assert clean_df.columns == docs_df.columns and matches_df.count() == 2 * len(items)
    for df, plan_node in ((clean_df, "ArrowEvalPython"), (matches_df, "MapInArrow")):
        assert df._jdf.queryExecution().optimizedPlan().toString().count(plan_node) == 1


def test_query_flags_verbatim_matches_and_few_other_documents(spark, medium_data):
    items = queries.read_table(spark, medium_data, "benchmark").toPandas().text
    rows = collect_rows(
        queries.read_table(spark, medium_data, "documents")["doc_id", "text"]
    )
    verbatim_ids = {
        (doc_id,) for doc_id, text in rows if any(item in text for item in items)
    }
    report_df = queries.benchmark_contamination(spark, medium_data)
    flagged_ids = set(collect_rows(report_df.where("contaminated").select("doc_id")))
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
