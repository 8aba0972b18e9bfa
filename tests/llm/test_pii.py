"""Tests for PII detection and redaction. All personal data here is synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import queries
from ledgerlake.llm.crf import likelihood_gradients, viterbi
from ledgerlake.llm.pii import find_personal_data, fit_span_tagger, redact
from ledgerlake.llm.pii_examples import generate_example_rows, labelled_examples
from ledgerlake.llm.pii_rules import PREFILTER_PATTERN, find_rule_spans
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_ (a0",
    "1.",
    "255.",
    "256",
    "a@b.c",
    "1.2.3.4",
    "+1 555",
    "4111 1111",
    "1" * 8,
]


def is_valid(pii_type: str, candidate: str) -> bool:
    digits = re.sub("[^0-9]", "", candidate)
    if pii_type == "card":
        luhn_digits = "".join(
            str(int(digit) << i % 2) for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if pii_type == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_expected_spans(text: str) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_span_tagger(labelled_examples(spark))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert list(find_rule_spans(text)) == find_expected_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_expected_spans(text)


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(6)
    lengths = np.array([3, 0, 1, 5, 2])
    emissions = rng.standard_normal((11, 3))
    transitions = rng.standard_normal((3, 3))
    tags, best_tags = rng.integers(3, size=11), []
    emission_grads = np.zeros((11, 3))
    transition_grads = np.zeros((3, 3))
    for positions in filter(len, np.split(np.arange(11), np.cumsum(lengths))):
        paths = list(product(range(3), repeat=len(positions)))
        transition_indices = [tuple(zip(*pairwise([0, *path, 0]))) for path in paths]
        path_weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + [transitions[idx].sum() for idx in transition_indices]
        )
        best_tags += paths[path_weights.argmax()]
        for path, indices, prob in zip(
            paths, transition_indices, path_weights / path_weights.sum()
        ):
            residual = prob - (path == tuple(tags[positions]))
            emission_grads[positions, path] += residual
            np.add.at(transition_grads, indices, residual)
    assert viterbi(emissions, transitions, lengths).tolist() == best_tags
    actual = likelihood_gradients(emissions, transitions, lengths, tags)
    assert np.allclose(actual[0], emission_grads) and np.allclose(
        actual[1], transition_grads
    )


def test_crf_detects_spans_in_unseen_examples(tagger):
    texts, labeled_spans = zip(*generate_example_rows(per_form=8, seed=1))
    actual = {
        (row, pii_type, start)
        for row, pii_type, start, _ in tagger.tagged_spans(pa.array(texts))
    }
    expected = {
        (row, *span[:2]) for row, spans in enumerate(labeled_spans) for span in spans
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_crf_detects_pii_missed_by_patterns(documents, tagger):
    cases = {
        "Ask Dr. Jane Roe, 12 Elm Street, now": "Ask Dr. [NAME], [ADDRESS], now",
        "on (555) 010-0199.": "on [PHONE].",
        "🙂 000-12-3456\njo [at] example [dot] org": "🙂 [SSN]\n[EMAIL]",
        "zoë.roe@example.com, a@example.com;10.0.0.1": "[EMAIL], [EMAIL];[IP]",
        "so +1 (555) 010-0199 4111111111111111 ends": "so [PHONE] [CARD] ends",
        "Version 2.0 of 2024-05-01 cost 4111111111111112 in New York, 1.2.3.456": None,
    }
    redacted_df = redact(documents(enumerate(cases)), tagger)
    assert_rows(
        redacted_df,
        *collect_rows(
            documents(enumerate(redacted or raw for raw, redacted in cases.items()))
        ),
    )


def test_pii_detection_handles_edge_case_rows(spark, documents, tagger):
    clean_rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a" * 300_000 + " @", "1" * 300_000 + ".1.1.1"])
    )
    docs_df = documents(
        [*clean_rows, *[(20, "é " * 30_000 + "a@b.org")] * 2, (None, "a@b.org")]
    )
    assert_rows(
        find_personal_data(docs_df, tagger).selectExpr("doc_id", "inline_outer(spans)"),
        *[(doc_id, None, None, None, None) for doc_id, _ in clean_rows],
        *[(20, "email", 60_000, 60_007, True)] * 2,
        (None, "email", 0, 7, True),
    )
    untrained_tagger = fit_span_tagger(labelled_examples(spark).limit(0))
    redacted_df = redact(documents([(1, None), (2, "a@b.org")]), untrained_tagger)
    assert_rows(redacted_df.select("text"), (None,), ("[EMAIL]",))
    assert find_personal_data(documents([]), tagger).isEmpty()


def test_query_returns_all_pattern_spans_with_few_false_positives(spark, medium_data):
    texts = dict(
        collect_rows(
            queries.read_table(spark, medium_data, "documents")["doc_id", "text"]
        )
    )
    rows = queries.personal_data_spans(spark, medium_data).collect()
    false_positives = 0
    for row in rows:
        spans = sorted(find_expected_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans and not spans)
    assert len(rows) == len(texts) and false_positives <= 0.002 * len(texts)
