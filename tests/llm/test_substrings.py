import random
from collections import Counter

import pytest

from ledgerlake.llm import buckets, queries, sql
from ledgerlake.llm.substrings import remove_repeats
from ledgerlake.session import settings
from tests.helpers import assert_rows, get_final_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    run_sql_on_documents,
    split_words,
)


def remove_duplicate_spans(texts: list[str | None], window: int) -> list[list[str]]:
    documents = [split_words(text) for text in texts]
    doc_ngrams = [
        list(zip(*[words[offset:] for offset in range(window)])) for words in documents
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    duplicate_positions = [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in doc_ngrams
    ]
    return [
        [word for position, word in enumerate(words) if position not in positions]
        for words, positions in zip(documents, duplicate_positions)
    ]


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(35, 500), (12, 2), (7, 4), (1, 3000)]
)
def test_remove_repeats_matches_brute_force(documents, monkeypatch, window, vocabulary):
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_BUCKET", 20_000)
    rng, texts = random.Random(window), list(EDGE_CASE_TEXTS)
    for alignment in range(40):
        passage = generate_words(rng, window + alignment % 3 - 1, vocabulary)
        prefix = generate_words(rng, alignment, vocabulary)
        filler = generate_words(rng, 9, vocabulary)
        texts += [
            " ".join(prefix + passage),
            "\n\t".join(filler + passage + prefix[:3]),
        ]
    texts.append(" ".join(generate_words(rng, 50, vocabulary) * 2))
    cleaned = sorted(remove_repeats(documents(enumerate(texts)), window).collect())
    assert [split_words(row.text) for row in cleaned] == remove_duplicate_spans(
        texts, window
    )
    assert [row.n_words for row in cleaned] == [
        len(split_words(text)) for text in texts
    ]
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in cleaned
    )


def test_repeated_spans_are_maximal_and_remaining_whitespace_is_preserved(documents):
    docs_df = documents(
        [(1, "Title\n\na b c d e\nEnd\there"), (2, "b c d e"), (3, "A a b c")]
    )
    first_row, *_ = sorted(remove_repeats(docs_df, 3).collect())
    assert (first_row.repeats, first_row.text) == ([(1, 6)], "Title\n\nEnd\there")


def test_deduplicates_rows_by_doc_id(documents):
    docs_df = documents(
        [(1, "a b c"), (1, "a b c"), (2, "d e"), (2, "f g"), (None, "f g")]
    )
    assert_rows(
        remove_repeats(docs_df, 2).select("doc_id", "text"), (1, "a b c"), (2, "f g")
    )
    assert remove_repeats(documents([])).isEmpty()


def test_query_matches_reference_sql_and_scans_documents_once(spark, small_data):
    docs_table = queries.read_table(spark, small_data, "documents").toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.repeated_passages(spark, small_data)
        assert get_final_plan(result_df).count("FileScan") == 1
    assert_rows(
        result_df,
        *collect_rows(run_sql_on_documents(docs_table, sql.REPEATED_PASSAGES)),
    )
