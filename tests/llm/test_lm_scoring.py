import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import buckets, lm_scoring, queries
from ledgerlake.llm.backoff_automaton import backoff_mass
from ledgerlake.llm.lm_scoring import score_texts
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, generate_words, split_words


class ReferenceLanguageModel:
    """Reference n-gram language model that implements the smoothing formula directly."""

    def __init__(self, texts: list[str | None], order: int):
        self.order, self.counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for n in range(1, order + 1):
                self.counts.update(zip(*[tokens[shift:] for shift in range(n)]))
        self.known = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != (" <",)
        ]
        self.total = sum(self.counts[token,] for token in self.known)

    @staticmethod
    def tokens(text: str | None) -> tuple[str, ...]:
        return (" <", *split_words(ascii_lower(text)), " >")

    def probability(self, ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.known) + 1)
        context_count = self.counts[ngram[:-1]]
        mass = backoff_mass(context_count)
        return (self.counts[ngram] + mass * self.probability(ngram[1:])) / (
            context_count + mass
        )

    def figures(self, text: str | None) -> tuple:
        tokens = self.tokens(text)
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.total,
            sum(log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a b c", "b a", ""], order=3)
    for context in [(" <",), ("a", "b"), ("c", "a"), ("new", "new")]:
        probs = [
            model.probability((*context, token)) for token in [*model.known, "unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(documents, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 3_000)
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_BUCKET", 40_000)
    rng = random.Random(order)
    lengths = [20_000, *(rng.randrange(60) for _ in range(150))]
    texts = [
        *EDGE_CASE_TEXTS,
        "W1 w1",
        *(" ".join(generate_words(rng, n, 3 + n % 7 * 30)) for n in lengths),
    ]
    model = ReferenceLanguageModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    scored_rows = score_texts(
        documents(enumerate(texts)), F.col("doc_id") % 3 > 0, order
    ).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        assert row[1:] == pytest.approx(model.figures(texts[row.doc_id]))


def test_duplicate_rows_count_twice_and_empty_training_set_scores_zero(documents):
    docs_df = documents([(1, "a"), (1, "a"), (None, "b")])
    counts_df = score_texts(docs_df, F.col("doc_id") > 0).select(
        "doc_id", "n_known", "train_tokens"
    )
    assert_rows(counts_df, (1, 2, 4), (1, 2, 4), (None, 1, 4))
    assert_rows(
        score_texts(docs_df, F.lit(False)).drop("doc_id"), *[(2, 0, 0, 0.0, 0.0)] * 3
    )
    assert score_texts(documents([]), F.lit(True)).isEmpty()


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    held_out = (
        queries.language_model_scores(spark, medium_data).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.8
