"""Tests for the language and toxicity classifiers and training data sampling."""

import random
from collections import Counter
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language, queries, recurrent, toxicity
from ledgerlake.llm.training import Weights, sample_labelled_documents
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_syllable_text,
    generate_labeled_corpus,
)


def assert_gradients(
    params: Weights, gradients: Weights, loss_fn: Callable[[], float]
) -> None:
    """Assert that each gradient matches a finite difference of the loss in a random direction."""
    for name, array in params.items():
        delta = 1e-7 * np.random.default_rng(0).standard_normal(array.shape)
        baseline = loss_fn()
        array += delta
        assert loss_fn() - baseline == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        ), name


def to_float64(weights: Weights) -> Weights:
    return {name: values.astype(np.float64) for name, values in weights.items()}


def test_convolutional_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    weights = to_float64(language.init_weights(rng, 3))
    targets = np.array([0, 2, 1, 1])
    windows = rng.integers(256, size=(4, 128))

    def compute_loss() -> float:
        probabilities = language.ForwardPass(weights, windows).probabilities
        return -np.log(probabilities[range(4), targets]).mean()

    assert_gradients(
        weights, language.ForwardPass(weights, windows).gradients(targets), compute_loss
    )


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    weights = to_float64(recurrent.initial_weights(rng, 5))
    logit_grads = rng.standard_normal(3)
    inputs = rng.standard_normal((7, 3, 5))
    mask = np.arange(7)[:, None] < [7, 4, 1]
    weight_grads, input_grads = recurrent.RecurrentPass(
        weights, inputs, mask
    ).gradients(logit_grads)
    assert_gradients(
        weights | {"inputs": inputs},
        weight_grads | {"inputs": input_grads},
        lambda: recurrent.RecurrentPass(weights, inputs, mask).logits @ logit_grads,
    )


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "lpad(id % 3000, 10) AS text"
    )
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id % 100 = 0, 'rare', 'common') AS label"
    )
    sample = sample_labelled_documents(docs_df, labels_df, max_rows=200, max_bytes=1000)
    assert Counter(sample["label"].to_pylist()) == {"rare": 30, "common": 70}
    assert len(sample["text"].unique()) == 100
    assert sample == sample_labelled_documents(
        docs_df.repartition(3), labels_df, max_rows=200, max_bytes=1000
    )


def test_identifies_dominant_language(documents):
    rng = random.Random(9)
    other_syllables = "szy brz wü ått xe"
    rows = [
        (
            n,
            (
                generate_syllable_text(rng, 30, other_syllables)
                if n % 2
                else generate_syllable_text(rng, 30)
            ),
        )
        for n in range(40)
    ]
    label_col = F.expr(
        "CASE WHEN doc_id < 30 THEN if(doc_id % 2 = 0, 'even', 'odd') END"
    )
    labeled_df = documents(rows).withColumn("lang", label_col)
    model = language.fit_language_identifier(labeled_df, steps=80)
    mixed_text = f"{generate_syllable_text(rng, 5_000)} {generate_syllable_text(rng, 9_000, other_syllables)}"
    docs_df = documents(
        [
            (1, mixed_text),
            (1, mixed_text),
            (None, "kalo mine"),
            (2, None),
            (3, ""),
            (4, "1+2"),
        ]
    )
    assert_rows(
        language.identify_languages(docs_df, model).withColumn(
            "score", F.col("score") > 0.5
        ),
        *[(1, "odd", True)] * 2,
        (None, "even", True),
        *[(doc_id, "und", False) for doc_id in (2, 3, 4)],
    )
    edge_case_df = language.identify_languages(
        documents(enumerate(EDGE_CASE_TEXTS)), model
    )
    assert edge_case_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_TEXTS)
    untrained_model = language.fit_language_identifier(
        documents([]).withColumn("lang", label_col)
    )
    assert_rows(
        language.identify_languages(documents([(1, "kalo")]), untrained_model),
        (1, "und", 0.0),
    )


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "documents")
    eval_df = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert eval_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_detects_toxicity_anywhere_in_long_text(frame, documents):
    rows, labels = generate_labeled_corpus(200)
    labels += [(0, None), (None, 1), labels[1]]
    model = toxicity.fit_toxicity_model(
        documents(rows), frame("doc_id bigint, toxic int", *labels), steps=150
    )
    long_text = generate_syllable_text(random.Random(10), 30_000)
    clean_rows = [(1, long_text), (1, long_text), (2, None), (3, " ")]
    toxic_rows = [
        (4, f"{long_text} GRUMBLEWORT!"),
        (5, f"{long_text} snargfuzzles {long_text}"),
    ]
    toxic_rows.append((None, "snargfuzzle"))
    assert_rows(
        toxicity.drop_toxic(documents(clean_rows + toxic_rows), model),
        *collect_rows(documents(clean_rows)),
    )
    edge_case_df = toxicity.score_toxicity(documents(enumerate(EDGE_CASE_TEXTS)), model)
    assert edge_case_df.filter("score BETWEEN 0 AND 0.3").count() == len(
        EDGE_CASE_TEXTS
    )


def test_single_class_labels_yield_zero_toxicity_score(frame, documents):
    docs_df = documents([(1, "kalo")])
    model = toxicity.fit_toxicity_model(
        docs_df, frame("doc_id bigint, toxic int", (1, 1))
    )
    assert_rows(toxicity.score_toxicity(docs_df, model), (1, 0.0))


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_data
):
    labels_df = queries.read_table(spark, large_data, "labels")
    eval_df = (
        queries.toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(collect_rows(eval_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
