import os
import random
import subprocess
import sys
from unittest import mock

import numpy as np
import pytest
from pyspark import TaskContext, cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm.pii import fit_span_tagger
from ledgerlake.llm.pii_examples import labelled_examples
from ledgerlake.llm.substrings import remove_repeats
from ledgerlake.llm.vocabularies import get_tokenizer_path
from tests.helpers import assert_rows
from tests.llm.corpora import generate_syllable_text, generate_labeled_corpus


@pytest.fixture
def write_corpus(frame, documents, tmp_path):
    def write(rows: list, labels: list, items: list) -> str:
        docs_df = documents(rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        frame("doc_id bigint, toxic int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        frame("item_id bigint, text string", *items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, write_corpus):
    rng, (rows, labels) = random.Random(11), generate_labeled_corpus(120)
    item = generate_syllable_text(rng, 25)
    # The email address is synthetic.
    extra_docs = {
        200: f"{rows[1][1]} su",
        201: f"so {item}",
        202: "to a@example.org",
        203: None,
    }
    data_dir = write_corpus(
        [*rows, rows[2], *extra_docs.items(), (None, "")], labels, [(1, item)]
    )

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    pieces = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in docs_df.collect()
    ]
    clean_docs = {doc_id: text for doc_id, text in rows if not labels[doc_id][1]}
    expected = clean_docs | {202: "to [EMAIL]", 203: "", None: ""}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1]) for doc_id, token_ids in pieces
    } == expected
    assert len(pieces) == len(expected)
    redacted_df = spark.read.parquet(f"{data_dir}/personal_data")
    assert redacted_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_pipeline_handles_empty_tables(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [], [])).isEmpty()


def test_task_retries_do_not_change_results(documents):
    docs_df = documents([(1, "a b c d"), (2, "x b c d")])
    map_in_arrow = type(docs_df).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    with mock.patch.object(type(docs_df), "mapInArrow", flaky_map_in_arrow):
        assert_rows(remove_repeats(docs_df, 3).select("text"), ("a ",), ("x ",))


def test_executors_do_not_require_package_installation(spark, tmp_path):
    tagger = fit_span_tagger(labelled_examples(spark), steps=1)
    script = "import pickle, pyarrow, sys; pickle.load(sys.stdin.buffer)(pyarrow.array(['a 12']))"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tagger.find_spans),
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
