"""Score texts with an n-gram language model trained on the corpus itself.

The model is unpruned, so it is as large as the corpus and cannot be broadcast or collected. Texts
are therefore stored as chunks of token ids. Each chunk shuffles its distinct n-grams and their
local training counts to hash buckets, and receives the corpus-wide counts in the same order. From
those it builds the part of the backoff automaton that its texts can reach. A frequent n-gram costs
one entry per chunk, and no task holds more than one chunk or one bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import (
    from_binary,
    counts_to_offsets,
    ragged_range,
    row_sums,
    to_binary,
    to_lists,
)
from ledgerlake.llm.backoff_automaton import BEGIN, END, BackoffAutomaton, Ngrams
from ledgerlake.llm.buckets import bucket_count, sort_by_bucket, pack_buckets
from ledgerlake.llm.documents import select_id_and_text, iter_text_batches
from ledgerlake.llm.stages import stored
from ledgerlake.llm.words import fingerprint_words, rolling_fingerprints, split_words
from ledgerlake.operators.joins import union_labelled
from ledgerlake.storage import temporary_folder

ORDER = 3
CHUNK_BYTES = 6 << 20

# String forms of `BEGIN` and `END`. Words never contain spaces, so these cannot collide with one.
_BOUNDARY_TOKENS = (" begin", " end")


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, CHUNK_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        list_sizes = [batch.num_rows]
        boundary_ids = np.tile([BEGIN, END], batch.num_rows)
        positions = np.repeat(counts_to_offsets(words.counts), 2)[1:-1]
        stream = np.insert(words.codes + len(_BOUNDARY_TOKENS), positions, boundary_ids)
        vocabulary = fingerprint_words(
            pa.concat_arrays([pa.array(_BOUNDARY_TOKENS), words.distinct])
        )
        yield pa.record_batch(
            {
                "doc_ids": to_lists(batch["doc_id"], list_sizes),
                "training": to_lists(batch["training"], list_sizes),
                "stream": to_binary(stream, [len(stream)]),
                "vocabulary": to_binary(vocabulary, [len(vocabulary)]),
                "text_bytes": [batch["text"].nbytes],
            }
        )


class _Chunk:
    """A stored chunk of texts, deserialized into a stream of token ids for n-gram extraction."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.stream = from_binary(row["stream"], np.int32)[0]
        self.lengths = np.diff(np.flatnonzero(self.stream == END), prepend=-1)
        self._vocabulary = from_binary(row["vocabulary"], np.uint64)[0]

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of the n-gram ending at each token (or -1) and the fingerprints by id."""
        if length == 1:
            return self.stream, self._vocabulary
        ends = np.flatnonzero(ragged_range(self.lengths)[1] >= length - 1)
        fingerprints = rolling_fingerprints(
            self._vocabulary[self.stream], ends - length + 1, length
        )
        ngram_ids = np.full(len(self.stream), -1)
        ngram_ids[ends], distinct = pd.factorize(fingerprints)
        return ngram_ids, distinct


def _emit_count_requests(
    length: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        chunk = _Chunk(row)
        ngram_ids, keys = chunk.ngrams(length)
        is_training = np.repeat(
            row["training"].flatten().to_numpy(zero_copy_only=False), chunk.lengths
        )
        counts = np.bincount(
            ngram_ids[is_training & (ngram_ids >= 0)], minlength=len(keys)
        )
        packed = pack_buckets(keys, buckets, keys=keys, counts=counts.astype(np.uint32))
        yield packed.append_column("chunk", pa.repeat(row["chunk"][0], packed.num_rows))


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return corpus-wide counts for each chunk. Only the first row carries the bucket's totals."""
    keys, sizes = from_binary(bucket["keys"], np.uint64)
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, from_binary(bucket["counts"], np.uint32)[0]).astype(
        np.int64
    )
    is_first = np.arange(bucket.num_rows) == 0
    return pa.table(
        {
            "chunk": bucket["chunk"],
            "bucket": bucket["bucket"],
            "counts": to_binary(totals[codes], sizes),
            "occurrences": is_first * totals.sum(),
            "different": is_first * np.count_nonzero(totals),
        }
    )


def _count_corpus_ngrams(chunks: DataFrame, length: int, buckets: int) -> DataFrame:
    requests = chunks.drop("doc_ids").mapInArrow(
        partial(_emit_count_requests, length, buckets),
        "bucket bigint, keys binary, counts binary, chunk bigint",
    )
    schema = "chunk bigint, bucket bigint, counts binary, occurrences bigint, different bigint"
    return requests.groupBy("bucket").applyInArrow(_aggregate_bucket_counts, schema)


def _reachable_ngrams(
    chunk: _Chunk, corpus_counts: pa.Table, order: int, buckets: int
) -> list[Ngrams]:
    levels, prev_ids = [], np.zeros_like(chunk.stream)
    for length in range(1, order + 1):
        ngram_ids, keys = chunk.ngrams(length)
        rows = corpus_counts.filter(pc.equal(corpus_counts["length"], length)).sort_by(
            "bucket"
        )
        counts = np.empty(len(keys), np.int64)
        ends = np.empty(len(keys), np.int64)
        counts[sort_by_bucket(keys, buckets)[0]] = from_binary(
            rows["counts"], np.int64
        )[0]
        ends[ngram_ids[ngram_ids >= 0]] = np.flatnonzero(ngram_ids >= 0)
        levels.append(
            Ngrams(counts, chunk.stream[ends], prev_ids[ends - 1], prev_ids[ends])
        )
        prev_ids = ngram_ids
    return levels


def _score_chunk(
    order: int, buckets: int, total: int, row: pa.Table, corpus_counts: pa.Table
) -> pa.Table:
    chunk = _Chunk(row)
    unigrams, *higher_orders = _reachable_ngrams(chunk, corpus_counts, order, buckets)
    scores = BackoffAutomaton(unigrams.counts, higher_orders, total).log_probabilities(
        chunk.stream
    )
    counts = unigrams.counts[chunk.stream[chunk.stream != BEGIN]]
    n_tokens = chunk.lengths - 1
    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "n_tokens": n_tokens,
            "n_known": row_sums(counts > 0, n_tokens),
            "base_score": row_sums(np.log10((counts + 1) / total), n_tokens),
            "score": row_sums(scores, chunk.lengths),
        }
    )


def score_texts(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """Train a model of the given `order` on the rows where `training` is true and score all rows.

    Tokens are the ASCII-lowercased words followed by one `END` token. Returns `doc_id`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, and two log10 probabilities: `base_score`
    from add-one smoothed unigrams and `score` from the full model. N-grams are identified by 64-bit
    fingerprints.

    A null text is treated as empty and has only the `END` token. Each row is counted and scored
    separately, even if its id is null or duplicated. With no training rows, every token is out of
    vocabulary and all scores are 0. Empty input returns no rows. Texts are never truncated, and
    other columns are ignored.
    """
    if order < 1:
        raise ValueError("a model needs an order of at least 1")
    encoded = select_id_and_text(
        docs, F.coalesce(training, F.lit(False)).alias("training")
    ).mapInArrow(
        _encode,
        """
        doc_ids array<bigint>, training array<boolean>, stream binary, vocabulary binary,
        text_bytes bigint
        """,
    )
    with temporary_folder(docs.sparkSession) as folder:
        # Materialize the chunk ids so that a task retry cannot reassign them.
        chunks = stored(
            encoded.withColumn("chunk", F.monotonically_increasing_id()), folder
        )
        training_count = F.sum(F.size(F.array_remove("training", False)))
        n_bytes, n_train_docs = (
            chunks.agg(F.sum("text_bytes"), training_count).fillna(0).first()
        )
        buckets = bucket_count(n_bytes)
        counts_by_length = {
            length: stored(_count_corpus_ngrams(chunks, length, buckets), folder)
            for length in range(1, order + 1)
        }
        unigram_totals = counts_by_length[1].agg(
            F.sum("occurrences"), F.sum("different")
        )
        occurrences, vocab_size = unigram_totals.fillna(0).first()
        # `BEGIN` only provides context and does not count as a token.
        n_train_tokens = occurrences - n_train_docs
        total = n_train_tokens + vocab_size - min(n_train_docs, 1) + 1
        counts = union_labelled("length", counts_by_length).select(
            "chunk", "length", "bucket", "counts"
        )
        scores = (
            chunks.groupBy("chunk")
            .cogroup(counts.groupBy("chunk"))
            .applyInArrow(
                lambda row, corpus_counts: _score_chunk(
                    order, buckets, total, row, corpus_counts
                ),
                "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
            )
        )
        train_tokens = F.lit(n_train_tokens).cast("bigint").alias("train_tokens")
        return stored(scores).select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )
