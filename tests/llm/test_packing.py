import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import packing, queries
from ledgerlake.llm.vocabularies import get_tokenizer_path
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_syllable_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return queries.byte_bpe_encoder()


@given(st.lists(st.integers(1, 20)))
def test_place_selects_best_fit_window(lengths):
    windows = packing.OpenWindows(20)
    fill_levels = defaultdict(int)
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fill_levels.values() if fill + length <= 20), default=0
        )
        window, offset = windows.place(length)
        assert offset == fill_levels[window] == best_fill
        fill_levels[window] += length


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" \t\n\x1c\x85 'stA1.é"))
def test_fast_encoder_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_packing_is_lossless_and_contiguous(documents, encoder, ids_of):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_syllable_text(rng, rng.randrange(90)) for _ in range(300)),
    ]
    pieces = packing.pack_documents(
        documents(enumerate(texts)), encoder, capacity=48
    ).collect()
    tokens_by_doc = defaultdict(list)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.length == min(48, piece.doc_tokens - piece.start)
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 0] for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 48 and sum(
        seq_lengths.values()
    ) > 0.99 * 48 * len(seq_lengths)


def test_shards_have_disjoint_sequences_and_ignore_input_partitioning(
    documents, encoder
):
    rng = random.Random(2)
    docs_df = documents(
        (doc_id, generate_syllable_text(rng, doc_id % 9)) for doc_id in range(200)
    )
    original_rows, repartitioned_rows = (
        collect_rows(
            packing.pack_pieces(packing.split_documents(df, encoder, 16), 5, 16)
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sorted(original_rows) == sorted(repartitioned_rows)
    assert len({piece[-2:] for piece in original_rows}) == len(original_rows)


def test_packs_duplicate_and_null_id_rows_separately(documents, encoder):
    docs_df = documents([(1, "a"), (1, "a"), (None, "a"), (2, None)])
    packed_df = packing.pack_documents(docs_df, encoder).select(
        "doc_id", "length", "offset"
    )
    assert_rows(packed_df, (None, 2, 0), (1, 2, 2), (1, 2, 4), (2, 1, 6))
    assert packing.pack_documents(documents([]), encoder).isEmpty()


def test_sequences_are_padded_unless_length_is_power_of_two(documents, encoder, ids_of):
    packed_df = packing.pack_documents(
        documents([(1, "a b c"), (2, "a b c d")]), encoder, capacity=6
    )
    assert_rows(
        packing.assemble_sequences(packed_df, capacity=6).select(
            "n_tokens", "token_ids"
        ),
        (4, np.array([*ids_of("a b c"), 0], "<u4").tobytes()),
        (5, np.array([*ids_of("a b c d"), 0, 0], "<u4").tobytes()),
    )


def test_query_checksums_token_ids_of_every_piece(spark, small_data, ids_of):
    docs_df = queries.read_table(spark, small_data, "documents")
    expected = []
    for doc_id, text in collect_rows(docs_df["doc_id", "text"]):
        token_ids = np.array([*ids_of(text), 0], "<u4")
        for start in range(0, len(token_ids), 1024):
            piece = token_ids[start : start + 1024]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(token_ids))
            )
    assert_rows(
        queries.packed_pieces(spark, small_data).drop("sequence_id", "offset"),
        *expected
    )
