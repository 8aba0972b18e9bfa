from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from ledgerlake.llm import queries
from ledgerlake.llm.__main__ import main
from ledgerlake.llm.token_counts import LongestMatchAutomaton, count_tokens
from ledgerlake.llm.vocabularies import get_tokenizer_path, load_word_pieces
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

WORD_STRATEGY = st.text("abc", min_size=1, max_size=5)


def count_tokens_greedy(word: str, pieces: set[str]) -> int:
    count, prefix = 0, ""
    while word:
        match_lengths = [
            length for length in range(1, 6) if prefix + word[:length] in pieces
        ]
        if not match_lengths:
            return 0
        word, count, prefix = word[max(match_lengths) :], count + 1, "##"
    return count


@given(
    st.sets(WORD_STRATEGY),
    st.sets(WORD_STRATEGY),
    st.lists(WORD_STRATEGY, min_size=1).map("".join),
)
def test_automaton_count_matches_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    for extra_pieces in (set(), {"a", "b", "c", "##a", "##b"}):
        pieces = (
            initial_pieces
            | {f"##{piece}" for piece in continuation_pieces}
            | extra_pieces
        )
        assert LongestMatchAutomaton(pieces).piece_count(word) == count_tokens_greedy(
            word, pieces
        )


def test_counts_tokens_per_row_for_edge_cases(documents):
    pieces = {"one", "x", "##x", "##xxx", "la", "##te"}
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one late")]
    doc_counts = [
        (doc_id, [count_tokens_greedy(word, pieces) for word in split_words(text)])
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(documents(rows), pieces),
        *[
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
            for doc_id, counts in doc_counts
        ],
    )
    assert count_tokens(documents([]), pieces).isEmpty()


def test_query_matches_wordpiece_tokenizer(spark, small_data):
    pieces = ["[UNK]", *load_word_pieces(get_tokenizer_path("piece_bpe_32k.model"))]
    model = WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    docs = collect_rows(
        queries.read_table(spark, small_data, "documents")["doc_id", "text"]
    )
    assert_rows(
        queries.word_piece_counts(spark, small_data).select("doc_id", "n_tokens"),
        *[
            (doc_id, sum(len(model.tokenize(word)) for word in split_words(text)))
            for doc_id, text in docs
        ],
    )


def test_cli_writes_full_result(spark, small_data, tmp_path):
    main(["word_piece_counts", "--data", small_data, "--output", f"{tmp_path}/counts"])
    expected = collect_rows(queries.word_piece_counts(spark, small_data))
    assert_rows(spark.read.parquet(f"{tmp_path}/counts"), *expected)
