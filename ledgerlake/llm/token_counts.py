"""Count greedy WordPiece tokens in linear time without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in
which each node has a failure link to follow when no edge matches, and failure pops, the tokens
emitted on that transition. Only counts are needed here, so each node stores the number of pops.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.arrays import row_sums
from ledgerlake.llm.documents import apply_text_udf
from ledgerlake.llm.vocabularies import CONTINUATION_PREFIX
from ledgerlake.llm.words import split_words

# Trie roots for word-initial pieces and continuation pieces.
_WORD_START, _INSIDE_WORD = 0, 1


class LongestMatchAutomaton:
    """Matcher for a WordPiece vocabulary whose continuations start with `CONTINUATION_PREFIX`."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                else:
                    self._link(parent, character, node)

    def _insert(self, piece: str) -> int:
        node = _INSIDE_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, parent: int, character: str, node: int) -> None:
        """Set the failure link and pop count of `node` by following its parent's failure links."""
        fallback = self._failure[parent]
        pop_count = self._popped[parent]
        while fallback is not None and character not in self._edges[fallback]:
            fallback, pop_count = (
                self._failure[fallback],
                pop_count + self._popped[fallback],
            )
        if fallback is not None:
            self._failure[node], self._popped[node] = (
                self._edges[fallback][character],
                pop_count,
            )

    def piece_count(self, word: str) -> int:
        """Return the longest-match-first piece count of `word`, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, count = failure_links[node], count + pop_counts[node]
                if node is None:
                    return 0
            node = edges[node][character]
        while node != _INSIDE_WORD:
            node, count = failure_links[node], count + pop_counts[node]
            if node is None:
                return 0
        return count

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(map(self.piece_count, distinct_words), np.int64)[
            words.codes
        ]
        n_unknown = row_sums(piece_counts == 0, words.counts)
        columns = [
            words.counts,
            row_sums(piece_counts, words.counts) + n_unknown,
            n_unknown,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "n_unknown"])


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` per row, in one pass with no shuffle.

    Words are whitespace-delimited and may be of any length. A word that cannot be tokenized
    counts as one unknown token. Null or empty text has no tokens. Each row is counted
    independently, even if its ID is null or duplicated; empty input returns no rows. Texts are
    never truncated, and other columns are ignored.
    """
    automaton = LongestMatchAutomaton(pieces)
    counts = apply_text_udf(
        automaton.count_texts, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
