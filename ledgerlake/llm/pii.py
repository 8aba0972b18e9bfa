"""PII detection and redaction using a conditional random field (CRF) over word shapes.

Regex rules detect PII with a fixed format. The CRF tags each line as a sequence of word shapes and
adds what the rules miss: national phone numbers, obfuscated email addresses, card numbers adjacent
to other digits, social security numbers, names with titles and street addresses.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import (
    from_binary,
    counts_to_offsets,
    ragged_range,
    run_bounds,
)
from ledgerlake.llm.crf import likelihood_gradients, viterbi
from ledgerlake.llm.documents import apply_text_udf, sanitize_text
from ledgerlake.llm.pii_rules import (
    RULE_KINDS,
    PREFILTER_PATTERN,
    is_plausible,
    find_rule_spans,
)
from ledgerlake.llm.training import Adam, Weights
from ledgerlake.llm.word_shapes import features_of, word_types
from ledgerlake.llm.words import PUNCTUATION, WHITE_SPACE, split_words

# Relative positions of the context words whose shapes are used to tag a word.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

# L2 regularization strength (Gaussian prior), applied to every parameter.
_PRIOR = 0.2

# (kind, start, end, by_rule), where by_rule is True if a regex rule found the span.
_Span = tuple[str, int, int, bool]
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)


class _LineSequences:
    """A batch of texts as one word sequence per line, with the word types in each context window."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self._data, text_lengths = from_binary(texts, np.uint8)
        self._text_starts = counts_to_offsets(text_lengths)
        line_bounds = np.union1d(
            np.flatnonzero(self._data == ord("\n")), self._text_starts
        )
        self.lengths = np.diff(np.searchsorted(self._words.starts, line_bounds))
        self.types, type_ids = word_types(self._words.distinct)
        # Pad both ends of each line with a dedicated type that has no features.
        padding = max(_CONTEXT_OFFSETS)
        positions = np.arange(len(self._words.codes)) + padding * (
            ragged_range(self.lengths)[0] + 1
        )
        padded = np.full(
            len(positions) + padding * (len(self.lengths) + 1), len(self.types)
        )
        padded[positions] = type_ids[self._words.codes]
        self.neighbours = [padded[positions + offset] for offset in _CONTEXT_OFFSETS]

    def feature_numbers(self, vocab: Mapping[str, int]) -> np.ndarray:
        """Return the feature ids of each word type. Unknown features map to `len(vocab)`."""
        feature_ids = [
            [vocab.get(name, len(vocab)) for name in features_of(t)] for t in self.types
        ]
        return np.array([*feature_ids, [len(vocab)] * len(features_of("   "))])

    def emissions(self, weights: Weights, feature_ids: np.ndarray) -> np.ndarray:
        type_scores = weights["features"][:, feature_ids].sum(axis=2)
        return sum(
            table.take(types, axis=0)
            for table, types in zip(type_scores, self.neighbours)
        )

    def locate(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each given word's row index and its start and end offsets in code points."""
        words = self._words
        continuation_bytes = np.flatnonzero(self._data >> 6 == 0b10)
        rows = (
            np.searchsorted(self._text_starts, words.starts[word_indices], side="right")
            - 1
        )
        text_starts, starts = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (self._text_starts[rows], words.starts[word_indices])
        )
        lengths = pc.utf8_length(
            words.distinct.take(words.codes[word_indices])
        ).to_numpy()
        return rows, starts - text_starts, starts - text_starts + lengths


def _trim_span(text: str, kind: str, start: int, end: int) -> tuple[int, int]:
    """Trim surrounding punctuation and whitespace, keeping a phone number's leading `+` or `(`."""
    strip_chars = PUNCTUATION + WHITE_SPACE
    span_text = text[start:end].rstrip(strip_chars)
    prefix_chars = ("+(" if ")" in span_text else "+") if kind == "phone" else ""
    trimmed = span_text.lstrip("".join(set(strip_chars) - set(prefix_chars)))
    return start + len(span_text) - len(trimmed), start + len(span_text)


def _combine_spans(
    text: str, crf_spans: Iterable[tuple[str, int, int]]
) -> Iterator[_Span]:
    """Yield all rule spans, then the valid CRF spans that cover an additional letter or digit."""
    rule_mask = np.zeros(len(text), bool)
    for kind, start, end in find_rule_spans(text):
        rule_mask[start:end] = True
        yield kind, start, end, True
    for kind, *bounds in crf_spans:
        start, end = _trim_span(text, kind, *bounds)
        new_chars = compress(text[start:end], ~rule_mask[start:end])
        if any(map(str.isalnum, new_chars)) and is_plausible(kind, text[start:end]):
            yield kind, start, end, False


def _redact_text(text: str, spans: Iterable[_Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger with BIO tags: 0 is outside, 2k + 1 begins kind k, and 2k + 2 continues it."""

    kinds: Sequence[str]
    features: Mapping[str, int]
    weights: Weights

    def tagged_spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return (row index, kind, start, end) for each span found by Viterbi decoding."""
        lines = _LineSequences(texts)
        emissions = lines.emissions(self.weights, lines.feature_numbers(self.features))
        tags = viterbi(emissions, self.weights["transitions"], lines.lengths)
        kinds = (tags + 1) // 2
        is_start = (tags % 2 == 1) | (np.diff(kinds, prepend=0) != 0)
        is_start[counts_to_offsets(lines.lengths)[:-1][lines.lengths > 0]] = True
        bounds = run_bounds(np.cumsum(is_start))
        is_span = kinds[bounds[:-1]] > 0
        first_idx = bounds[:-1][is_span]
        last_idx = bounds[1:][is_span] - 1
        rows, starts, ends = (
            arr.tolist() for arr in lines.locate(np.append(first_idx, last_idx))
        )
        kind_names = [self.kinds[kind - 1] for kind in kinds[first_idx]]
        return zip(rows, kind_names, starts, ends[len(first_idx) :])

    def _spans(self, texts: pa.Array) -> Iterator[tuple[int, str, list[_Span]]]:
        """Yield (row index, text, sorted spans) for each text that may contain PII."""
        crf_spans = defaultdict(list)
        for row, *span in self.tagged_spans(texts):
            crf_spans[row].append(span)
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist()
        for row in sorted({*candidate_rows, *crf_spans}):
            text = texts[row].as_py()
            spans = _combine_spans(text, crf_spans[row])
            yield row, text, sorted(
                spans, key=lambda span: (span[1], self.kinds.index(span[0]))
            )

    def find_spans(self, texts: pa.Array) -> pa.ListArray:
        spans_by_row = {row: spans for row, _, spans in self._spans(texts)}
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    def redact_texts(self, texts: pa.Array) -> pa.StringArray:
        """Return the redacted texts, with null for texts that need no redaction."""
        redacted = {
            row: _redact_text(text, spans)
            for row, text, spans in self._spans(texts)
            if spans
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())


def _gold_tags(
    lines: _LineSequences, spans_by_row: Sequence[list], kinds: Sequence[str]
) -> np.ndarray:
    rows, starts, ends = lines.locate(np.arange(lines.lengths.sum()))
    tags = np.zeros(len(rows), np.int64)
    for row, spans in enumerate(spans_by_row):
        words = np.arange(*np.searchsorted(rows, [row, row + 1]))
        for span in spans:
            overlapping = words[
                (ends[words] > span["start"]) & (starts[words] < span["end"])
            ]
            tags[overlapping] = 2 * kinds.index(span["kind"]) + 2
            tags[overlapping[:1]] -= 1
    return tags


def fit_span_tagger(
    labelled: DataFrame,
    max_rows: int = 2_000,
    max_characters: int = 2_000,
    steps: int = 80,
) -> SpanTagger:
    """Train a tagger on `text` and `spans`, an array of `kind`, `start` and `end` in code points.

    Samples up to `max_rows` rows by hash from those no longer than `max_characters`. Null and
    incomplete spans are ignored. With no labelled spans, the tagger returns only rule matches.
    """
    valid_spans = F.expr(
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end)"
    )
    examples = labelled.select(
        sanitize_text().alias("text"), valid_spans.alias("spans")
    )
    short_examples = examples.filter(F.length("text") <= max_characters)
    sample = (
        short_examples.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    )
    spans_by_row = [spans or [] for spans in sample["spans"].to_pylist()]
    labelled_kinds = {span["kind"] for spans in spans_by_row for span in spans}
    kinds = [*RULE_KINDS, *sorted(labelled_kinds - set(RULE_KINDS))]

    lines = _LineSequences(sample["text"])
    feature_names = sorted(
        {name for word_type in lines.types for name in features_of(word_type)}
    )
    features = {name: index for index, name in enumerate(feature_names)}
    feature_ids = lines.feature_numbers(features)
    tags = _gold_tags(lines, spans_by_row, kinds)
    tag_count = 2 * len(kinds) + 1
    weights = {
        "features": np.zeros(
            (len(_CONTEXT_OFFSETS), len(features) + 1, tag_count), np.float32
        ),
        "transitions": np.zeros((tag_count, tag_count), np.float32),
    }
    # Early gradients are much larger than later ones, so slow moment decay would stall training.
    optimizer = Adam(weights, rate=0.2, steps=steps, memory=0.85)
    for _ in range(steps):
        grad_emissions, grad_transitions = likelihood_gradients(
            lines.emissions(weights, feature_ids),
            weights["transitions"],
            lines.lengths,
            tags,
        )
        grad_features = np.zeros_like(weights["features"])
        for grad_offset, types in zip(grad_features, lines.neighbours):
            grad_types = [
                np.bincount(types, col, len(feature_ids)) for col in grad_emissions.T
            ]
            np.add.at(grad_offset, feature_ids, np.float32(grad_types).T[:, None])
        grad_features[:, len(features)] = 0
        gradients = {"features": grad_features, "transitions": grad_transitions}
        optimizer.step(
            {name: gradients[name] + _PRIOR * weights[name] for name in weights}
        )
    return SpanTagger(kinds, features, weights)


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return `doc_id` and PII `spans` (`kind`, `start`, `end`, `by_rule`) without a shuffle.

    Offsets are in code points, end exclusive. Spans are sorted by start, then kind, and may overlap.
    Null or empty text has no spans. Rows are processed independently, even with null or duplicate
    ids; empty input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
    )
    return docs.select(
        "doc_id", apply_text_udf(tagger.find_spans, return_type).alias("spans")
    )


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged and take the kind of the first.
    Null text stays null.
    """
    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(tagger.redact_texts, "string"), "text")
    )
