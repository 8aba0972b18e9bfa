"""Split batches of texts into words and compute 64-bit fingerprints of word n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ledgerlake.llm.arrays import from_binary, counts_to_offsets, mix64, to_binary

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# Leading and trailing punctuation that is not considered part of a word.
PUNCTUATION = string.punctuation + "«»‹›“”„‘’‚¡¿…–—"

# An odd base is invertible modulo 2**64, so the polynomial rolling hash can use prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """A batch's words in order, dictionary-encoded so costly work runs once per `distinct` word.

    Word `i` is `distinct[codes[i]]` and starts at byte offset `starts[i]` in the concatenated
    texts. `counts` holds the word count of each text.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def fingerprints(self) -> np.ndarray:
        return fingerprint_words(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words, defined as maximal runs of characters not in `WHITE_SPACE`."""
    data, lengths = from_binary(texts, np.uint8)
    offsets = counts_to_offsets(lengths)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    after_break = np.append(True, ~is_word_byte)
    before_break = np.append(~is_word_byte, True)
    after_break[offsets] = before_break[offsets] = True
    starts = np.flatnonzero(is_word_byte & after_break[:-1])
    ends = np.flatnonzero(is_word_byte & before_break[1:]) + 1
    encoded = (
        to_binary(data[is_word_byte], ends - starts)
        .view(pa.string())
        .dictionary_encode()
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), starts, counts)


def fingerprint_words(words: pa.StringArray) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def rolling_fingerprints(
    fingerprints: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash each span of `lengths` words from `starts`, in time independent of span length."""
    powers = np.cumprod(np.full(len(fingerprints), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(fingerprints), _INVERSE_HASH_BASE, np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(fingerprints * powers))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
