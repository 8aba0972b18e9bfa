"""Bloom filter pre-filtering to separate non-matching rows before a shuffle.

Keys are hashed into a size-bounded table of 64-bit words, which is broadcast. The false positive
rate grows with the number of keys, but there are no false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.skew import key_hash

# Gives a false positive rate of about 1% for up to four million keys.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
_MAX_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], expected_key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may be in `keys_df` and definite non-matches.

    Null is treated as a regular key. Both outputs preserve the input partitioning.
    `expected_key_count` is only used to size the filter.
    """
    hashed = key_hash(df, keys)
    word_count = min(expected_key_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.shiftrightunsigned(hashed, 6 * _BITS_PER_KEY) % word_count
    bit_positions = [
        F.shiftright(hashed, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    ]
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("_word_no")).agg(
        F.bit_or(key_mask).alias("_word")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word_no"), "left")
    may_match = F.col("_word").bitwiseAND(key_mask).eqNullSafe(key_mask)

    def filter_rows(condition: Column) -> DataFrame:
        return probed_df.filter(condition).drop(*bloom_df.columns)

    return filter_rows(may_match), filter_rows(~may_match)
