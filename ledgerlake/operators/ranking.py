"""Exact ranking over groups of any size, including the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.slices import CARRY, SortKey, slice_skewed_groups


def with_rank(
    df: DataFrame,
    rank_col: str,
    sort_keys: Sequence[SortKey],
    group_cols: Sequence[str] = (),
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add a `bigint` rank: 1 plus the number of rows in the group that sort strictly earlier.

    Ties share a rank and leave a gap. End `sort_keys` with a unique column to get consecutive row
    numbers. When adding several ranks, pass the unranked DataFrame as `outline`.
    """
    sliced = slice_skewed_groups(df, group_cols, sort_keys, outline)
    with_offset_df = sliced.with_carry(F.count(F.lit(1)), F.sum)
    rank_offset = F.coalesce(F.col(CARRY).cast("bigint"), F.lit(0))
    rank = rank_offset + F.rank().over(sliced.window())
    return with_offset_df.select(*df.columns, rank.alias(rank_col))
