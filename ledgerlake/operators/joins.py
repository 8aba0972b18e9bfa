"""Joins between large, skewed fact tables and dimensions with one row per join key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ledgerlake.operators.skew import (
    SALT,
    fits_broadcast,
    find_hot_keys_and_total,
    salt_count,
    salt_count_from_hot_keys,
    sort_partition_count,
    with_salt,
)

# Spark pushes longer IN lists down to Parquet as a min/max range.
_MAX_IN_LIST_KEYS = 10


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def prepare_for_skew_join(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make a join with `dimension` eligible for adaptive query execution (AQE) skew handling.

    Spark splits a skewed join partition only if both sides read directly from a shuffle. A
    dimension just aggregated or deduplicated on the join key would skip its shuffle, sending all
    facts for a hot key to one task. Wrapping the keys in no-op expressions prevents that.
    """
    return dimension.withColumns({key: F.greatest(key, key) for key in keys})


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str | None = None,
    counts: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join facts to a dimension with one row per key, using an inner, left, semi or anti join.

    Spark broadcasts the dimension if it is small enough. Otherwise both sides are shuffled and
    AQE splits oversized partitions. If a `row_id` column distinguishing fact rows is given, it is
    also used to salt hot keys (including null), and only their dimension rows are replicated.
    Detecting hot keys scans the fact keys, unless `counts` provides `KEY_ROWS` for each key.
    With `sized`, that scan also sets the partition count for the sort, which suits narrow rows.
    """
    should_check_skew = row_id is not None and not fits_broadcast(dimension)
    num_salts = num_partitions = None
    # Mismatched key types are cast for the join, which would shuffle the facts a second time.
    if (
        should_check_skew
        and sized
        and facts.select(*keys).dtypes == dimension.select(*keys).dtypes
    ):
        hot_key_counts, total_rows = find_hot_keys_and_total(facts, keys, counts)
        num_salts, num_partitions = salt_count_from_hot_keys(
            facts, keys, hot_key_counts
        ), sort_partition_count(facts.sparkSession, total_rows)
    elif should_check_skew:
        num_salts = salt_count(facts, keys, counts)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (left.repartition(num_partitions, *on) if num_partitions else left).join(
            right, on, how
        )

    if num_salts is None:
        return join(facts, prepare_for_skew_join(dimension, keys), list(keys))
    salted_dim = dimension.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(with_salt(facts, row_id, num_salts), salted_dim, [*keys, SALT]).drop(
        SALT
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: str | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join one star-schema dimension, setting `key` to null for unmatched facts."""
    flagged_dim = dimension.withColumn("_found", F.lit(True))
    joined_df = lookup(
        facts, flagged_dim, [key], row_id=row_id, counts=counts, sized=True
    )
    return joined_df.withColumn(key, F.when(F.col("_found"), F.col(key))).drop("_found")


def build_pruning_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet data skipping that matches every non-null key in `df`.

    Uses an IN list when there are few keys and a min/max range otherwise.
    """
    if not isinstance(df.schema[key].dataType, IntegralType | StringType):
        return F.lit(True)
    key_values = [
        value for (value,) in df.select(key).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return F.col(key).isin(key_values)
    return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each one's key in `dfs`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
