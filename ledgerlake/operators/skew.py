"""Hot key detection and salting for skewed data.

A key is hot if its row count exceeds the per-task limit, regardless of its share of the table.
Counts are aggregated map-side and then by key, so reducer input does not grow with the number of
tasks. Only hot keys are collected to the driver: at most the row count divided by that limit.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.search import lookup_value

SALT = "_salt"

# Column in which callers pass precomputed row counts per key.
KEY_ROWS = "key_rows"

# Session config for the maximum number of rows of a single key per task.
ROWS_PER_TASK_CONF = "spark.ledgerlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Maximum sample size for choosing range boundaries. Spark's range partitioner uses the same cap.
MAX_SAMPLE_ROWS = 1_000_000

# Expected number of sampled rows for a key that is exactly at the per-task limit.
_SAMPLES_PER_TASK = 100


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def sort_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count to sort without spilling, or None if the default is enough."""
    num_partitions = ceil(row_count / get_rows_per_task(spark))
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in `df`, so tables with wider key types hash the same."""
    return F.xxhash64(
        F.lit(0), *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )


def _counts_by_hash(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None
) -> DataFrame:
    hashed = key_hash(df, keys).alias("_hash")
    if counts is None:
        return df.groupBy(hashed).agg(F.count(F.lit(1)).alias(KEY_ROWS))
    return counts.select(hashed, KEY_ROWS)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> dict[int, int]:
    """Map each hot key's `key_hash` to its row count. Null is treated as a regular key.

    Pass `counts`, containing the keys and `KEY_ROWS`, to avoid scanning `df`.
    """
    is_hot = F.col(KEY_ROWS) > get_rows_per_task(df.sparkSession)
    return dict(_counts_by_hash(df, keys, counts).filter(is_hot).collect())


def find_hot_keys_and_total(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> tuple[dict[int, int], int]:
    """Return the `find_hot_keys` result and the total row count from a single pass."""
    hot_key = F.when(
        F.col(KEY_ROWS) > get_rows_per_task(df.sparkSession), F.col("_hash")
    )
    hot_key_counts = dict(
        _counts_by_hash(df, keys, counts).groupBy(hot_key).sum(KEY_ROWS).collect()
    )
    non_hot_row_count = hot_key_counts.pop(None, 0)
    return hot_key_counts, non_hot_row_count + sum(hot_key_counts.values())


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate `counts` for `find_hot_keys` from a sample.

    Avoids a full shuffle of high-cardinality keys.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / get_rows_per_task(df.sparkSession))
    sample_df = df.select(*keys).sample(fraction, seed=0)
    return sample_df.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / fraction).alias(KEY_ROWS)
    )


def sorted_sample(df: DataFrame, row_count: int, sample_size: int) -> list[tuple]:
    """Collect and sort about `sample_size` of the `row_count` rows, which must have no nulls.

    The sample is only used to choose range boundaries.
    """
    fraction = min(1.0, min(sample_size, MAX_SAMPLE_ROWS) / max(row_count, 1))
    columns = df.sample(fraction, seed=0).toArrow().columns
    return sorted(zip(*[column.to_pylist() for column in columns]))


def salt_count_from_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_key_counts: Mapping[int, int]
) -> Column | None:
    """Build the `salt_count` expression from a precomputed `find_hot_keys` result."""
    rows_per_task = get_rows_per_task(df.sparkSession)
    salts_per_key = {
        key: ceil(count / rows_per_task) for key, count in hot_key_counts.items()
    }
    return (
        F.coalesce(lookup_value(key_hash(df, keys), salts_per_key), F.lit(1))
        if salts_per_key
        else None
    )


def salt_count(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> Column | None:
    """Return each key's salt bucket count (1 unless hot), or None if `df` has no hot keys."""
    return salt_count_from_hot_keys(df, keys, find_hot_keys(df, keys, counts))


def with_salt(df: DataFrame, row_id: str, num_salts: Column | None) -> DataFrame:
    """Add a `SALT` in [0, `num_salts`). It is deterministic per row, so task retries are safe."""
    return df.withColumn(
        SALT, F.lit(0) if num_salts is None else F.pmod(F.hash(row_id), num_salts)
    )


def repartition_with_salt(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Repartition by key, salting hot keys to spread them across several partitions."""
    salted_df = with_salt(df, row_id, salt_count(df, keys))
    return salted_df.hint("rebalance", *keys, SALT).drop(SALT)
