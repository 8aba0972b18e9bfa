"""Latest-record deduplication and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies limits of up to 1000 in each task before the shuffle, so a hot key sends only
    `limit` rows per task to the reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `sequence_cols`. Null is treated as a regular key."""
    latest_first = [F.desc(column) for column in sequence_cols]
    return first_per_key(df, keys, latest_first, 1, "_age").drop("_age")


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the global top `limit` rows, moving only those to one partition for numbering."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn(rank_col, row_number)
