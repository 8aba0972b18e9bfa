"""Stateful event-time operators. State is stored in the flow's checkpoint."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_window(
    events_df: DataFrame,
    time_col: str,
    window_duration: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    slide_duration: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Aggregate by `keys` over tumbling or sliding windows aligned to midnight UTC.

    `lateness` sets the watermark delay. Once the watermark passes a window's end, late events are
    dropped, its state is evicted, and append mode emits it once. Without it, late events are kept.
    """
    events_df = events_df.filter(F.isnotnull(time_col))
    if lateness:
        events_df = events_df.withWatermark(time_col, lateness)
    aggregated_df = events_df.groupBy(
        F.window(time_col, window_duration, slide_duration), *keys
    ).agg(*aggregates)
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return aggregated_df.select(*bounds, *aggregated_df.columns[1:])


def _deduplicate_stream(events_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped_df = events_df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    distinct_df = timestamped_df.groupBy(*events_df.columns).agg(
        is_new.alias("_is_new")
    )
    return distinct_df.filter("_is_new").drop("_is_new")


def deduplicate_within_watermark(
    events_df: DataFrame, time_col: str, lateness: str
) -> DataFrame:
    """Deduplicate events with a watermark delay of `lateness`. Requires update mode.

    Events older than the watermark are dropped, and state older than the watermark is evicted.
    """
    return _deduplicate_stream(events_df.withWatermark(time_col, lateness))


def deduplicate_by_content(events_df: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate events without a watermark, so late events are kept. Requires update mode.

    Only a hash of `content_col` is stored in state, and the column is dropped from the output.
    """
    hashed_df = events_df.withColumn(content_col, F.unhex(F.sha2(content_col, 256)))
    return _deduplicate_stream(hashed_df).drop(content_col)
