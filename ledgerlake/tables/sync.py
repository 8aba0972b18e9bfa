"""Full and cursor-based incremental syncs from a source table.

The cursor is committed atomically with the rows, so an interrupted sync leaves the target
unchanged and rerunning a completed sync is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ledgerlake.tables.merge import MergeSpec, upsert
from ledgerlake.tables.table import Table

_CURSOR_PROPERTY = "sync.cursor"


def _read_incremental(
    target: Table, source_df: DataFrame, cursor: str
) -> tuple[DataFrame, str | None]:
    """Return the new source rows and the next cursor value, which is None if there are no new rows.

    Both bounds are literals that Spark pushes down to the source. The upper bound defers rows that
    arrive during this sync to the next one.
    """
    data_type = source_df.schema[cursor].dataType
    cursor_col = F.col(cursor)
    is_timestamp = isinstance(data_type, TimestampType)

    def to_literal(value: str) -> Column:
        return (
            F.timestamp_micros(F.lit(int(value)))
            if is_timestamp
            else F.lit(value).cast(data_type)
        )

    last_cursor = target.property(_CURSOR_PROPERTY)
    new_df = (
        source_df
        if last_cursor is None
        else source_df.filter(cursor_col > to_literal(last_cursor))
    )
    max_cursor = F.unix_micros(F.max(cursor)) if is_timestamp else F.max(cursor)
    next_cursor = new_df.agg(max_cursor.cast("string")).first()[0]
    return (
        (new_df, None)
        if next_cursor is None
        else (new_df.filter(cursor_col <= to_literal(next_cursor)), next_cursor)
    )


def sync_full(target: Table, source_df: DataFrame) -> int:
    """Overwrite the target and return its row count. Only this mode propagates source deletes."""
    return target.replace(source_df).rows


def sync_append(target: Table, source_df: DataFrame, cursor: str, sync_no: int) -> int:
    """Append the rows after the stored cursor, tagged with `sync_no`, and return their count."""
    new_df, next_cursor = _read_incremental(
        target, source_df.withColumn("sync_no", F.lit(sync_no)), cursor
    )
    if next_cursor is None:
        target.create_if_absent(new_df.schema)
        return 0
    return target.append(new_df, {_CURSOR_PROPERTY: next_cursor}).metrics["inserted"]


def sync_deduped(
    target: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[str],
    sync_no: int,
) -> int:
    """Incrementally upsert the latest row per key, using the first `sequence` column as the cursor.

    `first_sync` and `last_sync` record which sync inserted a key and which wrote its current row.
    Returns the number of keys written.
    """
    tagged_df = source_df.withColumns(
        {"first_sync": F.lit(sync_no), "last_sync": F.lit(sync_no)}
    )
    new_df, next_cursor = _read_incremental(target, tagged_df, sequence[0])
    if next_cursor is None:
        target.create_if_absent(new_df.schema)
        return 0
    result = upsert(
        target,
        new_df,
        MergeSpec(keys, sequence, keep=["first_sync"]),
        {_CURSOR_PROPERTY: next_cursor},
    )
    return result.inserted + result.updated
