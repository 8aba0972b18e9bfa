"""Derive a table's current state and full history from a CDC feed, regardless of arrival order."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import null_as_false
from ledgerlake.operators.latest import latest_per_key
from ledgerlake.operators.slices import SLICE, SortKey, slice_skewed_groups

DELETED = "_deleted"
START_AT = "start_at"
END_AT = "end_at"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a CDC feed in which each row is the full record after a change.

    `sequence` orders a key's changes: its first column is the event time, and any others are
    tiebreakers. `values` lists the payload columns to keep. `delete_when` is a SQL predicate.
    `tracked` lists the value columns whose changes create a new history version (default: all).
    """

    keys: Sequence[str]
    sequence: Sequence[str]
    values: Sequence[str]
    delete_when: str = "false"
    tracked: Sequence[str] | None = None

    def __post_init__(self):
        for name in ("keys", "sequence", "values"):
            columns = getattr(self, name)
            if isinstance(columns, str) or not columns:
                raise TypeError(f"{name} must be a non-empty list of column names")
        unknown = set(self.tracked or ()) - set(self.values)
        if unknown:
            raise ValueError(
                f"tracked columns {sorted(unknown)} are not among the values"
            )

    @property
    def time(self) -> str:
        """The name of the event time column."""
        return self.sequence[0]

    def essentials(self, changes: DataFrame) -> DataFrame:
        """Select the key, value and sequence columns, plus the delete flag."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(
                DELETED, null_as_false(F.expr(self.delete_when))
            )
        return changes.select(*self.keys, *self.values, *self.sequence, DELETED)


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change per key, including deletes, which are flagged in `DELETED`."""
    return latest_per_key(feed.essentials(changes), feed.keys, feed.sequence)


def get_current_state(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the current keys and values, excluding deleted records (SCD type 1)."""
    return (
        get_latest_changes(changes, feed)
        .filter(~F.col(DELETED))
        .select(*feed.keys, *feed.values)
    )


def _merge_adjacent_periods(
    periods: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Merge adjacent periods with the same `_state`, ending each at the start of the next.

    A period that already has an end time is closed and is not merged with the next row. The last
    row of each run is kept, so untracked columns have their latest values.
    """
    window = Window.partitionBy(*partition_keys).orderBy(START_AT)
    state = F.col("_state")
    is_open = F.col(END_AT).isNull()
    merges_with_previous = null_as_false(
        F.lag(F.when(is_open, state)).over(window) == state
    )
    merges_with_next = is_open & null_as_false(F.lead(state).over(window) == state)
    with_boundaries = periods.withColumns(
        {
            "_opened": F.when(~merges_with_previous, F.col(START_AT)),
            "_closes": ~merges_with_next,
            END_AT: F.coalesce(END_AT, F.lead(START_AT).over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        with_boundaries.withColumns(
            {
                START_AT: F.max("_opened").over(running_window),
                "_is_first": F.count("_opened").over(running_window) == 1,
            }
        )
        .filter("_closes")
        .drop("_opened", "_closes")
    )


def history(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return one row per key and version, valid over [`START_AT`, `END_AT`) (SCD type 2).

    Only the last change per key and event time is kept. A delete closes a version without opening
    a new one. To handle skew, a hot key's periods are merged within each slice first. Only a
    slice's first and last periods can cross its boundaries, so only those need a second merge.
    """
    events = feed.essentials(changes).dropna(subset=[feed.time])
    sliced = slice_skewed_groups(events, feed.keys, [SortKey(feed.time)])
    deduplicated = latest_per_key(sliced.rows, [*feed.keys, feed.time], feed.sequence)
    tracked = F.when(~F.col(DELETED), F.struct(*(feed.tracked or feed.values)))
    open_periods = deduplicated.select(
        *feed.keys,
        *feed.values,
        DELETED,
        SLICE,
        F.struct(tracked.alias("tracked")).alias("_state"),
        F.col(feed.time).alias(START_AT),
        F.lit(None).cast(changes.schema[feed.time].dataType).alias(END_AT),
    )
    periods = _merge_adjacent_periods(open_periods, [*feed.keys, SLICE])
    if sliced.has_hot_groups:
        is_boundary = F.col(SLICE).isNotNull() & (
            F.col("_is_first") | F.col(END_AT).isNull()
        )
        merged_boundaries = _merge_adjacent_periods(
            periods.filter(is_boundary), feed.keys
        )
        periods = periods.filter(~is_boundary).unionByName(merged_boundaries)
    return periods.filter(~F.col(DELETED)).select(
        *feed.keys, START_AT, END_AT, *feed.values
    )


def valid_since(versions: DataFrame, cutoff: datetime | int) -> DataFrame:
    """Apply a retention cutoff, keeping the versions that are valid at or after `cutoff`."""
    return versions.filter(F.isnull(END_AT) | (F.col(END_AT) > F.lit(cutoff)))


def valid_at(versions: DataFrame, as_of: datetime | int) -> DataFrame:
    """Return the versions that were valid at `as_of`."""
    return valid_since(versions, as_of).filter(F.col(START_AT) <= F.lit(as_of))


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two snapshots with unique keys, returning one row per key present in either.

    Values come from `after`. `action` is `added`, `removed`, `changed` or `unchanged`. Value
    comparison is null-safe.
    """
    value_columns = [column for column in after.columns if column not in keys]
    old = before.select(*keys, F.struct(*value_columns).alias("_old"))
    new = after.select(*keys, F.struct(*value_columns).alias("_new"))
    action = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(F.col("_old") != F.col("_new"), "changed")
        .otherwise("unchanged")
    )
    return old.join(new, list(keys), "full").select(
        *keys, action.alias("action"), "_new.*"
    )
