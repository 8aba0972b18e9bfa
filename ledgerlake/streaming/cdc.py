"""Maintain slowly changing dimensions (SCD) from an out-of-order CDC stream."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import null_as_false
from ledgerlake.operators.changes import DELETED, START_AT, ChangeFeed, history
from ledgerlake.operators.joins import build_pruning_filter, lookup
from ledgerlake.storage import pin, temporary_folder
from ledgerlake.streaming.flows import Flow
from ledgerlake.tables.history import read_unshared_rows
from ledgerlake.tables.merge import MergeSpec, replace_where, upsert
from ledgerlake.tables.table import StagedSegment, Table
from ledgerlake.tables.versions import TableError, Version

_SCD_TYPE_PROPERTY = "scd.type"
_CHANGES_VERSION_PROPERTY = "scd.changes_version"


def _get_scd_type_property(target: Table, scd_type: int) -> dict[str, int]:
    """Return the SCD type table property. Raises if the target exists with a different type."""
    if target.exists() and target.property(_SCD_TYPE_PROPERTY) != scd_type:
        raise TableError(f"{target.path} exists and is not kept as SCD type {scd_type}")
    return {_SCD_TYPE_PROPERTY: scd_type}


def current_state_flow(
    target: Table, name: str, changes: DataFrame, feed: ChangeFeed
) -> Flow:
    """Build an SCD type 1 flow that upserts the latest change for each key.

    Deleted keys remain as tombstones so that a late-arriving older change cannot restore them.
    Read the target with `read_active_rows`.
    """
    scd_property = _get_scd_type_property(target, 1)
    merge_spec = MergeSpec(feed.keys, feed.sequence)

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        upsert(target, batch_df, merge_spec, {**scd_property, **progress})

    return Flow(target, name, feed.essentials(changes), write_batch)


def read_active_rows(target: Table) -> DataFrame:
    """Read an SCD type 1 target, excluding tombstones."""
    return target.read().filter(~F.col(DELETED)).drop(DELETED)


def _redo_from(
    history_df: DataFrame, earliest_df: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Find the start of the last version that began before each changed key's `_earliest` change.

    History before that point is unaffected. Null means the key's entire history must be rebuilt.
    """
    starts_df = lookup(
        history_df.select(*feed.keys, START_AT),
        earliest_df,
        feed.keys,
        "inner",
        START_AT,
    )
    return (
        starts_df.filter(F.col(START_AT) < F.col("_earliest"))
        .unionByName(earliest_df, allowMissingColumns=True)
        .groupBy(*feed.keys)
        .agg(F.min("_earliest").alias("_earliest"), F.max(START_AT).alias("_redo_from"))
    )


def _stage_by_key(
    table: Table, df: DataFrame, feed: ChangeFeed, *secondary_cols: str
) -> StagedSegment:
    """Stage rows range-partitioned by key. `secondary_cols` split hot keys across partitions."""
    return table.stage_ranges(
        df.repartitionByRange(*feed.keys, *secondary_cols), feed.keys
    )


def _update_history(
    target: Table,
    change_log: Table,
    log_version: Version,
    feed: ChangeFeed,
    properties: Mapping[str, Any],
) -> None:
    """Rebuild the part of each key's history that unapplied changes can affect.

    The change log and history are range-partitioned by key. Only ranges with changed keys are read.
    """
    _, new_changes_df = read_unshared_rows(
        change_log, target.property(_CHANGES_VERSION_PROPERTY), log_version.number
    )
    earliest_df = new_changes_df.groupBy(*feed.keys).agg(
        F.min(feed.time).alias("_earliest")
    )
    pruning_filter = build_pruning_filter(new_changes_df, feed.keys[0])

    def is_affected(time_col: str) -> Column:
        return F.isnotnull("_earliest") & ~null_as_false(
            F.col(time_col) < F.col("_redo_from")
        )

    with temporary_folder(target.spark) as temp_dir:
        bounds_df = pin(
            _redo_from(target.read().filter(pruning_filter), earliest_df, feed),
            temp_dir,
        )

        def join_rebuild_bounds(history_df: DataFrame) -> DataFrame:
            return lookup(history_df, bounds_df, feed.keys, row_id=START_AT)

        changes_df = change_log.read(log_version.number).filter(pruning_filter)
        joined_df = lookup(changes_df, bounds_df, feed.keys, row_id=feed.sequence[-1])
        rebuilt_df = history(
            pin(joined_df.filter(is_affected(feed.time)), temp_dir), feed
        )
        segment = _stage_by_key(target, rebuilt_df, feed, START_AT)
        should_replace = is_affected(START_AT)
        replace_where(
            target,
            segment,
            feed.keys,
            pruning_filter,
            join_rebuild_bounds,
            should_replace,
            properties,
        )


def history_flow(
    target: Table, name: str, changes: DataFrame, feed: ChangeFeed
) -> Flow:
    """Build an SCD type 2 flow that keeps every version of each key with its validity period.

    A late change can split or merge versions, which requires changes that did not create a version
    themselves. All changes are therefore logged in a companion table, from which history is derived.
    """
    scd_property = _get_scd_type_property(target, 2)
    change_log = target.companion("changes")

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        is_logged = progress and all(
            change_log.property(key) == value for key, value in progress.items()
        )
        if not is_logged:
            change_log.append_segment(
                _stage_by_key(change_log, batch_df, feed, *feed.sequence),
                lambda: progress,
            )
        log_version = change_log.version()
        properties = {
            **scd_property,
            **progress,
            _CHANGES_VERSION_PROPERTY: log_version.number,
        }
        if target.exists():
            _update_history(target, change_log, log_version, feed, properties)
        else:
            initial_segment = _stage_by_key(
                target,
                history(change_log.read(log_version.number), feed),
                feed,
                START_AT,
            )
            target.append_segment(initial_segment, lambda: properties)

    return Flow(
        target,
        name,
        feed.essentials(changes).dropna(subset=list(feed.keys)),
        write_batch,
    )


def filter_insert_only_commits(
    changes: DataFrame, commit_col: str, insert_condition: str, row_id: str
) -> DataFrame:
    """Return rows from commits in which every row satisfies the SQL `insert_condition`.

    All rows of a commit must be in `changes`, as they are when a commit arrives in one batch.
    """
    excluded_commits_df = (
        changes.filter(~null_as_false(F.expr(insert_condition)))
        .select(commit_col)
        .distinct()
    )
    return lookup(
        changes.filter(insert_condition),
        excluded_commits_df,
        [commit_col],
        "left_anti",
        row_id,
    )
