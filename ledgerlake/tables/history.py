"""Table commit history, row-level changes between versions, and purging of expired versions."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame

from ledgerlake.operators.changes import diff_snapshots
from ledgerlake.session import create_report_df
from ledgerlake.steps import run_isolated
from ledgerlake.tables.table import STREAMED_FOLDER, Table
from ledgerlake.tables.versions import REPLACE, RESTORE, Version

# Streams and long queries may still read a version for a while after it was superseded.
SAFE_RETENTION_HOURS = 168
SAFE_RETENTION = timedelta(hours=SAFE_RETENTION_HOURS)

ROW_CHANGE_METRICS = ("inserted", "updated", "deleted")

_HISTORY_SCHEMA = """
    version int, committed_at timestamp, operation string, row_count bigint,
    rows_inserted bigint, rows_updated bigint, rows_deleted bigint, is_current boolean
"""

_PURGE_AUDIT_SCHEMA = """
    version int, listed_in_dry_run boolean, rows_before bigint, readable_after boolean,
    rows_after bigint
"""


def describe_history(table: Table, last: int | None = None) -> DataFrame:
    """Return one row per commit, optionally limited to the `last` N, reading only the commit log.

    A restore is a file-level operation, so its inserted, updated and deleted counts are null.
    """
    latest_version = table.version().number
    rows = []
    for version in table.versions(0 if last is None else latest_version - last + 1):
        default_count = None if version.operation == RESTORE else 0
        change_counts = [
            version.metrics.get(name, default_count) for name in ROW_CHANGE_METRICS
        ]
        commit_info = (
            version.number,
            version.committed_at,
            version.operation,
            version.rows,
        )
        rows.append((*commit_info, *change_counts, version.number == latest_version))
    return create_report_df(table.spark, rows, _HISTORY_SCHEMA)


def read_upserts_between(
    table: Table, from_version: int, to_version: int
) -> DataFrame | None:
    """Read the rows inserted or updated after `from_version`, up to and including `to_version`.

    Only those rows are scanned, even if the table was compacted or rewritten in between. A key
    appears once per commit that wrote it. Returns None if the range includes a replace, a restore
    or a purged version.
    """
    commits = [
        table.version(number) for number in range(from_version + 1, to_version + 1)
    ]
    is_reset = any(commit.operation in (REPLACE, RESTORE) for commit in commits)
    if is_reset or from_version + 1 < table.oldest_readable():
        return None
    folders = [folder for commit in commits for folder in commit.new_folders]
    return table.scan(table.version(to_version).schema, folders)


def _scan_exclusive_folders(
    table: Table, version: Version, other: Version
) -> DataFrame:
    return table.scan(version.schema, version.folders.keys() - other.folders.keys())


def read_unshared_rows(
    table: Table, from_version: int, to_version: int
) -> tuple[DataFrame, DataFrame]:
    """Read the rows of both versions, skipping the folders they share."""
    before = table.readable_version(from_version)
    after = table.readable_version(to_version)
    return _scan_exclusive_folders(table, before, after), _scan_exclusive_folders(
        table, after, before
    )


def diff_versions(
    table: Table, from_version: int, to_version: int, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that were added, changed or removed between two versions."""
    return diff_snapshots(
        *read_unshared_rows(table, from_version, to_version), keys
    ).filter("action != 'unchanged'")


def count_rows_by_version(table: Table) -> dict[int, int]:
    """Count the rows of every unpurged version, which also verifies that its files are readable."""
    version_numbers = range(table.oldest_readable(), table.version().number + 1)
    return run_isolated(
        table.spark, {number: table.read(number).count for number in version_numbers}
    )


@dataclass(frozen=True)
class PurgeResult:
    """Expired versions, and file counts for the folders that only those versions reference.

    The `removed` folders have been deleted. The `listed` folders remain in storage.
    """

    versions: Sequence[int]
    listed: Mapping[str, int]
    removed: Mapping[str, int]

    def __str__(self) -> str:
        return (
            f"{len(self.versions)} versions are beyond retention; of their files, "
            f"{sum(self.removed.values())} were removed and {sum(self.listed.values())} only listed"
        )


def _count_files_by_folder(versions: Iterable[Version]) -> dict[str, int]:
    return {
        folder: size.file_count
        for version in versions
        for folder, size in version.folders.items()
    }


def purge(
    table: Table,
    now: datetime,
    retention: timedelta = SAFE_RETENTION,
    dry_run: bool = True,
    force: bool = False,
) -> PurgeResult:
    """Expire the versions that were superseded more than `retention` ago.

    Expired versions can no longer be read. Folders left unreferenced are deleted immediately if
    this `table` instance wrote them. Folders from earlier runs are never deleted by the library;
    they are listed under `purges/` for storage-level cleanup. Folders that streams read from are
    always retained.
    """
    if retention < SAFE_RETENTION and not force:
        raise ValueError(
            f"a retention under {SAFE_RETENTION} can break readers; pass force=True"
        )
    commits = (
        (v.number, v.committed_at) for v in table.versions(table.oldest_readable())
    )
    superseded = takewhile(lambda pair: pair[1][1] < now - retention, pairwise(commits))
    expired = [number for (number, _), _ in superseded]
    if not expired:
        return PurgeResult([], {}, {})

    oldest_retained = expired[-1] + 1
    referenced = _count_files_by_folder(table.versions(oldest_retained))
    unused = {
        folder: file_count
        for folder, file_count in _count_files_by_folder(
            map(table.version, expired)
        ).items()
        if folder not in referenced and not folder.startswith(STREAMED_FOLDER)
    }
    if dry_run:
        return PurgeResult(expired, unused, {})
    manifest = {"unused_folders": [f"{table.data.path}/{folder}" for folder in unused]}
    table.purges.write_json(f"{oldest_retained:012d}.json", manifest)
    removed = {
        name: unused.pop(name) for name in list(unused) if table.data.remove_own(name)
    }
    return PurgeResult(expired, unused, removed)


def purge_with_audit(
    table: Table, now: datetime, retention: timedelta = SAFE_RETENTION
) -> DataFrame:
    """Run a dry run followed by the purge, and report each version's row count before and after."""
    dry_run_versions = purge(table, now, retention, dry_run=True).versions
    counts_before = count_rows_by_version(table)
    purge(table, now, retention, dry_run=False)
    counts_after = count_rows_by_version(table)
    rows = [
        (
            number,
            number in dry_run_versions,
            count,
            number in counts_after,
            counts_after.get(number),
        )
        for number, count in counts_before.items()
    ]
    return create_report_df(table.spark, rows, _PURGE_AUDIT_SCHEMA)
