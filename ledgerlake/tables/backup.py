"""Incremental table backups, stored as independent copies."""

from collections.abc import Sequence

from ledgerlake.operators.changes import diff_snapshots
from ledgerlake.tables.history import diff_versions
from ledgerlake.tables.merge import MergeSpec, upsert
from ledgerlake.tables.table import Table
from ledgerlake.tables.versions import Version

_SOURCE_PROPERTY = "backup.source"
_SOURCE_VERSION_PROPERTY = "backup.source_version"


def back_up(source: Table, backup: Table, keys: Sequence[str]) -> Version:
    """Sync `backup` with `source`, which must have one row per key. The tables share no files.

    Later runs diff only the source files added or removed since the last backup. If that version
    has been purged, or another writer modified the backup, the full snapshots are compared.
    """
    source_version = source.version()
    backup_version = backup.current()
    properties = {
        _SOURCE_PROPERTY: source.path,
        _SOURCE_VERSION_PROPERTY: [
            source_version.number,
            backup_version.number + 1 if backup_version else 0,
        ],
    }
    if backup_version is None:
        return backup.append(source.read(source_version.number), properties)

    synced_source_no, synced_backup_no = backup_version.properties.get(
        _SOURCE_VERSION_PROPERTY, (None, None)
    )
    is_intact = (
        backup_version.properties.get(_SOURCE_PROPERTY) == source.path
        and synced_backup_no == backup_version.number
    )
    if is_intact and synced_source_no == source_version.number:
        return backup_version
    if is_intact and synced_source_no >= source.oldest_readable():
        changes_df = diff_versions(
            source, synced_source_no, source_version.number, keys
        )
    else:
        diff_df = diff_snapshots(
            backup.read(), source.read(source_version.number), keys
        )
        changes_df = diff_df.filter("action != 'unchanged'")
    merge_spec = MergeSpec(keys, delete_when="action = 'removed'", omit=["action"])
    upsert(backup, changes_df, merge_spec, properties)
    return backup.version()
