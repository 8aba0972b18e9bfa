"""Test table commits, time travel, restore, purge and backups."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from ledgerlake.storage import Folder, pin, shared_root, temporary_folder
from ledgerlake.tables.backup import back_up
from ledgerlake.tables.history import (
    purge_with_audit,
    diff_versions,
    describe_history,
    purge,
    count_rows_by_version,
    read_upserts_between,
)
from ledgerlake.tables.layout import compact
from ledgerlake.tables.merge import MergeSpec, upsert
from ledgerlake.tables.table import Table
from ledgerlake.tables.versions import TableError
from ledgerlake.tables.warehouse import BRONZE, Warehouse
from tests.helpers import assert_rows, at, get_file_sizes

SCHEMA = "key int, price int"
NOW = at("2026-03-08")


@pytest.fixture
def aged(spark, frame, tmp_path) -> Table:
    """Return a table with versions 0 to 2, committed on January 1, February 1 and March 1."""
    commit_times = iter([at("2026-01-01"), at("2026-02-01"), at("2026-03-01")])
    table = Table(spark, str(tmp_path / "aged"), clock=lambda: next(commit_times, NOW))
    table.append(frame(SCHEMA, (1, 10)))
    table.replace(frame(SCHEMA, (1, 11)))
    table.append(frame(SCHEMA, (2, 20)))
    return table


def test_reads_have_snapshot_isolation(table, frame):
    table.append(frame(SCHEMA, (1, 10)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key", "price + 1 AS price"))
    assert_rows(snapshot_df, (1, 10))
    assert_rows(table.read(), (1, 11))


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.append(frame(SCHEMA, (1, 10)))
    price_expr = "if(id = 7, raise_error('no'), 0) AS price"
    failing_df = spark.range(8).selectExpr("int(id) AS key", price_expr)
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows(Table(spark, table.path).read(), (1, 10))


def test_conflicting_concurrent_commit_is_rejected(spark, table, frame):
    base_version = table.append(frame(SCHEMA, (1, 10)))
    Table(spark, table.path).append(frame(SCHEMA, (2, 20)))
    with pytest.raises(TableError, match="another writer"):
        table.commit("REPLACE", base_version, remove=base_version.folders)
    assert_rows(table.read(), (1, 10), (2, 20))


def test_append_allows_new_columns_but_rejects_type_changes(table, frame):
    table.append(frame(SCHEMA, (1, 10)))
    table.append(frame("colour string, key int", ("red", 2)))
    assert_rows(table.read(), (1, 10, None), (2, None, "red"))
    with pytest.raises(TableError, match="price is stored as int"):
        table.append(frame("price string", ("free",)))


def test_time_travel_by_version_and_timestamp(spark, aged):
    table = Table(spark, aged.path)
    assert_rows(table.read(0), (1, 10))
    assert table.version_at(at("2026-02-01")).number == 1
    assert table.version_at(at("2026-01-31 23:59:59")).number == 0
    for missing_version in (-1, 3):
        with pytest.raises(TableError, match="no version"):
            table.read(missing_version)
    with pytest.raises(TableError, match="no version as of"):
        table.version_at(at("2025-12-31"))
    assert table.version().number == 2


def test_restore_commits_new_version(aged):
    aged.restore(0)
    assert_rows(aged.read(), (1, 10))
    assert_rows(aged.read(2), (1, 11), (2, 20))
    assert_rows(
        describe_history(aged, last=2),
        (2, at("2026-03-01"), "APPEND", 2, 1, 0, 0, False),
        (3, NOW, "RESTORE", 1, None, None, None, True),
    )
    assert_rows(
        diff_versions(aged, 2, 3, ["key"]), (1, "changed", 10), (2, "removed", None)
    )


def test_read_upserts_between_excludes_copied_rows(table, frame):
    table.append(frame(SCHEMA, (1, 10), (2, 20), (3, 30)).coalesce(1))
    upsert(table, frame(SCHEMA, (1, 10), (2, 21), (4, 40)), MergeSpec(["key"]))
    compact(table)
    upsert(table, frame(SCHEMA, (2, 22)), MergeSpec(["key"]))
    assert_rows(read_upserts_between(table, 0, 3), (2, 21), (4, 40), (2, 22))
    assert_rows(read_upserts_between(table, 1, 2))
    assert read_upserts_between(table, 0, table.restore(1).number) is None


def test_partially_rewritten_segment_keeps_remaining_ranges_readable(spark, frame):
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(BRONZE, "prices")
    df = spark.range(4, numPartitions=4).selectExpr("int(id) AS key", "0 AS price")
    table.append_segment(table.stage_ranges(df, ["key"]))
    for key in (1, 2):
        upsert(table, frame(SCHEMA, (key, 9)), MergeSpec(["key"]))
    assert_rows(diff_versions(table, 1, 2, ["key"]), (2, "changed", 9))
    assert_rows(diff_versions(table, 2, 1, ["key"]), (2, "changed", 0))
    assert sum(purge(table, at("2999-01-01"), dry_run=False).removed.values()) == 2

    warehouse.create_schemas()
    warehouse.publish(BRONZE, "prices")
    reopened_table = Table(spark, table.path)
    for df in (
        reopened_table.read(),
        spark.table(warehouse.sql_name(BRONZE, "prices")),
    ):
        assert_rows(df, (0, 0), (1, 9), (2, 9), (3, 0))
    version = reopened_table.version()
    file_sizes = get_file_sizes(reopened_table).values()
    assert (version.file_count, version.size_bytes) == (
        len(file_sizes),
        sum(file_sizes),
    )


def test_commit_log_size_does_not_grow_with_file_count(spark, table):
    table.append(spark.range(50, numPartitions=50))
    _, log_size_bytes = table.log.folder.usage("")
    assert table.version().file_count == 50 and log_size_bytes < 1000


def test_purge_with_audit_reports_remaining_row_counts(aged):
    expected = [
        (0, True, 1, False, None),
        (1, False, 1, True, 1),
        (2, False, 2, True, 2),
    ]
    assert_rows(purge_with_audit(aged, NOW), *expected)
    with pytest.raises(TableError, match="has been purged"):
        diff_versions(aged, 0, 2, ["key"])


def test_purge_keeps_versions_active_during_retention_period(aged):
    dry_run_result = purge(aged, NOW)
    assert (dry_run_result.versions, dry_run_result.removed) == ([0], {})
    expired_files = get_file_sizes(aged, aged.version(0))
    assert count_rows_by_version(aged) == {0: 1, 1: 1, 2: 2}

    result = purge(aged, NOW, dry_run=False)
    assert (result.removed, result.listed) == (dry_run_result.listed, {})
    assert sum(result.removed.values()) == len(expired_files) > 0 and not any(
        map(Path.exists, expired_files)
    )
    assert count_rows_by_version(aged) == {1: 1, 2: 2}
    for operation in (aged.read, aged.restore):
        with pytest.raises(TableError, match="has been purged"):
            operation(0)
    assert purge(aged, NOW, dry_run=False).versions == []


def test_purge_keeps_files_referenced_by_later_versions(aged):
    aged.restore(0)
    purge(aged, NOW + timedelta(seconds=1), timedelta(0), dry_run=False, force=True)
    assert count_rows_by_version(aged) == {3: 1}


def test_short_retention_requires_force(aged):
    with pytest.raises(ValueError, match="force"):
        purge(aged, NOW, timedelta(hours=167))


def test_purge_lists_but_does_not_delete_files_from_previous_run(spark, aged):
    result = purge(Table(spark, aged.path), NOW, dry_run=False)
    unused_folders = Folder(spark, f"{aged.path}/purges").read_json(f"{1:012d}.json")[
        "unused_folders"
    ]
    assert result.removed == {} and len(unused_folders) == len(result.listed) > 0
    assert (
        f"0 were removed and {len(get_file_sizes(aged, aged.version(0)))} only listed"
        in str(result)
    )


def test_backup_syncs_independent_copy_of_source(spark, aged, frame, tmp_path):
    backup = Table(spark, str(tmp_path / "backup"))
    back_up(aged, backup, ["key"])
    changes_df = frame(SCHEMA, (1, -1), (3, None))
    upsert(aged, changes_df, MergeSpec(["key"], delete_when="price < 0"))

    incremental_version = back_up(aged, backup, ["key"])
    assert_rows(backup.read(), (2, 20), (3, None))
    assert incremental_version.metrics["source_rows"] == 2
    assert back_up(aged, backup, ["key"]).number == incremental_version.number
    assert all("/backup/" in file for file in backup.read().inputFiles())

    backup.append(frame(SCHEMA, (9, 9)))
    back_up(aged, backup, ["key"])
    assert_rows(backup.read(), (2, 20), (3, None))


def test_cleanup_removes_temporary_folders_but_keeps_unowned_folders(
    spark, frame, tmp_path
):
    with temporary_folder(spark) as folder:
        assert_rows(pin(frame(SCHEMA, (1, 2)), folder), (1, 2))
    assert not Folder(spark, folder).exists()

    (tmp_path / "theirs").mkdir()
    root = Folder(spark, str(tmp_path))
    assert not root.remove_own("theirs")
    assert not root.remove_own(f"{root.new_subfolder()}/../theirs")
    assert (tmp_path / "theirs").exists()


def test_intermediate_results_are_written_to_checkpoint_dir(spark, frame):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in pin(frame(SCHEMA, (1, 2))).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)
