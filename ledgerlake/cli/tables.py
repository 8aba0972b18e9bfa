"""Commands for inspecting a table's version history and running table maintenance."""

from argparse import Namespace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.cli.options import (
    add_table_command,
    changes_table,
    get_table,
    get_warehouse,
)
from ledgerlake.operators.access import AccessPolicy
from ledgerlake.session import create_report_df
from ledgerlake.tables import history, layout, upkeep
from ledgerlake.tables.backup import back_up
from ledgerlake.tables.planner import collect_statistics
from ledgerlake.tables.table import Table, utc_now


def _history(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """List the latest commits of a table."""
    return [history.describe_history(get_table(spark, options), options.rows)]


def _diff(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """List the keys that were added, changed or removed between two versions."""
    table = get_table(spark, options)
    return [history.diff_versions(table, options.earlier, options.later, options.key)]


@changes_table
def _restore(table: Table, options: Namespace) -> None:
    """Restore an earlier version of a table as a new commit."""
    table.restore(options.version)


def _backup(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Sync a table to an independent backup copy."""
    backup_table = Table(spark, options.destination)
    back_up(get_table(spark, options), backup_table, options.key)
    return [history.describe_history(backup_table, last=1)]


@changes_table
def _optimize(table: Table, options: Namespace) -> None:
    """Compact a table's small files, or Z-order or cluster it by the given columns."""
    if options.zorder:
        layout.zorder(table, options.zorder)
    elif options.cluster:
        layout.set_clustering_keys(table, options.cluster)
        layout.cluster(table)
    else:
        layout.compact(table)


def _analyze(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Compute column statistics, store them with the table and expose them to the query planner."""
    warehouse = get_warehouse(spark, options)
    table = warehouse.table(options.layer, options.table)
    upkeep.analyze(table, options.columns, options.exact)
    collect_statistics(warehouse, options.layer, options.table, options.columns)
    return [upkeep.read_statistics(table)]


def _protect(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Attach a row filter and column masks, enforcing user grants on SQL queries by table name."""
    masks = dict(mask.split("=") for mask in options.mask)
    policy = AccessPolicy(options.grants, options.state_column, masks)
    get_warehouse(spark, options).protect(options.layer, options.table, policy)
    return []


def _purge(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """List versions past the retention period, and delete them if --confirm is set."""
    retention = timedelta(hours=options.retain)
    table = get_table(spark, options)
    dry_run = not options.confirm
    result = history.purge(table, utc_now(), retention, dry_run, options.force)
    row = (
        result.versions,
        sum(result.listed.values()),
        sum(result.removed.values()),
        dry_run,
    )
    schema = "versions array<int>, files_listed bigint, files_removed bigint, dry_run boolean"
    return [create_report_df(spark, [row], schema)]


def register(subparsers: Any) -> None:
    add_table_command(subparsers, "history", _history)
    add_table_command(subparsers, "restore", _restore).add_argument("version", type=int)

    diff = add_table_command(subparsers, "diff", _diff)
    diff.add_argument("earlier", type=int)
    diff.add_argument("later", type=int)
    backup = add_table_command(subparsers, "backup", _backup)
    backup.add_argument("destination", help="folder of the copy")
    for parser in (diff, backup):
        parser.add_argument(
            "--key", nargs="+", required=True, help="columns that identify a row"
        )

    optimize = add_table_command(
        subparsers, "optimize", _optimize
    ).add_mutually_exclusive_group()
    optimize.add_argument("--zorder", nargs="+", metavar="COLUMN")
    optimize.add_argument("--cluster", nargs="+", metavar="COLUMN")

    analyze = add_table_command(subparsers, "analyze", _analyze)
    analyze.add_argument("--columns", nargs="+", help="default: all")
    analyze.add_argument(
        "--exact", action="store_true", help="count distinct values exactly"
    )

    protect = add_table_command(subparsers, "protect", _protect)
    protect.add_argument(
        "--grants", required=True, help="their table, such as silver.grants"
    )
    protect.add_argument(
        "--state-column", help="show only rows whose state here is granted"
    )
    protect.add_argument("--mask", nargs="+", default=[], metavar="COLUMN=KIND")

    purge = add_table_command(subparsers, "purge", _purge)
    purge.add_argument(
        "--retain", type=float, default=history.SAFE_RETENTION_HOURS, help="hours"
    )
    purge.add_argument(
        "--confirm", action="store_true", help="without it, this is a dry run"
    )
    purge.add_argument(
        "--force", action="store_true", help="allow an unsafely short retention"
    )
