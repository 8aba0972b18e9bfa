"""Commands that load a table from uploaded files, another table or a CDC feed."""

from argparse import Namespace
from typing import Any

from ledgerlake.cli.options import add_table_command, changes_table
from ledgerlake.operators.changes import ChangeFeed
from ledgerlake.sources.files import stream_files
from ledgerlake.sources.upload_loader import copy_new_files
from ledgerlake.streaming.cdc import current_state_flow, history_flow
from ledgerlake.streaming.flows import json_fields_flow
from ledgerlake.tables.sync import sync_append, sync_deduped, sync_full
from ledgerlake.tables.table import Table


def _next_version(table: Table) -> int:
    return table.version().number + 1 if table.exists() else 0


@changes_table
def _copy_files(table: Table, options: Namespace) -> None:
    """Append new CSV or JSON files from a folder, adding a string column for each new field."""
    if options.format == "csv":
        copy_new_files(table, options.folder, _next_version(table))
    else:
        lines_df = stream_files(table.spark, options.folder, "text", "payload string")
        json_fields_flow(table, "copy", lines_df, "payload").run()


@changes_table
def _sync_query(table: Table, options: Namespace) -> None:
    """Sync a query result by full refresh, or incrementally by cursor as an append or upsert."""
    source_df = table.spark.sql(options.query)
    if options.key and not options.cursor:
        raise ValueError("--key needs a --cursor that tells a key's rows apart")
    if options.key:
        sync_deduped(
            table, source_df, options.key, options.cursor, _next_version(table)
        )
    elif options.cursor:
        sync_append(table, source_df, options.cursor[0], _next_version(table))
    else:
        sync_full(table, source_df)


@changes_table
def _apply_cdc(table: Table, options: Namespace) -> None:
    """Apply new CDC records from a folder as SCD Type 1 (latest state) or Type 2 (full history)."""
    changes_df = stream_files(
        table.spark, options.folder, options.format, options.schema
    )
    feed = ChangeFeed(
        options.key,
        options.sequence,
        options.values,
        options.delete_when,
        options.tracked,
    )
    flow = history_flow if options.history else current_state_flow
    flow(table, "capture", changes_df, feed).run()


def register(subparsers: Any) -> None:
    copy = add_table_command(subparsers, "copy", _copy_files)
    copy.add_argument("folder")
    copy.add_argument("--format", choices=("csv", "json"), default="csv")

    sync = add_table_command(subparsers, "sync", _sync_query)
    sync.add_argument("query", help="such as: SELECT * FROM shop.public.orders")
    sync.add_argument(
        "--cursor", nargs="+", help="a rising column, then any that break its ties"
    )
    sync.add_argument(
        "--key", nargs="+", help="keep only the latest row for these columns"
    )

    capture = add_table_command(subparsers, "capture", _apply_cdc)
    capture.add_argument("folder")
    capture.add_argument(
        "--format", choices=("csv", "json", "parquet", "orc"), default="parquet"
    )
    capture.add_argument(
        "--schema", required=True, help="such as: id bigint, price double"
    )
    capture.add_argument("--key", nargs="+", required=True)
    capture.add_argument(
        "--sequence", nargs="+", required=True, help="orders a key's changes"
    )
    capture.add_argument(
        "--values", nargs="+", required=True, help="the columns to store"
    )
    capture.add_argument(
        "--delete-when", default="false", help="SQL condition for deletes"
    )
    capture.add_argument("--history", action="store_true", help="keep every version")
    capture.add_argument(
        "--tracked", nargs="+", help="the values whose change opens a version"
    )
