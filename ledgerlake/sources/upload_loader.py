"""Load CSV uploads with an inferred schema, or as one string column per header name."""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.csv_fields import field_named
from ledgerlake.session import create_report_df
from ledgerlake.sources.files import (
    SOURCE_FILE,
    get_input_file_urls,
    read_lines,
    build_small_files_session,
    collect_file_urls,
)
from ledgerlake.sources.uploads import (
    collect_column_types,
    infer_types,
    read_upload_lines,
    read_uploads,
    parse_typed_rows,
    filter_well_formed,
)
from ledgerlake.storage import Folder, temporary_folder
from ledgerlake.tables.evolving import DynamicFields, append_fields
from ledgerlake.tables.table import Table

logger = logging.getLogger(__name__)

# Matches Hadoop writer artifacts, and underscore-prefixed partition names that Spark does read.
_NON_DRAFT_PATTERN = re.compile(r"/(_SUCCESS|_temporary|\.[^/]*\.crc|_[^/]*=[^/]*)$")

_LEDGER_SCHEMA = f"{SOURCE_FILE} string, run_no int"
_LEDGER_VERSION_PROPERTY = "uploads.ledger_version"

# Every file in a load appears in its query plan, so larger backlogs are split across commits.
FILES_PER_LOAD = 50_000


def infer_and_store_schema(schema_table: Table, folder: str) -> None:
    """Infer column types from all files in a folder and store them for later runs."""
    schema_table.replace(infer_types(read_upload_lines(schema_table.spark, folder)))


def read_with_stored_schema(schema_table: Table, folder: str) -> DataFrame:
    """Read a folder with the stored schema, flagging rows that do not match it as malformed."""
    return parse_typed_rows(
        read_upload_lines(schema_table.spark, folder),
        collect_column_types(schema_table.read()),
    )


def append_uploads(
    table: Table, file_urls: Sequence[str], properties: Mapping[str, Any]
) -> None:
    """Append the well-formed lines of the given files, each tagged with its `SOURCE_FILE`."""
    with temporary_folder(table.spark) as temp_dir:
        headers_df, lines_df = read_uploads(
            build_small_files_session(table.spark), file_urls, temp_dir
        )
        fields = DynamicFields("header", field_named, announced_by=headers_df)
        append_fields(
            table, filter_well_formed(lines_df), [SOURCE_FILE], fields, properties
        )


def find_skipped_uploads(spark: SparkSession, folder: str) -> list[str]:
    """Log and return the URLs of uploads that are skipped because Spark treats them as hidden.

    Hidden names start with `.`, or start with `_` and contain no `=`. Rename them to load them.
    """
    hidden_urls = Folder(spark, folder).hidden_entries()
    skipped_urls = [url for url in hidden_urls if not _NON_DRAFT_PATTERN.search(url)]
    if skipped_urls:
        logger.warning(
            "%d uploads have hidden names and are skipped: %s",
            len(skipped_urls),
            skipped_urls,
        )
    return skipped_urls


def _find_unclaimed_files(ledger: Table, file_urls: Sequence[str]) -> Sequence[str]:
    """Return URLs missing from the ledger, without broadcasting it. Only indexes are collected."""
    if not ledger.exists():
        return file_urls
    files_df = create_report_df(
        ledger.spark, enumerate(file_urls), f"number int, {SOURCE_FILE} string"
    )
    unclaimed_df = files_df.join(ledger.read().hint("merge"), SOURCE_FILE, "left_anti")
    return [
        file_urls[index] for (index,) in sorted(unclaimed_df.select("number").collect())
    ]


def _claim_files(
    ledger: Table,
    file_urls: Sequence[str],
    run_no: int,
    files_per_commit: int = FILES_PER_LOAD,
) -> int:
    """Record unclaimed files in the ledger and return the number added."""
    new_entries = [(url, run_no) for url in _find_unclaimed_files(ledger, file_urls)]
    if new_entries or not ledger.exists():
        for start in range(0, max(len(new_entries), 1), files_per_commit):
            claim_df = create_report_df(
                ledger.spark,
                new_entries[start : start + files_per_commit],
                _LEDGER_SCHEMA,
            )
            ledger.append(claim_df.hint("rebalance"))
    return len(new_entries)


def _load_claimed_files(table: Table, ledger: Table, existing_urls: set[str]) -> None:
    """Load pending ledger versions. Files deleted since they were claimed are treated as empty."""
    for version in ledger.versions(table.property(_LEDGER_VERSION_PROPERTY, -1) + 1):
        file_urls = existing_urls.intersection(
            collect_file_urls(ledger.scan(version.schema, version.new_folders))
        )
        append_uploads(
            table, sorted(file_urls), {_LEDGER_VERSION_PROPERTY: version.number}
        )


def copy_new_files(
    table: Table, folder: str, run_no: int, files_per_load: int = FILES_PER_LOAD
) -> int:
    """Load new files, identified by path rather than content, and return their count.

    New paths are first claimed in a ledger, and each data commit records the ledger version it
    loaded. The next run completes an interrupted one, so every file is loaded exactly once. Files
    reported by `find_skipped_uploads` are recorded in a separate ledger.
    """
    ledger = table.companion("ledger")
    file_urls = get_input_file_urls(
        read_lines(table.spark, folder, recursiveFileLookup=True)
    )
    claimed_count = _claim_files(ledger, file_urls, run_no, files_per_load)
    _load_claimed_files(table, ledger, set(file_urls))
    if skipped_urls := find_skipped_uploads(table.spark, folder):
        _claim_files(table.companion("skipped"), skipped_urls, run_no)
    return claimed_count


def get_load_history(table: Table) -> DataFrame:
    """Return `run_no` and `rows_loaded` (null if skipped) per file seen by `copy_new_files`."""
    counts_df = (
        table.read().groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows_loaded"))
    )
    ledger = table.companion("ledger")
    skipped_ledger = table.companion("skipped")
    loaded_df = (
        ledger.read().join(counts_df, SOURCE_FILE, "left").fillna({"rows_loaded": 0})
    )
    if not skipped_ledger.exists():
        return loaded_df
    return loaded_df.unionByName(skipped_ledger.read(), allowMissingColumns=True)
