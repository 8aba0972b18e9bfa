"""Read each CSV export by its own header, since producers may reorder or add columns.

A first pass collects every file's header. Files that share a header are then read together with
a schema in that column order, so values are parsed as strictly as under a fixed schema.
"""

import csv
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlake.session import create_report_df
from ledgerlake.sources.files import (
    SOURCE_FILE,
    get_first_lines,
    get_input_file_urls,
    read_files,
    read_lines,
)


class InvalidExportError(RuntimeError):
    """Raised when a file's header is missing a required column."""


def _build_file_schema(
    header: str, expected_schema: StructType, reserved: Collection[str]
) -> StructType:
    """Build a schema from a header with unique, normalized names; unknown columns are strings."""
    schema = StructType()
    for raw_name in next(csv.reader([header])):
        name = re.sub(r"\W+", "_", raw_name.strip().lower()) or "unnamed"
        while name in schema.names or name in reserved:
            name += "_"
        schema.add(
            name,
            (
                expected_schema[name].dataType
                if name in expected_schema.names
                else StringType()
            ),
        )
    return schema


def _group_files_by_header(
    lines_df: DataFrame, source: str | Sequence[str], expected_header: str
) -> dict[str, str | Sequence[str]]:
    """Map each header to its file URLs, or to `source` if all files have `expected_header`."""
    mismatched_file = F.when(F.col("first_line") != expected_header, F.col(SOURCE_FILE))
    header_groups = get_first_lines(lines_df.filter("block = 0")).groupBy("first_line")
    files_by_header = dict(header_groups.agg(F.collect_list(mismatched_file)).collect())
    if expected_header in files_by_header:
        mismatched_urls = set().union(*files_by_header.values())
        files_by_header[expected_header] = (
            sorted(set(get_input_file_urls(lines_df)) - mismatched_urls)
            if mismatched_urls
            else source
        )
    return files_by_header


def read_exports(
    spark: SparkSession,
    source: str | Sequence[str],
    columns: str,
    required: Collection[str],
    reserved: Collection[str] = (),
    per_scan: Callable[[DataFrame], DataFrame] = lambda df: df,
    line_breaks: bool = False,
    **listing_options: str,
) -> DataFrame:
    """Read CSV exports from a directory or file URLs, with `columns` first, then any extra columns.

    Names are case-insensitive. A missing column is null, or raises an error if it is `required`.
    Extra columns are strings, and duplicate or `reserved` names get a trailing underscore.
    `per_scan` may add columns from `_metadata`, and `listing_options` control which files are read.
    """
    expected_schema = StructType.fromDDL(columns)
    files_by_header = _group_files_by_header(
        read_lines(spark, source, **listing_options),
        source,
        ",".join(expected_schema.names),
    )
    schemas = {
        header: _build_file_schema(header, expected_schema, reserved)
        for header in sorted(files_by_header)
    }
    for header, schema in schemas.items():
        if missing := sorted(set(required) - set(schema.names)):
            raise InvalidExportError(
                f"{files_by_header[header][0]} has no column {', '.join(missing)}"
            )

    def read_file_group(
        files: str | Sequence[str], schema: StructType, header: str
    ) -> DataFrame:
        # Have Spark revalidate the header where possible, in case a file arrived since listing.
        options = {
            "enforceSchema": header.lower() != ",".join(schema.names),
            **listing_options,
        }
        return per_scan(
            read_files(spark, files, "csv", schema, line_breaks=line_breaks, **options)
        )

    exports_df = (
        create_report_df(spark, [], columns)
        if schemas
        else read_file_group([], expected_schema, "")
    )
    for header, schema in schemas.items():
        exports_df = exports_df.unionByName(
            read_file_group(files_by_header[header], schema, header),
            allowMissingColumns=True,
        )
    return exports_df
