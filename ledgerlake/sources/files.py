"""Batch and streaming I/O for CSV, JSON, Parquet and ORC files with an explicit schema."""

import json
from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import clone_session
from ledgerlake.storage import Folder

# The URL of the file that a row or line was read from.
SOURCE_FILE = "source_file"

# Micro-batch size limit for stateless streams, which bounds the work lost on failure.
BATCH_BYTES = 256 << 30

# Estimated file open cost when packing files into partitions; about 1,000 small files fill a task.
_SMALL_FILE_BYTES = 128 << 10

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# These options make round trips lossless, preserving surrounding whitespace, quotes, backslashes,
# microseconds, and the difference between null (an unquoted empty field) and empty strings (`""`).
_WRITE_OPTIONS: dict[str, dict[str, Any]] = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
    "json": {"timestampFormat": _TIMESTAMP_FORMAT},
}

# Fail fast if a header or value does not match the schema. Spark reads `""` as null unless
# `nullValue` is overridden, so set it to a sentinel code point that never appears in text.
_READ_OPTIONS: dict[str, dict[str, Any]] = {
    "csv": {
        "header": True,
        "escape": '"',
        "nullValue": "\uffff",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


class MissingSourceError(RuntimeError):
    """Raised when a source directory is missing or contains no files."""


def require_files(spark: SparkSession, source_dirs: Iterable[str]) -> None:
    """Fail before a job starts, listing every source directory that is missing or empty."""
    empty_dirs = [
        folder for folder in source_dirs if not any(Folder(spark, folder).files())
    ]
    if empty_dirs:
        raise MissingSourceError(f"no files in: {', '.join(empty_dirs)}")


def build_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session and tune it so that each task lists and reads many small files.

    By default Spark launches one listing task per explicit path and one read task per 32 files.
    """
    cores = spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": _SMALL_FILE_BYTES,
    }
    return clone_session(spark, overrides)


def _build_read_options(
    file_format: str, line_breaks: bool = False, **overrides: Any
) -> dict[str, Any]:
    # For JSON, `multiLine` would read one record per file and drop all lines but the first.
    multi_line = {"multiLine": line_breaks} if file_format == "csv" else {}
    return {**_READ_OPTIONS.get(file_format, {}), **multi_line, **overrides}


def infer_schema(
    spark: SparkSession, path: str, file_format: str, **options: Any
) -> StructType:
    """Infer the schema of a directory of similarly structured files, at the cost of one scan.

    Digit-only strings are inferred as numbers, so declare the schema where leading zeros matter.
    """
    read_options = _build_read_options(
        file_format, inferSchema=True, mergeSchema=True, **options
    )
    return spark.read.load(path, file_format, **read_options).schema


def read_files(
    spark: SparkSession,
    source: str | Sequence[str],
    file_format: str,
    schema: StructType | str,
    **options: Any,
) -> DataFrame:
    """Read all files under a path, or those with the given URLs, with Spark's reader `options`.

    `line_breaks=True` allows multiline values, but makes CSV files unsplittable across tasks.
    """
    if not isinstance(source, str):
        # Treat the paths as literals rather than glob patterns, as Spark's own file streams do.
        source = list(map(unquote, source))
        options = {"__globPaths__": False, **options}
    return spark.read.load(
        source, file_format, schema, **_build_read_options(file_format, **options)
    )


def read_lines(
    spark: SparkSession, source: str | Sequence[str], **options: Any
) -> DataFrame:
    """Read each non-empty `line` with its `SOURCE_FILE` and input split offset (`block`).

    Strips the byte order mark and any carriage return before a line feed or the end of the file.
    """
    lines_df = read_files(
        spark, source, "text", "value string", lineSep="\n", **options
    ).select(
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("block"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        ),
    )
    return lines_df.filter("line != ''")


def get_first_lines(lines_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate `read_lines` output per file into `first_line`, `first_block` and `aggregates`."""
    indexed_df = lines_df.withColumn(
        "position", F.struct("block", F.monotonically_increasing_id())
    )
    # On its own, `min_by` over strings would sort all lines. `collect_set` forces hash aggregation,
    # and the filter stops the optimizer from pruning it when the caller ignores `first_block`.
    first_lines_df = indexed_df.groupBy(SOURCE_FILE).agg(
        F.min_by("line", "position").alias("first_line"),
        F.array_min(F.collect_set("block")).alias("first_block"),
        *aggregates,
    )
    return first_lines_df.filter("first_block >= 0")


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: Any,
) -> DataFrame:
    """Like `read_files`, but stream each file once. `path` may be a single file."""
    if Folder(spark, path).is_file():
        # A file stream requires a directory or a glob, so build a glob that matches only this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    # By default Spark ignores new files dated more than a week before the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.load(
        path, file_format, schema, **_build_read_options(file_format, **options)
    )


def stream_file_urls(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Stream each file's URL once as `SOURCE_FILE`, for files without a fixed schema."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = stream_files(spark, folder, "binaryFile", schema, **options)
    return files_df.select(F.col("_metadata.file_path").alias(SOURCE_FILE))


def get_input_file_urls(df: DataFrame) -> list[str]:
    """Return the URLs of a DataFrame's input files, including empty ones, fetched in one call."""
    object_mapper = getattr(
        df.sparkSession._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
    )()
    urls = json.loads(object_mapper.writeValueAsString(df._jdf.inputFiles()))
    # A URL without a host is listed as `file:///x`, but appears in row metadata as `file:/x`.
    return [url.replace(":///", ":/", 1) for url in urls]


def collect_file_urls(files_df: DataFrame) -> list[str]:
    """Collect the `SOURCE_FILE` values of a bounded batch, to pass to `read_files`."""
    return [url for (url,) in files_df.select(SOURCE_FILE).collect()]


def export_files(df: DataFrame, folder: str, file_format: str, **options: Any) -> None:
    """Append rows to a directory as files that round-trip losslessly through `read_files`."""
    writer = df.write.format(file_format).mode("append")
    writer.options(**_WRITE_OPTIONS.get(file_format, {})).save(folder, **options)
