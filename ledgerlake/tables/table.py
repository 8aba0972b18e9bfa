"""A versioned Parquet table with atomic commits.

Spark writes each batch of rows to a new folder under `data/`. The folder becomes visible once a
version under `log/` references it. Files are immutable, so old versions stay readable and a failed
job leaves the table unchanged. A table supports one writer process at a time and concurrent readers.

Versions track whole folders. This module never lists, names or tracks individual data files.
"""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerlake.functions.text import safe_folder_name
from ledgerlake.operators.joins import union_all
from ledgerlake.operators.skew import get_rows_per_task
from ledgerlake.session import clone_session
from ledgerlake.steps import run_isolated
from ledgerlake.storage import COMPACT_PARQUET, Folder
from ledgerlake.tables.versions import (
    APPEND,
    REPLACE,
    RESTORE,
    FolderSize,
    TableError,
    Version,
    VersionLog,
)

# Table properties: the clustering keys, whether the data files have different schemas, and the
# access policy.
CLUSTER_KEYS_PROPERTY = "cluster.keys"
MIXED_COLUMNS_PROPERTY = "files.mixed_columns"
ACCESS_POLICY_PROPERTY = "access.policy"

# Partition columns for writes: one subfolder per key range, or one per value.
RANGE, VALUE = "key_range__", "value__"

# Maximum number of key ranges in a shuffled write, regardless of its file count.
_MOST_RANGES = 256

# The folder under `data/` for appends that streaming readers can consume.
STREAMED_FOLDER = "streamed"

# SQL expression for a row's source folder, in the form recorded in the version log.
ROW_FOLDER_EXPR = (
    "regexp_extract(substring_index(_metadata.file_path, '/data/', -1), "
    f"'^({STREAMED_FOLDER}/)?[^/]+(/{RANGE}=[0-9]+)?', 0)"
)


@dataclass(frozen=True)
class StagedSegment:
    """A data folder that has been written but not yet committed."""

    folder: str
    rows: int
    schema: StructType
    has_ranges: bool = False


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def merge_schemas(schema: StructType, incoming: StructType) -> StructType:
    """Add the new columns of `incoming` to `schema`. They read as null in older files."""
    types = {field.name: field.dataType.simpleString() for field in schema}
    for field in incoming:
        if (
            types.get(field.name, field.dataType.simpleString())
            != field.dataType.simpleString()
        ):
            raise TableError(f"column {field.name} is stored as {types[field.name]}")
    new_fields = [
        StructField(f.name, f.dataType) for f in incoming if f.name not in types
    ]
    return StructType([*schema, *new_fields])


class Table:
    """A table stored at `path`, created by its first commit. `clock` supplies commit timestamps."""

    def __init__(
        self, spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.clock = clock
        self.data = Folder(spark, f"{self.path}/data")
        self.log = VersionLog(Folder(spark, f"{self.path}/log"))
        self.purges = Folder(spark, f"{self.path}/purges")
        self._append_lock = threading.Lock()

    def companion(self, name: str) -> "Table":
        """Return an internal table nested under this one, for the state of the writing job."""
        return Table(self.spark, f"{self.path}/{name}", self.clock)

    # Versions

    def current(self) -> Version | None:
        """Return the latest version, or None before the first commit."""
        return self.log.latest()

    def exists(self) -> bool:
        return self.current() is not None

    def property(self, name: str, default: Any = None) -> Any:
        """Return a table property from the latest version."""
        return (self.current() or Version()).properties.get(name, default)

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the latest."""
        snapshot = self.current() if number is None else self.log.get(number)
        if snapshot is None:
            raise TableError(f"there is no table at {self.path}")
        return snapshot

    def versions(self, start: int = 0) -> Iterator[Version]:
        """Iterate over versions from `start` onward, oldest first, including purged ones."""
        return self.log.since(start)

    def version_at(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before the timezone-aware `timestamp`."""
        return self.log.at(timestamp)

    def oldest_readable(self) -> int:
        """Return the number of the earliest version that has not been purged."""
        return max(
            (int(name.removesuffix(".json")) for name in self.purges.files()), default=0
        )

    def readable_version(self, number: int) -> Version:
        """Return the given version, raising `TableError` if it has been purged."""
        snapshot = self.version(number)
        if number < self.oldest_readable():
            raise TableError(f"version {number} of {self.path} has been purged")
        return snapshot

    # Reads

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later commits do not affect the result."""
        snapshot = self.version() if version is None else self.readable_version(version)
        return self.scan(snapshot.schema, snapshot.folders)

    def read_segment(self, segment: StagedSegment) -> DataFrame:
        return self.scan(segment.schema, [segment.folder] if segment.rows else [])

    def scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        """Read the given folders under `data/`."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[f"{self.data.path}/{folder}" for folder in folders])

    def scan_for_sorting(self, snapshot: Version) -> DataFrame:
        """Read a version with input and shuffle partitions small enough for one task to sort.

        Spark sizes partitions by bytes, a poor proxy for row count in highly compressed data. The
        partition settings apply to any job that starts from the returned DataFrame.
        """
        num_partitions = ceil(snapshot.rows / get_rows_per_task(self.spark))
        if num_partitions <= self.spark.sparkContext.defaultParallelism:
            return self.scan(snapshot.schema, snapshot.folders)
        conf = {
            "spark.sql.files.minPartitionNum": num_partitions,
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        return Table(clone_session(self.spark, conf), self.path).scan(
            snapshot.schema, snapshot.folders
        )

    # Two-step writes: stage, then commit

    def _write(
        self,
        rows: DataFrame,
        partition_cols: Mapping[str, Column],
        sort_cols: Sequence[str] = (),
    ) -> StagedSegment:
        folder = self.data.new_subfolder()
        observation = Observation()
        df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        if partition_cols:
            df = df.withColumns(dict(partition_cols)).sortWithinPartitions(
                *partition_cols, *sort_cols
            )
        writer = df.write.options(**COMPACT_PARQUET)
        writer.parquet(
            f"{self.data.path}/{folder}", partitionBy=list(partition_cols) or None
        )
        segment = StagedSegment(
            folder, observation.get.get("rows", 0), rows.schema, RANGE in partition_cols
        )
        if not segment.rows:
            self.discard(segment)
        return segment

    def stage(
        self, rows: DataFrame, folder_by: Column | str | None = None
    ) -> StagedSegment:
        """Stage rows for a later commit, optionally partitioned by `folder_by`."""
        if folder_by is None:
            return self._write(rows, {})
        if self.property(CLUSTER_KEYS_PROPERTY):
            raise TableError(
                f"{self.path} is clustered and cannot be partitioned into folders"
            )
        return self._write(rows, {VALUE: safe_folder_name(folder_by)})

    def stage_ranges(
        self, rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> StagedSegment:
        """Sort and stage rows that are already range-partitioned by `keys`.

        Adjacent partitions are grouped into folders that can later be replaced independently. Pass
        `num_partitions` if the partition count of `rows` differs from its session's shuffle setting.
        """
        num_partitions = num_partitions or int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitions_per_range = ceil(num_partitions / _MOST_RANGES)
        return self._write(
            rows, {RANGE: F.floor(F.spark_partition_id() / partitions_per_range)}, keys
        )

    def stage_fused(
        self, rows: DataFrame, keys: Sequence[str], partitions_per_file: int
    ) -> StagedSegment:
        """Like `stage_ranges`, with one file and folder per `partitions_per_file` adjacent partitions.

        Each partition is sorted in its own task. The sorted outputs are then concatenated, so no
        task has to shuffle-read or sort a whole file's rows.
        """
        temp_segment = self._write(rows, {RANGE: F.spark_partition_id()}, keys)
        merged_segment = replace(temp_segment, folder=self.data.new_subfolder())
        folders_by_id = {
            int(part.rpartition("=")[2]): part for part in self.parts_of(temp_segment)
        }

        def merge_partitions(folder: str, partition_ids: Sequence[int]) -> None:
            df = union_all(
                self.scan(temp_segment.schema, [folders_by_id[i]])
                for i in partition_ids
            )
            df.coalesce(1).write.options(**COMPACT_PARQUET).parquet(
                f"{self.data.path}/{folder}"
            )

        steps = {}
        for file_index, partition_ids in groupby(
            sorted(folders_by_id), lambda i: i // partitions_per_file
        ):
            folder = f"{merged_segment.folder}/{RANGE}={file_index}"
            steps[folder] = partial(merge_partitions, folder, list(partition_ids))
        if steps:
            run_isolated(
                self.spark, steps, at_once=self.spark.sparkContext.defaultParallelism
            )
        self.discard(temp_segment)
        return merged_segment

    def parts_of(self, segment: StagedSegment) -> list[str]:
        """Return the folders that a version records for this segment."""
        if segment.has_ranges:
            return [
                f"{segment.folder}/{name}"
                for name in self.data.subfolders(segment.folder)
            ]
        return [segment.folder] if segment.rows else []

    def discard(self, segment: StagedSegment) -> None:
        """Delete a segment staged by this instance. No commit may reference its files."""
        self.data.remove_own(segment.folder)

    def commit(
        self,
        operation: str,
        base: Version | None,
        add: Sequence[StagedSegment] = (),
        remove: Iterable[str] = (),
        copied: Sequence[StagedSegment] = (),
        *,
        schema: StructType | None = None,
        properties: Mapping[str, Any] | None = None,
        metrics: Mapping[str, int] | None = None,
    ) -> Version:
        """Commit a new version on top of `base`, failing if `base` is no longer the latest.

        `add` holds inserted or updated rows, `remove` lists the folders to drop, and `copied` holds
        the rows retained from them. `inserted` and `deleted` in `metrics` adjust the row count.
        """
        base, metrics = base or Version(), metrics or {}
        removed = set(remove)
        folders = {
            folder: size
            for folder, size in base.folders.items()
            if folder not in removed
        }
        for segment in (*add, *copied):
            folders |= {
                part: FolderSize(*self.data.usage(part))
                for part in self.parts_of(segment)
            }
        snapshot = Version(
            operation=operation,
            schema=schema or base.schema,
            rows=base.rows + metrics.get("inserted", 0) - metrics.get("deleted", 0),
            folders=folders,
            new_folders=[segment.folder for segment in add if segment.rows],
            properties={**base.properties, **(properties or {})},
            metrics=metrics,
        )
        return self._publish(snapshot, base)

    def _publish(self, snapshot: Version, base: Version) -> Version:
        committed_at = max(self.clock(), base.committed_at)
        new_version = replace(
            snapshot, number=base.number + 1, committed_at=committed_at
        )
        self.log.add(new_version)
        return new_version

    def append_segment(
        self, segment: StagedSegment, properties: Callable[[], Mapping[str, Any]] = dict
    ) -> Version:
        """Append a staged segment, adding any new columns to the schema. Appends are thread-safe.

        `properties` is called while holding the append lock, so it can safely update counters.
        """
        with self._append_lock:
            base = self.current() or Version()
            new_properties = dict(properties())
            if base.folders and set(segment.schema.names) != set(base.schema.names):
                new_properties[MIXED_COLUMNS_PROPERTY] = True
            return self.commit(
                APPEND,
                base,
                [segment],
                schema=merge_schemas(base.schema, segment.schema),
                properties=new_properties,
                metrics={"inserted": segment.rows},
            )

    def replace_segment(
        self, segment: StagedSegment, properties: Mapping[str, Any] | None = None
    ) -> Version:
        """Overwrite the table's data and schema with a staged segment."""
        base = self.current() or Version()
        return self.commit(
            REPLACE,
            base,
            [segment],
            base.folders,
            schema=merge_schemas(StructType(), segment.schema),
            properties=properties,
            metrics={"inserted": segment.rows, "deleted": base.rows},
        )

    # Single-step writes

    def append(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        folder_by: Column | str | None = None,
    ) -> Version:
        """Append rows, adding any new columns to the schema."""
        return self.append_segment(
            self.stage(rows, folder_by), lambda: properties or {}
        )

    def replace(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        folder_by: Column | str | None = None,
    ) -> Version:
        """Overwrite the table's data and schema. `rows` may itself read from this table."""
        return self.replace_segment(self.stage(rows, folder_by), properties)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        with self._append_lock:
            if not self.exists():
                self.commit("CREATE", None, schema=merge_schemas(StructType(), schema))

    def restore(self, number: int) -> Version:
        """Restore an earlier version as a new commit, without copying any files.

        Table properties are restored too, so a sync or layer build resumes from that version. A
        stream keeps its checkpointed offsets and does not redeliver the rolled-back rows. The
        current access policy is preserved.
        """
        target = self.readable_version(number)
        base = self.version()
        snapshot = replace(
            target,
            operation=RESTORE,
            new_folders=[],
            properties={
                **target.properties,
                ACCESS_POLICY_PROPERTY: base.properties.get(ACCESS_POLICY_PROPERTY),
            },
            metrics={"restored_version": number},
        )
        return self._publish(snapshot, base)
