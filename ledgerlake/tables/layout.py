"""Compaction, clustering and Z-ordering for faster reads. Row data and old files are preserved."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from math import ceil, isnan

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.search import constant_array, search_sorted
from ledgerlake.operators.skew import get_rows_per_task, sorted_sample
from ledgerlake.operators.slices import to_sortable_number
from ledgerlake.tables.table import (
    CLUSTER_KEYS_PROPERTY,
    RANGE,
    VALUE,
    StagedSegment,
    Table,
)
from ledgerlake.tables.versions import FolderSize, TableError, Version

TARGET_FILE_BYTES = 1 << 30

_CLUSTERED_FOLDERS_PROPERTY = "cluster.folders"
_SALT_COLUMN = "_spread"

# Maximum number of sort tasks per clustered file.
_MAX_SORTS_PER_FILE = 32

# Each Z-order column is mapped to a quantile rank of this many bits, estimated from a sample.
_RANK_BITS = 10
_SAMPLE_ROWS = 2048

# A file boundary may shift by up to this fraction of a file to align with a large Z-order cell.
_BOUNDARY_TOLERANCE = 0.3
_SAMPLES_PER_FILE = 1024


def _compute_file_count(size_bytes: int, target_bytes: int) -> int:
    return max(1, ceil(size_bytes / target_bytes))


def needs_compaction(
    file_count: int, size_bytes: int, target_bytes: int = TARGET_FILE_BYTES
) -> bool:
    """Return True if files average under half the target size, allowing for one extra file."""
    return file_count > 1 + size_bytes / (target_bytes / 2)


def _add_salt(df: DataFrame) -> DataFrame:
    """Salt by file path and row index, which separates duplicates and is stable across retries."""
    return df.withColumn(
        _SALT_COLUMN, F.hash("_metadata.file_path", "_metadata.row_index")
    )


def _stage_clustered(
    table: Table, df: DataFrame, keys: Sequence[str], file_count: int, row_count: float
) -> StagedSegment:
    """Stage evenly sized range partitions, salting hot keys across several of them."""
    required_tasks = ceil(row_count / file_count / get_rows_per_task(table.spark))
    tasks_per_file = min(max(required_tasks, 1), _MAX_SORTS_PER_FILE)
    partitioned_df = _add_salt(df).repartitionByRange(
        file_count * tasks_per_file, *keys, _SALT_COLUMN
    )
    if tasks_per_file > 1:
        return table.stage_fused(
            partitioned_df.drop(_SALT_COLUMN), keys, tasks_per_file
        )
    return table.stage_ranges(partitioned_df.drop(_SALT_COLUMN), keys)


def _estimate_row_count(version: Version, folders: Iterable[str]) -> float:
    size_bytes = sum(version.folders[folder].size_bytes for folder in folders)
    return version.rows * size_bytes / max(version.size_bytes, 1)


def _get_storage_usage(table: Table, segment: StagedSegment) -> tuple[int, int]:
    usages = [table.data.usage(part) for part in table.parts_of(segment)]
    return sum(file_count for file_count, _ in usages), sum(
        size_bytes for _, size_bytes in usages
    )


def _get_clustered_folders(version: Version) -> list[str]:
    recorded_folders = version.properties.get(_CLUSTERED_FOLDERS_PROPERTY, [])
    return [folder for folder in recorded_folders if folder in version.folders]


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Version:
    """Compact folders of small files into files of about `target_bytes`, if needed."""
    base = table.version()
    if not needs_compaction(base.file_count, base.size_bytes, target_bytes):
        return base
    small_file_folders = {
        folder: size.size_bytes
        for folder, size in base.folders.items()
        if size.size_bytes < size.file_count * target_bytes / 2
    }
    keys = base.properties.get(CLUSTER_KEYS_PROPERTY)

    def stage_compacted(folders: Iterable[str], size_bytes: int) -> StagedSegment:
        df = table.scan(base.schema, folders)
        num_files = _compute_file_count(size_bytes, target_bytes)
        if keys:
            return _stage_clustered(
                table,
                df,
                keys,
                num_files,
                _estimate_row_count(base, small_file_folders),
            )
        # Coalescing input splits avoids a shuffle, so each task reads only the files it replaces.
        can_coalesce = df.rdd.getNumPartitions() >= num_files
        return table.stage(
            df.coalesce(num_files) if can_coalesce else df.repartition(num_files)
        )

    segment = stage_compacted(small_file_folders, sum(small_file_folders.values()))
    # Tiny files are mostly Parquet footer, so their size can overestimate the output size.
    while needs_compaction(
        *(usage := _get_storage_usage(table, segment)), target_bytes
    ):
        previous_segment = segment
        segment = stage_compacted([segment.folder], usage[1])
        table.discard(previous_segment)
    clustered_folders = [*_get_clustered_folders(base), *table.parts_of(segment)]
    properties = {_CLUSTERED_FOLDERS_PROPERTY: clustered_folders} if keys else {}
    return table.commit(
        "COMPACT",
        base,
        remove=small_file_folders,
        copied=[segment],
        properties=properties,
    )


def set_clustering_keys(table: Table, keys: Sequence[str]) -> Version:
    """Set the table's clustering keys. No data is rewritten until `cluster` next runs."""
    base = table.version()
    if not keys or not set(keys) <= set(base.schema.names):
        raise TableError(f"{table.path} cannot be clustered by {list(keys)}")
    subfolders = (
        name for folder in base.folders for name in table.data.subfolders(folder)
    )
    if any(name.startswith(VALUE) for name in subfolders):
        raise TableError(
            f"{table.path} is partitioned into folders and cannot be clustered"
        )
    if base.properties.get(CLUSTER_KEYS_PROPERTY) == list(keys):
        return base
    properties = {CLUSTER_KEYS_PROPERTY: list(keys), _CLUSTERED_FOLDERS_PROPERTY: []}
    return table.commit("SET CLUSTERING", base, properties=properties)


def get_unclustered_folders(version: Version) -> dict[str, FolderSize]:
    """Return the folders of a clustered table that are not yet sorted by its current keys."""
    if not version.properties.get(CLUSTER_KEYS_PROPERTY):
        return {}
    clustered = set(_get_clustered_folders(version))
    return {
        folder: size
        for folder, size in version.folders.items()
        if folder not in clustered
    }


def cluster(table: Table, file_count: int | None = None) -> Version:
    """Incrementally cluster the files written since the last run. No-op if there are none."""
    base = table.version()
    unclustered = get_unclustered_folders(base)
    if not unclustered:
        return base
    size_bytes = sum(size.size_bytes for size in unclustered.values())
    num_files = file_count or _compute_file_count(size_bytes, TARGET_FILE_BYTES)
    df = table.scan(base.schema, unclustered)
    keys = base.properties[CLUSTER_KEYS_PROPERTY]
    segment = _stage_clustered(
        table, df, keys, num_files, _estimate_row_count(base, unclustered)
    )
    properties = {
        _CLUSTERED_FOLDERS_PROPERTY: [
            *_get_clustered_folders(base),
            *table.parts_of(segment),
        ]
    }
    return table.commit(
        "CLUSTER", base, remove=unclustered, copied=[segment], properties=properties
    )


def _is_orderable(value: object) -> bool:
    return value is not None and not (isinstance(value, float) and isnan(value))


def _compute_z_value(df: DataFrame, row_count: int, columns: Sequence[str]) -> Column:
    """Interleave the bits of each column's quantile rank into a Z-value. Nulls rank lowest."""
    sort_exprs = [
        (
            (F.col(name), "string")
            if isinstance(df.schema[name].dataType, StringType)
            else to_sortable_number(df, name)
        )
        for name in columns
    ]
    keys_df = df.select(*[value for value, _ in sort_exprs])
    sample = keys_df.sample(min(1.0, _SAMPLE_ROWS / row_count), seed=0).collect()

    def spread_rank_bits(quantile: float, offset: int) -> int:
        rank = int(quantile * (1 << _RANK_BITS))
        return sum(
            (rank >> bit & 1) << (bit * len(columns) + offset)
            for bit in range(_RANK_BITS)
        )

    z_value = F.lit(0)
    for index, (value, value_type) in enumerate(sort_exprs):
        sampled_values = sorted(
            row[index] for row in sample if _is_orderable(row[index])
        )
        bounds = sorted(set(sampled_values))
        midranks = [
            (bisect_left(sampled_values, bound) + bisect_right(sampled_values, bound))
            / 2
            for bound in bounds
        ]
        bits = [
            spread_rank_bits(midrank / len(sampled_values), len(columns) - 1 - index)
            for midrank in midranks
        ]
        z_value += F.get(
            constant_array([0, *bits], "bigint"),
            search_sorted(value, bounds, value_type),
        )
    return z_value


def _compute_aligned_boundaries(
    quantiles: Sequence[int], quantiles_per_file: int
) -> list[int]:
    """Return the starting Z-value of each file after the first, given the Z-value quantiles.

    A file that crosses the edge of a large Z-order cell spans both cells in every column, so each
    boundary is moved to the nearby position where the most significant bit changes.
    """
    max_shift = int(quantiles_per_file * _BOUNDARY_TOLERANCE)
    boundaries = []
    for ideal_index in range(quantiles_per_file, len(quantiles), quantiles_per_file):
        shifts_by_distance = sorted(range(-max_shift, max_shift + 1), key=abs)
        highest_changed_bit = {
            ideal_index
            + shift: (
                quantiles[ideal_index + shift - 1] ^ quantiles[ideal_index + shift]
            ).bit_length()
            for shift in shifts_by_distance
        }
        best_index = max(highest_changed_bit, key=highest_changed_bit.get)
        low_bits = max(highest_changed_bit[best_index] - 1, 0)
        boundaries.append(quantiles[best_index] >> low_bits << low_bits)
    return boundaries


def zorder(
    table: Table, columns: Sequence[str], file_count: int | None = None
) -> Version:
    """Z-order the table so that filters on any of up to five `columns` can skip most files."""
    base = table.version()
    if base.properties.get(CLUSTER_KEYS_PROPERTY):
        raise TableError(f"{table.path} is clustered and cannot be Z-ordered")
    if not 1 <= len(columns) <= 5:
        raise ValueError("Z-order takes between one and five columns")
    if not base.rows:
        return base
    num_files = file_count or _compute_file_count(base.size_bytes, TARGET_FILE_BYTES)
    df = table.read(base.number)
    z_value_df = _add_salt(df).withColumn(
        "_z", _compute_z_value(df, base.rows, columns)
    )

    sample = sorted_sample(
        z_value_df.select("_z"), base.rows, num_files * _SAMPLES_PER_FILE
    )
    quantiles_per_file = min(max(len(sample) // num_files, 1), 32)
    num_quantiles = quantiles_per_file * num_files
    quantiles = [
        sample[int((i + 0.5) / num_quantiles * len(sample))][0]
        for i in range(num_quantiles)
    ]
    boundaries = _compute_aligned_boundaries(quantiles, quantiles_per_file)

    # A Z-value that fills several files repeats in the boundaries and is salted across those files.
    last_file_no = search_sorted(F.col("_z"), boundaries, "bigint")
    repeat_count = last_file_no - search_sorted(F.col("_z") - 1, boundaries, "bigint")
    file_no = last_file_no - F.pmod(_SALT_COLUMN, F.greatest(repeat_count, F.lit(1)))
    sorted_df = (
        z_value_df.repartitionById(num_files, file_no)
        .sortWithinPartitions("_z")
        .drop("_z", _SALT_COLUMN)
    )
    return table.commit(
        "ZORDER", base, remove=base.folders, copied=[table.stage(sorted_df)]
    )


def read_with_file_no(table: Table) -> DataFrame:
    """Read the table with `file_no`, the index of each row's file in the write that created it."""
    part_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    # Files from `stage_fused` use their range number. For any other file, the part number is at
    # least its range number.
    range_no = F.regexp_extract(
        "_metadata.file_path", rf"/{RANGE}=(\d+)/[^/]+$", 1
    ).try_cast("int")
    return table.read().withColumn("file_no", F.greatest(part_no, range_no))


def compute_layout_metrics(table: Table, checksums: Sequence[Column]) -> DataFrame:
    """Return the row count, `checksums` aggregates, file count and size for comparing layouts."""
    version = table.version()
    return table.read(version.number).agg(
        F.count(F.lit(1)).alias("row_count"),
        *checksums,
        F.lit(version.file_count).cast("bigint").alias("file_count"),
        F.lit(version.size_bytes).cast("bigint").alias("size_bytes"),
    )
