"""Merge batches of changed rows into a table, rewriting only the affected folders.

Each batch is staged once before the merge. Later steps then avoid rereading the source and know
the batch size, so a small batch is broadcast and the table's keys are scanned without a shuffle.
Batches are range-partitioned by key, so later changes to nearby keys touch few folders.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerlake.functions.search import lookup_value
from ledgerlake.functions.text import null_as_false, quoted
from ledgerlake.functions.times import PROCESSED_AT
from ledgerlake.operators.joins import all_of
from ledgerlake.operators.sieve import split_by_bloom_filter
from ledgerlake.operators.skew import (
    fits_broadcast,
    find_hot_keys_and_total,
    key_hash,
    estimate_key_counts,
    sort_partition_count,
)
from ledgerlake.tables.table import (
    ROW_FOLDER_EXPR,
    MIXED_COLUMNS_PROPERTY,
    StagedSegment,
    Table,
    merge_schemas,
)
from ledgerlake.tables.versions import MERGE, TableError, Version

_DELETE_FLAG_COLUMN = "_remove"


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging incoming rows into stored rows with the same `keys`.

    With a `sequence`, the row with the highest sequence takes precedence, both within the batch and
    against the table. Without one, the batch must have one row per key, which updates the stored
    row if any value other than the processing time differs.

    Attributes:
        delete_when: SQL condition. If the row that takes precedence meets it, the key is deleted.
        omit: Columns that are only used by `delete_when` and are not stored.
        keep: Columns that retain their stored value.
        add: Columns that are added to their stored value. Every incoming row is then applied, so
            the merge is not idempotent and a batch must not be applied twice.
        null_keys: Whether null is a valid key. By default, rows with null keys are rejected.
        unique: The caller guarantees one row per key, which skips the uniqueness check.
        ties: Tiebreaker columns for equal sequences, applied within the batch only.
        add_columns: Whether to allow schema evolution. The batch may add columns, and any missing
            columns are filled with null.
        reload: Whether the batch is a full reload of a source that is mostly stored already. With a
            `sequence`, keys are compared first, and the source is reread for the rows that can
            change the table. Both reads must return the same rows.
        ranged: The caller guarantees that the source files are range-partitioned by key. Without
            a `sequence`, the batch is then written without a shuffle.
        stable: The caller guarantees that every read returns the same rows, as with a file source.
            With a `sequence`, sampling the keys first then saves one of two shuffles.
    """

    keys: Sequence[str]
    sequence: Sequence[str] = ()
    delete_when: str | None = None
    omit: Sequence[str] = ()
    keep: Sequence[str] = ()
    add: Sequence[str] = ()
    null_keys: bool = False
    unique: bool = False
    ties: Sequence[str] = ()
    add_columns: bool = False
    reload: bool = False
    ranged: bool = False
    stable: bool = False

    def has_key(self) -> Column:
        """Return a predicate for rows with a valid key: non-null, unless `null_keys` is set."""
        return all_of(F.isnotnull(key) for key in self.keys if not self.null_keys)

    def same_key(self) -> Column:
        """Return the join condition between the `stored` and `incoming` aliases."""
        operator = "<=>" if self.null_keys else "="
        keys = map(quoted, self.keys)
        return all_of(F.expr(f"stored.{key} {operator} incoming.{key}") for key in keys)

    def removes(self) -> Column:
        """Return a predicate for the rows of a staged batch that are flagged as deletes."""
        return F.col(_DELETE_FLAG_COLUMN) if self.delete_when else F.lit(False)

    def merged(self, column: str) -> Column:
        """Return the value to write to `column` when an incoming row is applied."""
        stored, incoming = (
            F.col(f"{side}.{quoted(column)}") for side in ("stored", "incoming")
        )
        if column in self.add:
            return F.coalesce(stored + incoming, stored, incoming)
        return F.coalesce(stored, incoming) if column in self.keep else incoming

    def wins(self, columns: Sequence[str]) -> Column:
        """Return a predicate for incoming rows that supersede a stored row with these `columns`."""
        if self.add:
            return F.lit(True)
        ignored_cols = (*self.keys, *self.keep, PROCESSED_AT)
        compare_cols = self.sequence or [
            column for column in columns if column not in ignored_cols
        ]
        stored, incoming = (
            F.struct(*[f"{side}.{quoted(column)}" for column in compare_cols])
            for side in ("stored", "incoming")
        )
        return (
            incoming > stored
            if self.sequence
            else self.removes() | (incoming != stored)
        )


@dataclass(frozen=True)
class MergeResult:
    """Counts of source rows, rows `rejected` for a null key, distinct keys and rows changed."""

    source_rows: int = 0
    rejected: int = 0
    batch_keys: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


@dataclass(frozen=True)
class _Matches:
    """Counts and folders of the stored rows that match a key in the batch.

    `losing_folders` contain rows to update or delete. `unbeaten` counts the stored rows that an
    incoming upsert does not supersede, and `unbeaten_folders` contain those rows.
    """

    updated: int = 0
    deleted: int = 0
    unbeaten: int = 0
    losing_folders: Sequence[str] = ()
    unbeaten_folders: Sequence[str] = ()


def _newest(df: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return the latest row for each key, with `_copies` summed over that key."""
    values = F.struct(
        *[name for name in df.columns if name not in (*spec.keys, "_copies")]
    )
    latest = F.max_by(values, F.struct(*spec.sequence, *spec.ties)).alias("_newest")
    latest_df = df.groupBy(*spec.keys).agg(latest, F.sum("_copies").alias("_copies"))
    return latest_df.select(*spec.keys, "_newest.*", "_copies").select(*df.columns)


def _deduplicate_by_range(
    df: DataFrame, spec: MergeSpec
) -> tuple[DataFrame, int | None]:
    """Deduplicate and range-partition by key, using the same shuffle for both.

    Hot keys are pre-aggregated before the shuffle. Larger batches get more partitions rather than
    larger ones. Returns the deduplicated rows and the shuffle's `sort_partition_count`.
    """
    hot_key_counts, total_rows = find_hot_keys_and_total(
        df, spec.keys, estimate_key_counts(df, spec.keys)
    )
    if hot_key_counts:
        is_hot = lookup_value(key_hash(df, spec.keys), hot_key_counts).isNotNull()
        df = df.filter(~is_hot).unionByName(_newest(df.filter(is_hot), spec))
    if num_partitions := sort_partition_count(
        df.sparkSession, total_rows - sum(hot_key_counts.values())
    ):
        return (
            _newest(df.repartitionByRange(num_partitions, *spec.keys), spec),
            num_partitions,
        )
    return _newest(df.repartitionByRange(*spec.keys), spec), None


def _stage_batch(
    table: Table, source_df: DataFrame, spec: MergeSpec, only: DataFrame | None = None
) -> tuple[StagedSegment, dict[str, Any]]:
    """Stage one row per key, restricted to the keys in `only` if given.

    Metrics are observed in the write stage, where retries cannot double-count them.
    """
    batch_df = source_df.withColumn("_copies", F.lit(1))
    is_range_partitioned = spec.ranged and not spec.sequence
    num_partitions = None
    if spec.sequence and spec.stable and only is None:
        batch_df, num_partitions = _deduplicate_by_range(batch_df, spec)
        is_range_partitioned = True
    elif spec.sequence:
        batch_df = _newest(batch_df, spec)
    if only is not None:
        batch_df = batch_df.alias("incoming").join(
            only.alias("stored"), spec.same_key(), "left_semi"
        )
    if spec.delete_when:
        batch_df = batch_df.withColumn(
            _DELETE_FLAG_COLUMN, null_as_false(F.expr(spec.delete_when))
        )
    if not is_range_partitioned:
        batch_df = batch_df.repartitionByRange(*spec.keys)
    has_key = spec.has_key()
    observation = Observation()
    batch_df = batch_df.observe(
        observation,
        F.sum("_copies").alias("source_rows"),
        F.sum(F.when(~has_key, F.col("_copies"))).alias("rejected"),
        F.count_if(has_key & spec.removes()).alias("removals"),
        F.min(spec.keys[0]).alias("least_key"),
        F.max(spec.keys[0]).alias("greatest_key"),
    )
    valid_df = batch_df.filter(has_key).drop("_copies", *spec.omit)
    segment = table.stage_ranges(valid_df, spec.keys, num_partitions)
    batch_metrics = {name: value or 0 for name, value in observation.get.items()}
    return segment, {**batch_metrics, "batch_keys": segment.rows}


def _force_full_read(df: DataFrame) -> DataFrame:
    """Prevent column pruning with an always-true filter, so the reader still rejects bad values."""
    null_flags = F.array(*[F.isnull(quoted(column)) for column in df.columns])
    return df.filter(F.array_max(null_flags).isNotNull())


def _stage_reload(
    table: Table, base: Version, source_df: DataFrame, spec: MergeSpec
) -> tuple[StagedSegment, dict[str, Any]]:
    """Count all source rows, but stage only the keys that are new or have a higher sequence."""
    sequence = F.struct(*spec.sequence)
    observation = Observation()
    incoming_df = _force_full_read(source_df).select(
        *spec.keys, sequence.alias("_incoming")
    )
    stored_df = table.scan_for_sorting(base).select(
        *spec.keys, sequence.alias("_stored")
    )
    comparison_df = (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*spec.keys)
        .agg(
            F.count("_incoming").alias("_copies"),
            null_as_false(F.max("_incoming") <= F.min("_stored")).alias("_is_known"),
        )
    )
    is_batch_key = spec.has_key() & (F.col("_copies") > 0)
    observed_df = comparison_df.observe(
        observation,
        F.sum("_copies").alias("source_rows"),
        F.sum(F.when(~spec.has_key(), F.col("_copies"))).alias("rejected"),
        F.count_if(is_batch_key).alias("batch_keys"),
    )
    changed_keys = table.stage(
        observed_df.filter(is_batch_key & ~F.col("_is_known")).select(*spec.keys)
    )
    batch = replace(changed_keys, schema=source_df.drop(*spec.omit).schema)
    batch_metrics = {"removals": 0}
    if changed_keys.rows:
        keys_df = table.read_segment(changed_keys)
        candidates_df, _ = split_by_bloom_filter(
            source_df, keys_df, spec.keys, changed_keys.rows
        )
        batch, batch_metrics = _stage_batch(table, candidates_df, spec, only=keys_df)
        table.discard(changed_keys)
    return batch, batch_metrics | {
        name: value or 0 for name, value in observation.get.items()
    }


def _find_matches(
    table: Table,
    base: Version,
    batch: StagedSegment,
    spec: MergeSpec,
    batch_metrics: Mapping[str, Any],
) -> _Matches:
    """Join the batch to the table by key, collecting only three counts per matching folder."""
    stored_df = table.read(base.number).withColumn("_folder", F.expr(ROW_FOLDER_EXPR))
    if (
        isinstance(base.schema[spec.keys[0]].dataType, IntegralType)
        and not spec.null_keys
    ):
        # Filter on the batch's key range so Parquet statistics can skip files outside it.
        stored_df = stored_df.filter(
            F.col(spec.keys[0]).between(
                batch_metrics["least_key"], batch_metrics["greatest_key"]
            )
        )
    should_apply = spec.wins(base.schema.names)
    is_delete = spec.removes()
    folder_counts = (
        stored_df.alias("stored")
        .join(table.read_segment(batch).alias("incoming"), spec.same_key())
        .groupBy("_folder")
        .agg(
            F.count_if(should_apply & ~is_delete).alias("updated"),
            F.count_if(should_apply & is_delete).alias("deleted"),
            F.count_if(~should_apply & ~is_delete).alias("unbeaten"),
        )
        .collect()
    )
    return _Matches(
        updated=sum(row.updated for row in folder_counts),
        deleted=sum(row.deleted for row in folder_counts),
        unbeaten=sum(row.unbeaten for row in folder_counts),
        losing_folders=[
            row["_folder"] for row in folder_counts if row.updated or row.deleted
        ],
        unbeaten_folders=[row["_folder"] for row in folder_counts if row.unbeaten],
    )


def _stage_upserted_rows(
    table: Table,
    base: Version | None,
    batch: StagedSegment,
    spec: MergeSpec,
    matches: _Matches,
) -> StagedSegment:
    """Stage the rows to insert or update. Usually the staged batch can be reused as is."""
    upserts_df = incoming_df = table.read_segment(batch).alias("incoming")
    if spec.delete_when:
        upserts_df = upserts_df.filter(~spec.removes())
    if matches.unbeaten_folders:
        retained_df = table.scan(base.schema, matches.unbeaten_folders).alias("stored")
        should_skip = spec.same_key() & ~spec.wins(base.schema.names)
        upserts_df = upserts_df.join(retained_df, should_skip, "left_anti")
    if (spec.keep or spec.add) and matches.updated:
        stored_df = table.scan(base.schema, matches.losing_folders).alias("stored")
        merged_cols = [
            spec.merged(column).alias(column) for column in base.schema.names
        ]
        upserts_df = upserts_df.join(stored_df, spec.same_key(), "left").select(
            *merged_cols
        )
    return (
        batch
        if upserts_df is incoming_df
        else table.stage_ranges(upserts_df.drop(_DELETE_FLAG_COLUMN), spec.keys)
    )


def _stage_unchanged_rows(
    table: Table,
    base: Version,
    batch: StagedSegment,
    upserts: StagedSegment,
    spec: MergeSpec,
    matches: _Matches,
) -> StagedSegment:
    """Stage the unchanged rows of the folders being rewritten.

    The anti join uses only the upserts and deletes, which are few even during a full reload.
    """
    join_cols = [*spec.keys, *spec.sequence]
    changes_df = table.read_segment(upserts).select(*join_cols)
    if matches.deleted:
        deletes_df = table.read_segment(batch).filter(spec.removes())
        changes_df = changes_df.unionByName(deletes_df.select(*join_cols))
    is_superseded = spec.same_key()
    if spec.sequence:
        is_superseded &= spec.wins(base.schema.names)
    stored_df = table.scan(base.schema, matches.losing_folders)

    def drop_superseded(df: DataFrame) -> DataFrame:
        return df.alias("stored").join(
            changes_df.alias("incoming"), is_superseded, "left_anti"
        )

    # A broadcast join preserves the range partitioning of the stored rows; a shuffle join does not.
    if fits_broadcast(changes_df):
        return table.stage_ranges(drop_superseded(stored_df), spec.keys)
    candidates_df, unmatched_df = split_by_bloom_filter(
        stored_df, changes_df, spec.keys, upserts.rows + matches.deleted
    )
    unchanged_df = unmatched_df.unionByName(
        drop_superseded(candidates_df).repartitionByRange(*spec.keys)
    )
    return table.stage_ranges(unchanged_df, spec.keys)


def _align_schemas(
    base: Version, source_df: DataFrame, spec: MergeSpec
) -> tuple[Version, DataFrame]:
    """Align the table version and the batch to a merged schema, with nulls for missing columns."""
    schema = merge_schemas(base.schema, source_df.drop(*spec.omit).schema)
    missing_fields = [field for field in schema if field.name not in source_df.columns]
    if schema != base.schema:
        base = replace(
            base,
            schema=schema,
            properties={**base.properties, MIXED_COLUMNS_PROPERTY: True},
        )
    return base, source_df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def _validate_schema(table: Table, base: Version | None, df: DataFrame) -> None:
    stored_dtypes = base and {
        field.name: field.dataType.simpleString() for field in base.schema
    }
    if stored_dtypes and stored_dtypes != dict(df.dtypes):
        raise TableError(
            f"{table.path} has the columns {stored_dtypes}, the batch {dict(df.dtypes)}"
        )


def _validate_unique_keys(table: Table, batch: StagedSegment, spec: MergeSpec) -> None:
    key_counts_df = (
        table.read_segment(batch)
        .groupBy(*spec.keys)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    if not key_counts_df.filter("_copies > 1").isEmpty():
        table.discard(batch)
        raise TableError(
            f"a batch for {table.path} repeats keys and has no sequence to order them"
        )


def upsert(
    table: Table,
    source_df: DataFrame,
    spec: MergeSpec,
    properties: Mapping[str, Any] | None = None,
    create_empty: bool = True,
) -> MergeResult:
    """Apply updates, deletes and inserts in one commit. Idempotent unless `spec.add` is set.

    A batch that changes no rows is committed only to record new `properties` or columns, or to
    create the table if `create_empty` is set.
    """
    base = original_base = table.current()
    if base and spec.add_columns:
        base, source_df = _align_schemas(base, source_df, spec)
    _validate_schema(table, base, source_df.drop(*spec.omit))
    if spec.reload and spec.sequence and not spec.add and base and base.rows:
        batch, batch_metrics = _stage_reload(table, base, source_df, spec)
    else:
        batch, batch_metrics = _stage_batch(table, source_df, spec)
    if not (spec.sequence or spec.unique):
        _validate_unique_keys(table, batch, spec)
    if not batch_metrics["removals"]:
        spec = replace(spec, delete_when=None)
    matches = _Matches()
    if base and base.rows and batch.rows:
        matches = _find_matches(table, base, batch, spec, batch_metrics)
    result = MergeResult(
        source_rows=batch_metrics["source_rows"],
        rejected=batch_metrics["rejected"],
        batch_keys=batch_metrics["batch_keys"],
        inserted=batch.rows
        - batch_metrics["removals"]
        - matches.updated
        - matches.unbeaten,
        updated=matches.updated,
        deleted=matches.deleted,
    )

    written, copied = [], []
    if result.inserted or result.updated or result.deleted:
        written = [_stage_upserted_rows(table, base, batch, spec, matches)]
    if matches.losing_folders:
        copied = [_stage_unchanged_rows(table, base, batch, written[0], spec, matches)]
    properties_changed = any(
        table.property(name) != value for name, value in (properties or {}).items()
    )
    if (
        written
        or properties_changed
        or base is not original_base
        or (base is None and create_empty)
    ):
        table.commit(
            MERGE,
            base,
            written,
            matches.losing_folders,
            copied,
            schema=(
                base.schema if base else source_df.drop(*spec.omit).schema.toNullable()
            ),
            properties=properties,
            metrics=asdict(result),
        )
    if batch not in written:
        table.discard(batch)
    return result


def replace_where(
    table: Table,
    new_segment: StagedSegment,
    keys: Sequence[str],
    pruning_filter: Column,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
    properties: Mapping[str, Any] | None = None,
) -> Version:
    """Delete the stored rows that match `condition` and add `new_segment` in one commit.

    `pruning_filter` is a simple predicate on `keys` used to skip other key ranges; every row to be
    deleted must satisfy it. `annotate` adds any columns that `condition` needs and must not drop or
    duplicate rows.
    """
    base = table.version()
    _validate_schema(table, base, table.read_segment(new_segment))
    candidates_df = (
        table.read(base.number)
        .filter(pruning_filter)
        .withColumn("_folder", F.expr(ROW_FOLDER_EXPR))
    )
    deletes_by_folder = dict(
        annotate(candidates_df).filter(condition).groupBy("_folder").count().collect()
    )
    copied = []
    if deletes_by_folder:
        unchanged_df = annotate(table.scan(base.schema, deletes_by_folder)).filter(
            ~null_as_false(condition)
        )
        partitioned_df = unchanged_df.select(*base.schema.names).repartitionByRange(
            *keys
        )
        copied = [table.stage_ranges(partitioned_df, keys)]
    metrics = {"inserted": new_segment.rows, "deleted": sum(deletes_by_folder.values())}
    return table.commit(
        MERGE,
        base,
        [new_segment],
        deletes_by_folder,
        copied,
        properties=properties,
        metrics=metrics,
    )
