"""Named flows that write a stream to a table.

Each flow stores its checkpoint under its name inside the target, and every commit records its
micro-batch ID. When Spark replays a batch after a restart, that ID shows it is already committed.
Several flows may write to one table. A renamed flow reprocesses its source from the beginning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.json_fields import with_json_object
from ledgerlake.operators.rules import Rule
from ledgerlake.sources.files import (
    BATCH_BYTES,
    build_small_files_session,
    stream_file_urls,
    stream_files,
    collect_file_urls,
)
from ledgerlake.sources.upload_loader import (
    FILES_PER_LOAD,
    append_uploads,
    find_skipped_uploads,
)
from ledgerlake.storage import Folder
from ledgerlake.tables.evolving import DynamicFields, append_fields
from ledgerlake.tables.guarded import RuleViolation, append_validated
from ledgerlake.tables.merge import MergeSpec, MergeResult, upsert
from ledgerlake.tables.table import STREAMED_FOLDER, Table

Transform = Callable[[DataFrame], DataFrame]

# Writes one micro-batch. Its last commit to the target must include the given properties.
BatchWriter = Callable[[DataFrame, Mapping[str, Any]], Any]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def _get_progress_property(name: str) -> str:
    """Return the table property key that stores the named flow's last committed batch."""
    return f"flow.{name}"


@dataclass
class Flow:
    """A source stream, its target table, and the `write` function applied to each micro-batch."""

    target: Table
    name: str
    stream: DataFrame
    write: BatchWriter
    output_mode: str = "append"
    last_result: Any = field(default=None, init=False)
    _failure: Exception | None = field(default=None, init=False)

    @property
    def checkpoint(self) -> Folder:
        return Folder(self.target.spark, f"{self.target.path}/flows/{self.name}")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include its query ID to keep the key unique.
        batch_key = f"{batch_id}-{self.checkpoint.read_json('metadata')['id']}"
        if self.target.property(_get_progress_property(self.name)) == batch_key:
            # The batch is already committed, but stateful operators must still process it.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            self.last_result = self.write(
                batch_df, {_get_progress_property(self.name): batch_key}
            )
        except Exception as error:
            self._failure = error
            raise

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the flow with a Spark trigger, such as `processingTime="1 minute"`."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def run(self, create_empty: bool = True) -> Any:
        """Process all available data, then stop and return the result of the last batch write.

        With `create_empty`, the target is created even if the stream has produced no rows yet.
        """
        self.last_result = self._failure = None
        try:
            self.start(availableNow=True).awaitTermination()
        except StreamingQueryException as error:
            raise self._failure or error
        if create_empty and not self.target.exists():
            empty_df = self.target.spark.read.schema(self.stream.schema).parquet()
            self.last_result = self.write(empty_df, {})
        return self.last_result


def append_flow(
    target: Table,
    name: str,
    stream_df: DataFrame,
    transform: Transform = unchanged,
    rules: Sequence[Rule] = (),
    skip_refused: bool = False,
    output_mode: str = "append",
) -> Flow:
    """Build a flow that transforms each micro-batch, validates it against `rules` and appends it.

    A batch that violates a fail rule stops the flow and is recorded under `refused/` with its rule
    counts. The next run revalidates it, or with `skip_refused` leaves it quarantined and continues.
    """
    rejected_folder = Folder(target.spark, f"{target.path}/refused/{name}")

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> Any:
        report_file = f"{progress.get(_get_progress_property(name))}.json"
        if skip_refused and rejected_folder.exists(report_file):
            return None
        try:
            return append_validated(target, transform(batch_df), rules, progress)
        except RuleViolation as violation:
            if not rejected_folder.exists(report_file):
                counts = [count._asdict() for count in violation.counts]
                rejected_folder.write_json(
                    report_file, {"counts": counts, "quarantine": violation.quarantine}
                )
            raise

    return Flow(target, name, stream_df, write_batch, output_mode)


def upsert_flow(
    target: Table,
    name: str,
    stream_df: DataFrame,
    merge_spec: MergeSpec,
    transform: Transform = unchanged,
    output_mode: str = "append",
) -> Flow:
    """Build a flow that transforms each micro-batch and upserts it into the target by key."""

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> MergeResult:
        return upsert(target, transform(batch_df), merge_spec, progress)

    return Flow(target, name, stream_df, write_batch, output_mode)


def uploads_flow(target: Table, name: str, folder: str) -> Flow:
    """Build a flow that appends each new CSV upload once, adding columns for new header names.

    The stream runs in a session from `build_small_files_session`, so monitor it through the query
    that `start` returns.
    """
    find_skipped_uploads(target.spark, folder)
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": FILES_PER_LOAD}

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        append_uploads(target, collect_file_urls(batch_df), progress)

    files_df = stream_file_urls(
        build_small_files_session(target.spark), folder, **options
    )
    return Flow(target, name, files_df, write_batch)


def json_fields_flow(
    target: Table, name: str, messages_df: DataFrame, payload_col: str
) -> Flow:
    """Build a flow that appends messages with a string column per top-level JSON payload field.

    Works with a message bus or a folder of JSON Lines files read as text. Nested values remain
    JSON strings, and all fields are null if the payload is not a JSON object.
    """
    fields = DynamicFields("_names", lambda field_name: F.col("_fields")[field_name])

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        string_map = F.col("_fields").cast("map<string, string>")
        parsed_df = with_json_object(batch_df, payload_col, "_fields").withColumn(
            "_fields", string_map
        )
        records_df = parsed_df.withColumn("_names", F.map_keys("_fields"))
        append_fields(target, records_df, batch_df.columns, fields, progress)

    return Flow(target, name, messages_df, write_batch)


def append_backfill(target: Table, name: str, rows: DataFrame) -> bool:
    """Append `rows` unless the named flow has already committed. Returns True if appended."""
    if target.property(_get_progress_property(name)) is not None:
        return False
    target.append(rows, {_get_progress_property(name): "once"})
    return True


def start_append_flow(
    target: Table, name: str, stream_df: DataFrame, transform: Transform = unchanged
) -> Flow:
    """Build a flow that appends transformed micro-batches for `read_table_stream` to consume.

    Each batch folder is published atomically under a deterministic name, so a replay finds that it
    already exists. Spark's file source therefore sees only complete batches, each exactly once.
    """

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        segment = target.stage(transform(batch_df))
        if segment.rows:
            staged = segment
            batch_folder = f"{STREAMED_FOLDER}/{progress[_get_progress_property(name)]}"
            segment = replace(staged, folder=batch_folder)
            if not target.data.move_own(staged.folder, batch_folder):
                target.discard(staged)
                segment = replace(segment, rows=target.read_segment(segment).count())
        target.append_segment(segment, lambda: progress)

    return Flow(target, name, stream_df, write_batch)


def read_table_stream(source: Table, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read the rows that `start_append_flow` appends to a table as a Parquet file stream.

    Updates, deletes and file rewrites are stored elsewhere and never appear in the stream.
    """
    source.data.create(STREAMED_FOLDER)
    folder = f"{source.data.path}/{STREAMED_FOLDER}"
    schema = source.version().schema
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    return stream_files(source.spark, folder, "parquet", schema, **options)
