"""The landing zone for the bank's CSV exports, with full and incremental reads."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.times import PROCESSED_AT
from ledgerlake.plans.bank.entities import ENTITIES, Entity
from ledgerlake.sources.datasets import (
    ARRIVAL_COLUMNS,
    DATASET_SCHEMAS,
    EXPORT_SCHEMAS,
    EXPORT_FILE,
)
from ledgerlake.sources.exports import read_exports
from ledgerlake.sources.files import BATCH_BYTES, require_files, stream_file_urls

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class LandingZone:
    """The root folder for incoming CSV exports, with one subfolder per entity.

    Columns are resolved from each file's header. `plain` exports lack the two arrival columns, so
    an id's latest record is its last line in the newest file, or in the last file by name if
    `by_name` is set.

    `multiline` allows line breaks inside values but prevents splitting a file across tasks.
    `since` skips files last modified before that date, so batch runs can avoid reloading them.
    `batch_bytes` sets the input size of each streaming micro-batch.
    """

    root: str
    plain: bool = False
    multiline: bool = False
    since: date | None = None
    by_name: bool = False
    batch_bytes: int = BATCH_BYTES

    def folder(self, entity: Entity) -> str:
        return f"{self.root}/{entity.name}"

    def require_files(self, spark: SparkSession) -> None:
        """Raise an error if any entity folder has no files, listing all such folders."""
        require_files(spark, map(self.folder, ENTITIES))

    def new_files(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Return a stream of the entity's file URLs, to be passed to `read`."""
        return stream_file_urls(
            spark, self.folder(entity), maxBytesPerTrigger=self.batch_bytes
        )

    def _with_arrival(self, scan_df: DataFrame) -> DataFrame:
        metadata = [
            F.col("_metadata.file_modification_time"),
            F.col("_metadata.file_name"),
        ]
        # A task has fewer rows than a block has bytes, so offset + index increases within a file.
        row_index = F.pmod(F.monotonically_increasing_id(), 1 << _ROW_BITS)
        arrival = zip(
            ARRIVAL_COLUMNS,
            (metadata[0], F.col("_metadata.file_block_start") + row_index),
        )
        file_sort_key = F.struct(*(metadata[::-1] if self.by_name else metadata))
        return scan_df.withColumns({**dict(arrival), EXPORT_FILE: file_sort_key})

    def read(
        self, spark: SparkSession, entity: Entity, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read an entity's folder, or only the given `files`, including arrival order columns."""
        options = {"line_breaks": self.multiline}
        if self.since:
            previous_day = self.since - timedelta(days=1)
            options |= {
                "modifiedAfter": f"{previous_day}T23:59:59.999",
                "timeZone": "UTC",
            }
        source = self.folder(entity) if files is None else files
        reserved = [PROCESSED_AT, EXPORT_FILE]
        if self.plain:
            schema = EXPORT_SCHEMAS[entity.dataset]
            required = [entity.key]
            options |= {
                "reserved": [*reserved, *ARRIVAL_COLUMNS],
                "per_scan": self._with_arrival,
            }
        else:
            schema = DATASET_SCHEMAS[entity.dataset]
            required = [entity.key, *ARRIVAL_COLUMNS]
            options |= {"reserved": reserved}
        return read_exports(spark, source, schema, required, **options)
