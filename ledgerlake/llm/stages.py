"""Checkpoint a stage of a long job to shared storage and clean up its shuffle files."""

from pyspark.sql import DataFrame

from ledgerlake.session import settings
from ledgerlake.storage import pin

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes each, so the Parquet writer checks its buffer size from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` to shared storage and read it back, so the result survives executor loss.

    By default, Spark keeps shuffle files until the next garbage collection. Deleting them eagerly
    limits a job's peak disk usage to that of its largest stage rather than the sum of all stages.
    """
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return pin(df, folder, **_WRITE_OPTIONS)
