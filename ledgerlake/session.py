"""Spark session configuration for the library's jobs, and a helper for small report DataFrames."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# No result depends on these settings: dates are derived in UTC explicitly, and unparseable values
# go through `try_` functions. The settings enable skew join handling, cost-based optimization and
# off-heap streaming state.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.cbo.enabled": "true",
    _STATE_STORE: f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# On a local disk Hadoop spawns a process for every checksum file and every checkpoint rename.
_LOCAL_DISK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def _suppress_noisy_logs(spark: SparkSession) -> None:
    """Suppress Py4J's per-thread disconnect messages and Spark's stack traces for glob paths."""
    logging.getLogger("py4j").setLevel(logging.WARNING)
    log4j = getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator")
    log4j.setLevel(
        "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink", "ERROR"
    )


def build_session(
    app_name: str = "ledgerlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for a submitted job; the cluster sets master, memory and partition counts."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    _suppress_noisy_logs(spark)
    return spark


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with partition counts that match `cores`."""
    return build_session(
        settings={
            **_LOCAL_DISK_SETTINGS,
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            **(settings or {}),
        }
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, values: Mapping[str, str | int]) -> SparkSession:
    """Clone the session with config overrides that are isolated from other threads' jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or key.startswith(("spark.ledgerlake.", "fs.")):
            session.conf.set(key, value)
    for key, value in values.items():
        session.conf.set(key, value)
    return session


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small report DataFrame as a local relation, so reading it launches no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
