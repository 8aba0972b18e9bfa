"""Folder access on any Spark-supported file system, and scratch space shared by the cluster."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Parquet v2 uses delta encoding, which suits increasing IDs and sorted strings.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


class Folder:
    """File listings and small JSON documents under a root path. Never reads or writes table rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def url(self) -> str:
        """Return the fully qualified URL, independent of the session and working directory."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._at(""))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def subfolders(self, name: str = "") -> list[str]:
        children = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(
            child.getPath().getName() for child in children if child.isDirectory()
        )

    def files(self, name: str = "") -> Iterator[str]:
        """Lazily yield the relative paths of non-hidden files at any depth under `name`."""
        if not self.exists(name):
            return
        for status in self._fs.listStatus(self._at(name)):
            child_name = status.getPath().getName()
            if not child_name.startswith(("_", ".")):
                relative_path = f"{name}/{child_name}" if name else child_name
                yield from (
                    self.files(relative_path)
                    if status.isDirectory()
                    else [relative_path]
                )

    def hidden_entries(self) -> Iterator[str]:
        """Yield the URLs of entries, at any depth, with Spark's hidden-file prefix `_` or `.`."""
        glob_prefix = ""
        while len(self._fs.globStatus(self._at(f"{glob_prefix}*"))):
            for status in self._fs.globStatus(self._at(f"{glob_prefix}[_.]*")):
                yield status.getPath().toUri().toString()
            glob_prefix += "[!_.]*/"

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and bytes of Spark output under `name`, from one summary request."""
        summary = self._fs.getContentSummary(self._at(name))
        return (
            summary.getFileCount() - self.exists(f"{name}/_SUCCESS"),
            summary.getLength(),
        )

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON document atomically by renaming a temporary file. Never overwrites."""
        parent, _, basename = name.rpartition("/")
        temp_path = self._at(f"{parent}/.{basename}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str = "") -> str:
        """Generate a unique subfolder name that this instance may later move or delete."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def move_own(self, name: str, target: str) -> bool:
        """Atomically rename a subfolder from `new_subfolder`, unless `target` already exists."""
        if name not in self._made or self.exists(target):
            return False
        self.create(target.rpartition("/")[0])
        if not self._fs.rename(self._at(name), self._at(target)):
            raise OSError(f"{self.path}/{name} could not be renamed to {target}")
        return True

    def remove_own(self, name: str) -> bool:
        """Delete `name` only if it is, or is inside, a subfolder from `new_subfolder`."""
        parts = name.split("/")
        if parts[0] not in self._made or ".." in parts:
            return False
        return self._fs.delete(self._at(name), True)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for data that outlives the call that writes it."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Materialize `rows` in shared storage to truncate lineage and survive executor loss.

    Unlike a checkpoint, the Parquet copy has a known size and supports column pruning.
    `options` are passed to Spark's Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else scratch_path(spark, "pinned")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder path in shared storage and delete the folder on exit."""
    root = Folder(spark, shared_root(spark))
    name = root.new_subfolder("temporary-")
    try:
        yield f"{root.path}/{name}"
    finally:
        root.remove_own(name)
