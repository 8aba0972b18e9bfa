"""A table's commit log: numbered JSON documents that list the data folders of each version."""

import threading
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql.types import StructType

from ledgerlake.storage import Folder

APPEND = "APPEND"
MERGE = "MERGE"
REPLACE = "REPLACE"
RESTORE = "RESTORE"


class TableError(RuntimeError):
    """Raised when a table or version is missing, or a write is incompatible with the table."""


@dataclass(frozen=True)
class FolderSize:
    file_count: int
    size_bytes: int


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. The defaults describe a table before its first commit.

    `new_folders` contain exactly the rows that this commit inserted or updated. `properties` are
    inherited by later versions, while `metrics` apply only to this commit.
    """

    number: int = -1
    committed_at: datetime = datetime.min.replace(tzinfo=timezone.utc)
    operation: str = ""
    schema: StructType = field(default_factory=StructType)
    rows: int = 0
    folders: Mapping[str, FolderSize] = field(default_factory=dict)
    new_folders: Sequence[str] = field(default_factory=list)
    properties: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, int] = field(default_factory=dict)

    @property
    def file_count(self) -> int:
        return sum(size.file_count for size in self.folders.values())

    @property
    def size_bytes(self) -> int:
        return sum(size.size_bytes for size in self.folders.values())

    def to_json(self) -> dict[str, Any]:
        return vars(self) | {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
            "folders": {name: asdict(size) for name, size in self.folders.items()},
        }

    @classmethod
    def from_json(cls, document: dict[str, Any]) -> "Version":
        decoded = {
            "committed_at": datetime.fromisoformat(document["committed_at"]),
            "schema": StructType.fromJson(document["schema"]),
            "folders": {
                name: FolderSize(**size) for name, size in document["folders"].items()
            },
        }
        return cls(**document | decoded)


def _format_version_filename(number: int) -> str:
    return f"{number:012d}.json"


class VersionLog:
    """An append-only log of table versions, stored as immutable JSON files in one folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._latest = Version()
        self._lock = threading.Lock()

    def latest(self) -> Version | None:
        """Return the latest version, using exponential search to limit file existence checks."""
        with self._lock:
            number, stride = self._latest.number, 1
            while stride:
                if self.folder.exists(_format_version_filename(number + stride)):
                    number, stride = number + stride, stride * 2
                else:
                    stride //= 2
            if number < 0:
                return None
            self._latest = self.get(number)
            return self._latest

    def get(self, number: int) -> Version:
        latest = self._latest
        if number == latest.number >= 0:
            return latest
        if not self.folder.exists(_format_version_filename(number)):
            raise TableError(f"{self.folder.path} has no version {number}")
        return Version.from_json(
            self.folder.read_json(_format_version_filename(number))
        )

    def since(self, start: int) -> Iterator[Version]:
        end = (self.latest() or Version()).number
        return map(self.get, range(max(start, 0), end + 1))

    def at(self, timestamp: datetime) -> Version:
        numbers = range((self.latest() or Version()).number + 1)
        index = bisect_right(
            numbers, timestamp, key=lambda number: self.get(number).committed_at
        )
        if not index:
            raise TableError(
                f"{self.folder.path} has no version as of {timestamp.isoformat()}"
            )
        return self.get(index - 1)

    def add(self, version: Version) -> None:
        """Publish a version, unless another writer has taken its number."""
        with self._lock:
            try:
                self.folder.write_json(
                    _format_version_filename(version.number), version.to_json()
                )
            except FileExistsError as error:
                raise TableError(
                    f"{self.folder.path} was changed by another writer"
                ) from error
            self._latest = version
