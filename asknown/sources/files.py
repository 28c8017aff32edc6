"""Metadata files on any Hadoop-compatible file system: ownership markers and commit records."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

# Marker file for directories created by this library. Spark's readers skip underscore-prefixed files.
OWNER_MARKER = "_asknown"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one had read the table."""


class ForeignFolderError(RuntimeError):
    """A job was asked to overwrite tables in a directory that contains unrelated data."""


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, as required by a catalog."""
        return self._files.makeQualified(self._path).toString()

    def exists(self, suffix: str = "") -> bool:
        return self._files.exists(self._path.suffix(suffix))

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> bool:
        """Create the file atomically by writing and renaming a temp file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path, self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted recursively on application exit."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"could not make the new folder {self._path}")
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete a temporary directory, or a path inside one, without waiting for application exit."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def claim_folder(spark: SparkSession, folder: str, purpose: str) -> None:
    """Write an ownership marker to a new or empty directory, or verify that its marker matches `purpose`.

    Jobs call this before overwriting tables, so that a mistyped path can't cause data loss.
    """
    marker = HadoopPath(spark, f"{folder}/{OWNER_MARKER}")
    if not marker.exists() and all(
        OWNER_MARKER in name for name in HadoopPath(spark, folder).children()
    ):
        marker.create(purpose)
    if not marker.exists() or marker.read_text() != purpose:
        raise ForeignFolderError(
            f"{folder} is in use for something other than {purpose}; choose a new folder"
        )


class CommitRecords:
    """A log of JSON commit records, versioned from 1. The latest record defines the table's current state.

    Data is written to new directories before a commit references it, so a job that fails
    partway through has no effect on readers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its record, or `(0, {})` if there are no commits."""
        log_dir = HadoopPath(self._spark, self._folder)

        def is_unused(version: int) -> bool:
            return not log_dir.exists(f"/{version}.json")

        # Streaming jobs produce many commits, so find the latest by binary search instead of listing the directory.
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )
        return version, json.loads(self._record(version).read_text()) if version else {}

    def append(self, expected_version: int, record: dict[str, Any]) -> None:
        """Append a record. Raise ConcurrentWriteError if `expected_version` is no longer the latest."""
        if not self._record(expected_version + 1).create(
            json.dumps(record, default=str, indent=1)
        ):
            raise ConcurrentWriteError(
                f"another writer has committed to {self._folder}"
            )

    def _record(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{version}.json")
