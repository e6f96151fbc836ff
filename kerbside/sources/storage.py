"""Utilities for small metadata files on any file system Spark is configured to use.

Writes are atomic wherever renames are atomic: HDFS, local and network disks, and object stores with a
hierarchical namespace. Detection of concurrent writers is only guaranteed on HDFS.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same version."""


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any existing path matches the given path or glob."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all paths matching the glob, including directory contents."""
        statuses = self._fs.globStatus(self._path(pattern)) or ()
        return sum(
            (
                status.getLen()
                if status.isFile()
                else self._fs.getContentSummary(status.getPath()).getLength()
            )
            for status in statuses
        )

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted names of the immediate subfolders, or an empty list if ``folder`` does not exist."""
        path = self._path(folder)
        statuses = self._fs.listStatus(path) if self._fs.exists(path) else ()
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def new_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted on application exit. ``parent`` is not deleted."""
        folder = f"{parent}/kerbside-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Atomically rename a file or folder. Return False if ``target`` already exists."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            return False
        self._fs.mkdirs(target_path.getParent())
        try:
            if not self._fs.rename(self._path(source), target_path):
                raise OSError(f"{source} could not be renamed to {target}")
        except (OSError, Py4JJavaError):
            if self._fs.exists(target_path):
                return False
            raise
        return True


class VersionLog:
    """A commit log stored as one JSON file per version, numbered from 0. Each record is written atomically."""

    def __init__(self, files: FileSystem, location: str) -> None:
        self._files = files
        self._drafts = f"{location}/drafts"
        self.folder = f"{location}/versions"

    def __len__(self) -> int:
        """Count versions by binary search, since a stream's log quickly grows too large to list on every batch."""
        upper_bound = 1
        while not self._is_free(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._is_free
        )

    def get(self, version: int) -> dict[str, Any]:
        return json.loads(self._files.read_text(self._file(version)))

    def latest(self) -> dict[str, Any] | None:
        version_count = len(self)
        return self.get(version_count - 1) if version_count else None

    def add(self, version: int, record: dict[str, Any]) -> None:
        temp_path = f"{self._drafts}/{uuid.uuid4().hex}.json"
        self._files.write_text(temp_path, json.dumps(record))
        if not self._files.rename_if_free(temp_path, self._file(version)):
            raise ConcurrentWriteError(
                f"Version {version} in {self.folder} was taken by another writer"
            )

    def _is_free(self, version: int) -> bool:
        return not self._files.exists(self._file(version))

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"


class VersionedFolder:
    """A folder whose contents are replaced atomically, such as a saved model or a batch of update files."""

    def __init__(self, files: FileSystem, location: str) -> None:
        self._location = location
        self._log = VersionLog(files, location)

    def exists(self) -> bool:
        return len(self._log) > 0

    def path(self) -> str:
        """Return the path of the current version."""
        record = self._log.latest()
        if record is None:
            raise FileNotFoundError(f"Nothing has been saved in {self._location}")
        return f"{self._location}/{record['folder']}"

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new folder path and commit it as the current version only on success."""
        version = len(self._log)
        folder = f"data/{uuid.uuid4().hex}"
        write_fn(f"{self._location}/{folder}")
        self._log.add(version, {"folder": folder})
        return f"{self._location}/{folder}"
