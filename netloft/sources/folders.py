"""Helpers for listings, marker files and manifests on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from netloft.session import unique_name

_FILE_SYSTEM_THREADS = 8


class ConcurrentModificationError(RuntimeError):
    """Raised when another run is modifying, or has just modified, the same table."""


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether any path matches ``name``, which may be a glob pattern."""
        return bool(self._files.globStatus(self._at(name)))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._at(pattern)) or ()
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(
                getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(
                    stream
                )
            )
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. Raises ``ConcurrentModificationError`` if it already exists."""
        if self.exists(name):
            raise ConcurrentModificationError(
                f"{self / name} was written by another run"
            )
        temp_name = unique_name("_draft")
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._move(temp_name, name):
            raise ConcurrentModificationError(
                f"{self / name} was written by another run"
            )

    def touch(self, names: Iterable[str]) -> None:
        """Create empty marker files."""
        with ThreadPoolExecutor(_FILE_SYSTEM_THREADS) as pool:
            list(
                pool.map(lambda name: self._files.createNewFile(self._at(name)), names)
            )

    def reveal(self, renames: Mapping[str, str]) -> None:
        """Rename staged files or directories to their final paths, skipping targets that already exist."""
        with ThreadPoolExecutor(_FILE_SYSTEM_THREADS) as pool:
            list(pool.map(self._move, renames.keys(), renames.values()))

    def _move(self, source: str, target: str) -> bool:
        target_path = self._at(target)
        if self._files.exists(target_path):
            return False
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._at(source), target_path):
            raise OSError(f"could not rename {self / source} to {self / target}")
        return True

    @contextmanager
    def lock(self, name: str, force: bool = False) -> Iterator[None]:
        """Hold a lock file. With ``force``, proceed even if another run holds the lock, without releasing it."""
        acquired = self._files.createNewFile(self._at(name))
        if not acquired and not force:
            raise ConcurrentModificationError(
                f"{self / name} is held by another run; use force if that run has died"
            )
        try:
            yield
        finally:
            if acquired:
                self._files.delete(self._at(name), False)


class Manifest:
    """A small, versioned JSON document that lists a table's data directories.

    Data is always written to new directories and becomes visible once a committed version references it.
    Changes are therefore atomic for readers, and a run that fails midway leaves the table unchanged.
    """

    def __init__(self, folder: Folder, name: str = "_versions"):
        self._folder = folder
        self._name = name

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its content, or ``(0, {})`` before the first commit."""
        file_name = self._folder.last(f"{self._name}/*.json")
        if file_name is None:
            return 0, {}
        return int(file_name.removesuffix(".json")), self._folder.read_json(
            f"{self._name}/{file_name}"
        )

    def commit(self, base_version: int, content: Mapping[str, Any]) -> None:
        """Commit version ``base_version + 1``. Fails if another run has already committed that version."""
        self._folder.write_json(f"{self._name}/{base_version + 1:010d}.json", content)
