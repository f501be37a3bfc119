"""Path utilities for any file system Spark can write to. Handles only path operations and small metadata files."""

from __future__ import annotations

import json
import os
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration. Join paths with ``/``."""

    def __init__(self, spark: SparkSession, uri: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.uri = os.fspath(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.uri}/{name}")
        child._file_system = self._file_system
        return child

    def __repr__(self) -> str:
        return self.uri

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.spark,
            self._file_system.makeQualified(self._path).getParent().toString(),
        )

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves to the same path in every session."""
        return self._file_system.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def contains(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._path))

    def entries(self) -> list[str]:
        """List entry names, excluding those Spark treats as hidden. A missing directory gives an empty list."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist, creating parent directories as needed."""
        if target.exists():
            raise FileExistsError(f"cannot move {self}: {target} exists")
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def write_json(self, payload: Any) -> None:
        """Atomically create a small JSON file."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(payload, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A new, uniquely named temporary directory. This is the only kind of path the library ever deletes.

    It is deleted when its ``with`` block exits or, without one, when the Spark application ends.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
