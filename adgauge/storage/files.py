"""Metadata files and directory operations on any Hadoop-compatible file system."""

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

_TEMP_SUFFIX = ".draft"

# Directories created by this process, which are the only ones it is allowed to delete.
_CREATED_PATHS: set[str] = set()


class Folder:
    """A directory on a Hadoop file system, such as HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._file_system.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called `name`."""
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """List entry names, excluding temporary files. A missing directory yields an empty list."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return [name for name in names if not name.endswith(_TEMP_SUFFIX)]

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read_note(self, name: str) -> dict:
        """Read and parse a JSON metadata file."""
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Atomically create a JSON metadata file."""
        self.write_file(name, json.dumps(metadata, sort_keys=True).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        if self.holds(name):
            raise FileExistsError(self._child(name).toString())
        temp_name = f"{name}.{uuid.uuid4().hex}{_TEMP_SUFFIX}"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def make_subfolder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        if not self.holds(name):
            self._file_system.mkdirs(self._child(name))
            _CREATED_PATHS.add(self._full_name(name))

    def discard_own(self, name: str) -> None:
        """Delete a subdirectory only if the current process created it."""
        if (qualified_path := self._full_name(name)) in _CREATED_PATHS:
            self._file_system.delete(self._child(name), True)
            _CREATED_PATHS.remove(qualified_path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. `new_name` must not already exist."""
        if not self._file_system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not create {self._full_name(new_name)}")

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set increasing file modification times, ending at the current time. No-op on object stores."""
        for mtime_ms, name in enumerate(names, time.time_ns() // 10**6 - len(names)):
            self._file_system.setTimes(self._child(name), mtime_ms, -1)

    def _full_name(self, name: str) -> str:
        return self._file_system.makeQualified(self._child(name)).toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
