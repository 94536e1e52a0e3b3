"""Folders on shared storage, with small JSON records for tracking job progress."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUFFIX = ".json"


class Folder:
    """A folder on a Hadoop-compatible file system that stores named, write-once JSON records."""

    def __init__(self, spark: SparkSession, location: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._spark = spark
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location = self._path.toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def subfolders(self) -> list[Folder]:
        """List the immediate subfolders."""
        paths = [
            entry.getPath().toString()
            for entry in self._entries()
            if entry.isDirectory()
        ]
        return [Folder(self._spark, path) for path in paths]

    def names(self) -> list[str]:
        """Return the sorted names of all committed records."""
        file_names = [entry.getPath().getName() for entry in self._entries()]
        return sorted(
            name.removesuffix(SUFFIX) for name in file_names if name.endswith(SUFFIX)
        )

    def read(self, name: str) -> dict:
        """Read and parse a JSON record."""
        stream = self._files.open(self._path.suffix(f"/{name}{SUFFIX}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: dict) -> None:
        """Write a new JSON record."""
        self.write_file(f"{name}{SUFFIX}", json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write to a temporary file, then rename it so that readers never see a partial file."""
        temp_path = self._path.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path.suffix(f"/{name}")):
            raise OSError(f"could not write {name} in {self.location}")

    @contextmanager
    def staging_subfolder(self) -> Iterator[Folder]:
        """Yield a staging subfolder that is deleted on success and kept for recovery on failure."""
        staging_folder = Folder(self._spark, f"{self.location}/{uuid.uuid4().hex}")
        yield staging_folder
        self._files.delete(staging_folder._path, True)

    def _entries(self) -> list:
        return list(self._files.listStatus(self._path)) if self.exists() else []
