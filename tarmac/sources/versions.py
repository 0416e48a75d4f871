"""Atomic, versioned writes backed by a commit log.

Each write goes to a new subdirectory and becomes visible once the next numbered commit file in ``_commits``
records it. Partial writes are never visible, and nothing is overwritten or deleted. Commit files are looked up
by number and cached, so finding new versions needs no directory listing. Each location supports one writer
at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._is_plain_file = self._system.isFile(self._path(str(location)))

    def exists(self, path: str) -> bool:
        """Return whether a path under the location exists. HDFS rejects lookups beneath a regular file."""
        return not self._is_plain_file and self._system.exists(self._path(str(path)))

    def names_in(self, directory: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def size_in_bytes(self, directory: str) -> int:
        return self._system.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex[:8]}")
        with closing(self._system.create(temp_path, False)) as file:
            file.write(text.encode())
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} has been written by someone else.")

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as file:
            return file.readAllBytes().decode()


class Version(NamedTuple):
    """A committed write, with a writer-supplied ``tag`` and, for tables, the ``schema`` as JSON."""

    number: int
    tag: str
    path: str
    schema: dict | None


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = str(root).rstrip("/")
        self._newest = 0
        self.files = HadoopFileSystem(spark, self._root)
        self.version = lru_cache(self._read_version)

    def newest(self) -> Version | None:
        """Find the latest version by exponential search from the last known one. Costs one call if nothing is new."""
        step = 1
        while step:
            if self.files.exists(self._note(self._newest + step)):
                self._newest, step = self._newest + step, 2 * step
            else:
                step //= 2
        return self.version(self._newest) if self._newest else None

    def newest_first(self) -> Iterator[Version]:
        self.newest()
        return map(self.version, range(self._newest, 0, -1))

    @contextmanager
    def new_version(
        self, tag: str, schema: dict | None = None, subdir: str = ""
    ) -> Iterator[Version]:
        """Yield a version to write to and commit it if the block succeeds. If ``subdir`` is given, commit only that."""
        self.newest()
        number = self._newest + 1
        dir_name = f"{number:010d}.{uuid.uuid4().hex[:8]}"
        yield Version(number, tag, f"{self._root}/{dir_name}", schema)
        relative_path = f"{dir_name}/{subdir}".rstrip("/")
        self.files.make_folder(f"{self._root}/{relative_path}")
        self.files.write_text(
            self._note(number), json.dumps([tag, relative_path, schema])
        )

    def _read_version(self, number: int) -> Version:
        tag, relative_path, schema = json.loads(
            self.files.read_text(self._note(number))
        )
        return Version(number, tag, f"{self._root}/{relative_path}", schema)

    def _note(self, number: int) -> str:
        return f"{self._root}/_commits/{number:010d}"
