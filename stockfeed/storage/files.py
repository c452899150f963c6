"""File operations on any file system supported by the session's Hadoop configuration."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int


class FileFingerprint(NamedTuple):
    """Metadata for change detection. ``changed`` (ctime) is mount-only and can't be backdated."""

    size: int
    modified: int
    changed: int = 0


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._jvm = self._gateway.jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.is_mounted = hadoop_fs.getUri().getScheme() == "file"
        # Use the raw file system on mounts to avoid writing checksum files next to published files.
        self._hadoop = hadoop_fs.getRawFileSystem() if self.is_mounted else hadoop_fs

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def for_tasks(self, path: str) -> tuple[arrow_fs.FileSystem, str]:
        """Return the equivalent PyArrow file system and path, for use in Python tasks."""
        uri = self.absolute(path)
        if uri.startswith("file:"):
            return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
        return arrow_fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def folder_size(self, folder: str) -> int:
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def stamp(self, path: str) -> FileFingerprint | None:
        """Return the file's fingerprint, or None if the file does not exist."""
        try:
            if self.is_mounted:
                stat = os.stat(self.absolute(path).removeprefix("file:"))
                return FileFingerprint(stat.st_size, stat.st_mtime_ns, stat.st_ctime_ns)
            status = self._hadoop.getFileStatus(self._path(path))
            return FileFingerprint(status.getLen(), status.getModificationTime())
        except FileNotFoundError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return None

    def names(self, folder: str, hidden: bool = False) -> list[str]:
        """Return a folder's sorted entry names, by default skipping those hidden from Spark."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def files(self, folder: str) -> list[FileInfo]:
        paths = (f"{folder}/{name}" for name in self.names(folder))
        return [FileInfo(path, self.size(path)) for path in paths]

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; fails if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file; fails if it exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)

    def can_concat(self, path: str) -> bool:
        """Return whether the file system supports block-level concatenation, as HDFS does."""
        capability = "fs.capability.paths.concat"
        return not self.is_mounted and self._hadoop.hasPathCapability(
            self._path(path), capability
        )

    def concat(self, target: str, sources: Sequence[str]) -> None:
        """Move the blocks of ``sources`` to the end of ``target``. All must be in one folder."""
        paths = self._gateway.new_array(self._path, len(sources))
        for index, source in enumerate(sources):
            paths[index] = self._path(source)
        self._hadoop.concat(self._path(target), paths)

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a unique staging folder under ``parent`` and delete it on exit.

        The library only ever deletes these folders and what it has put into them.
        """
        staging_dir = f"{parent}/_staging/{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._hadoop.delete(self._path(staging_dir), True)
