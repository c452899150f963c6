"""Consistent reads of Parquet input tables that have concurrent writers.

Reads are optimistic: fingerprint, read, then fingerprint again. A fingerprint is four numbers
regardless of file count, yet it shows whether changes were append-only and which files are new.
A job can therefore read a growing table incrementally, without reopening its old files.
"""

import logging
import posixpath
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, unix_millis, xxhash64

from stockfeed.sources.landing import list_files, translate_read_errors
from stockfeed.sources.tables import (
    ConcurrentModificationError,
    InputError,
    require_table_path,
    read_table,
    table_path,
)
from stockfeed.storage.files import FileSystem

logger = logging.getLogger(__name__)

MAX_READ_ATTEMPTS = 3

# Spark and Hadoop keep this folder in a table until a write is fully committed.
_UNCOMMITTED_DIR = "_temporary"

Result = TypeVar("Result")


class TableFingerprint(NamedTuple):
    """A table's file count, total size, file listing digest and latest modification time."""

    files: int
    size: int
    digest: int
    newest: int


class LiveTables:
    """Reader for a folder's named tables. ``stamps`` holds fingerprints from the last read's start."""

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str]) -> None:
        self._spark = spark
        self._folder = folder
        self._names = names
        self._store = FileSystem(spark, folder)
        self.stamps: dict[str, TableFingerprint] = {}

    def consistently(self, read: Callable[[], Result]) -> Result:
        """Call ``read``, retrying on concurrent changes. It must call ``confirm`` before committing.

        Raises ``InputError`` if a table is missing, partially written or corrupt, or keeps changing.
        """
        for attempt in range(1, MAX_READ_ATTEMPTS + 1):
            with self.reading():
                self.stamps = self._checked_stamps()
                try:
                    return read()
                except ConcurrentModificationError as error:
                    changed_tables = str(error)
                except Exception:
                    # A concurrent overwrite can make a read fail with any exception type.
                    if not (changed_tables := self._changing()):
                        raise
            logger.info("%s changed during read %d", changed_tables, attempt)
        raise InputError(
            f"in {self._folder}, {changed_tables} kept changing while being read"
        )

    def confirm(self) -> None:
        """Raise ``ConcurrentModificationError`` if the fingerprints no longer match ``stamps``."""
        if changed_tables := self._changing():
            raise ConcurrentModificationError(changed_tables)

    def reading(self) -> AbstractContextManager[None]:
        """Return a context manager that re-raises read failures on these tables as ``InputError``."""
        return translate_read_errors(
            self._spark, *(table_path(self._folder, x) for x in self._names)
        )

    def require_filled(self) -> None:
        """Reject zero-byte Parquet files, such as one whose copy has just started.

        Spark fails on any other partially written file, but treats a zero-byte file as having no
        rows. A stream would never reprocess it.
        """
        paths = [
            require_table_path(self._spark, self._folder, name) for name in self._names
        ]
        file_paths = list(filter(self._store.is_file, paths))
        empty_file = next(
            (posixpath.basename(x) for x in file_paths if not self._store.size(x)), None
        )
        if not empty_file and (
            folders := [posixpath.basename(x) for x in paths if x not in file_paths]
        ):
            files = list_files(self._spark, self._folder, folders, recursive=True)
            zero_byte_files = files.where(
                "size = 0 AND endswith(file_name, '.parquet')"
            )
            (empty_file,) = zero_byte_files.select(F.min("file_name")).first()
        if empty_file:
            raise InputError(f"in {self._folder}, {empty_file} is empty")

    def added_rows(self, name: str, since: TableFingerprint) -> DataFrame | None:
        """Return the rows of files added after ``since``, without reading any other file.

        Returns None if an incremental read is not possible: a file was deleted or rewritten, or
        arrived with an older modification time.
        """
        if _compute_fingerprints(
            self._files(name).where(col("modified") <= since.newest)
        ) != {name: since}:
            return None
        is_new_file = (
            unix_millis(col("_metadata.file_modification_time")) > since.newest
        )
        return read_table(self._spark, self._folder, name).where(is_new_file)

    def _checked_stamps(self) -> dict[str, TableFingerprint]:
        self.require_filled()
        for name in self._names:
            if self._store.exists(
                marker := f"{table_path(self._folder, name)}/{_UNCOMMITTED_DIR}"
            ):
                raise InputError(
                    f"table {name} is being written, or its writer has left {marker}"
                )
        fingerprints = self._current_stamps()
        if empty_tables := [name for name in self._names if name not in fingerprints]:
            raise InputError(
                f"in {self._folder}, there are no files of {', '.join(empty_tables)}"
            )
        return fingerprints

    def _current_stamps(self) -> dict[str, TableFingerprint]:
        return _compute_fingerprints(
            reduce(DataFrame.union, map(self._files, self._names))
        )

    def _changing(self) -> str:
        current = self._current_stamps()
        return ", ".join(
            name for name in self._names if current.get(name) != self.stamps[name]
        )

    def _files(self, name: str) -> DataFrame:
        path = table_path(self._folder, name)
        files = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        modified = unix_millis("modificationTime").alias("modified")
        return files.select(lit(name).alias("name"), "path", "length", modified)


def _compute_fingerprints(files: DataFrame) -> dict[str, TableFingerprint]:
    digest = bit_xor(xxhash64("path", "length", "modified"))
    table_stats = files.groupBy("name").agg(
        count("*"), F.sum("length"), digest, F.max("modified")
    )
    return {name: TableFingerprint(*values) for name, *values in table_stats.collect()}
