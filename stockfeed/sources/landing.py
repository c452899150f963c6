"""Landing folder utilities: restore archived files, list files and read byte ranges.

Spark cannot write arbitrary files, skips empty files and only reads binary files in full, so tasks
use Arrow's file systems for these operations. Landed files are named by arrival number, e.g.
``17.dbf``.
"""

import functools
import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockfeed.session import override_setting, get_shuffle_partitions
from stockfeed.sources.tables import InputError
from stockfeed.storage.files import FileSystem
from stockfeed.storage.workspace import shuffle_cleanup, ship_package

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A task emits an output batch whenever its buffered results reach this size.
_BATCH_BYTES = 1 << 20
_BUFFER_BYTES = 64 << 10
_NAMES_PER_BATCH = 10_000

# At its default, this setting lets Spark send Python thousands of whole files in one batch.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark and Python error names for a corrupt or missing file. They precede the path in the message.
_READ_FAILURE_PATTERN = (
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|PATH_NOT_FOUND|FileNotFound"
)


def file_id(path: Column | str) -> Column:
    """Extract the arrival number from a file name, falling back to a stable hash of the name."""
    name = substring_index(path, "/", -1)
    arrival_number = regexp_extract(name, r"\A(-?[0-9]+)\.\w+\z", 1).try_cast("bigint")
    return coalesce(arrival_number, xxhash64(name))


def unpack_archive(archive: DataFrame, folder: str) -> str:
    """Write each row's binary ``content`` to its relative ``name`` and return the new subfolder.

    Rows that share a name are duplicate deliveries of one file. Null content yields an empty file.
    """
    spark = archive.sparkSession
    landing_path = f"{folder}/{uuid.uuid4().hex}"
    FileSystem(spark, landing_path).make_folder(landing_path)
    fs, root = FileSystem(spark, landing_path).for_tasks(landing_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        create_folder = functools.cache(fs.create_dir)
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values(), strict=True):
                parent = posixpath.dirname(f"{root}/{name}")
                # Write to a hidden temp file so that a failed task never exposes a partial file.
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                create_folder(parent)
                with fs.open_output_stream(temp_path, compression=None) as output:
                    output.write(content or b"")
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files = archive.select("name", "content").dropDuplicates(["name"])
    with shuffle_cleanup(spark), override_setting(spark, _ARROW_BATCH_BYTES_KEY, "1m"):
        files.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()
    return landing_path


def require_folder(spark: SparkSession, folder: str) -> None:
    if not FileSystem(spark, folder).exists(folder):
        raise InputError(f"the landing folder is missing: {folder}")


@contextmanager
def translate_read_errors(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Re-raise read failures for files at or under ``paths`` as ``InputError``.

    Tasks and streams wrap these failures in various exception types that keep only the message.
    All other errors propagate unchanged, including those about a job's own files.
    """
    try:
        yield
    except Exception as error:
        absolute_paths = (
            FileSystem(spark, path).absolute(path).removeprefix("file:")
            for path in paths
        )
        pattern = rf"\[?(?:{_READ_FAILURE_PATTERN}).*(?:{'|'.join(map(re.escape, absolute_paths))})(?![\w-]).*"
        if failure := re.search(pattern, unquote(str(error))):
            raise InputError(f"an input file cannot be read: {failure[0]}") from error
        raise


def list_files(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str] = ("",),
    recursive: bool = False,
) -> DataFrame:
    """List each file's ``file_id``, relative ``file_name`` and ``size``, one task per subfolder."""
    for subfolder in subfolders:
        require_folder(spark, posixpath.join(folder, subfolder))
    ship_package(spark)
    fs, root = FileSystem(spark, folder).for_tasks(folder)
    schema = pa.schema({"file_name": pa.string(), "size": pa.int64()})

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subfolder in (
            subfolders[n] for batch in batches for n in batch["id"].to_pylist()
        ):
            files = _list_visible_files(fs, root, subfolder, recursive)
            while entries := list(islice(files, _NAMES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(entries, schema)

    subfolder_ids = spark.range(len(subfolders), numPartitions=len(subfolders))
    listing = subfolder_ids.mapInArrow(list_folders, "file_name string, size bigint")
    return listing.select(file_id("file_name").alias("file_id"), "*")


def to_file_listing(binary_files: DataFrame, folder: str, *keep: Column) -> DataFrame:
    """Convert a ``binaryFile`` scan, which omits empty files, to the ``list_files`` schema.

    No content is read, but the planner estimates this listing and anything read through it at
    roughly the size of the files. It would treat any other listing as tiny and broadcast it.
    """
    spark = binary_files.sparkSession
    root = FileSystem(spark, folder).absolute(folder).rstrip("/")
    name = substr("path", lit(len(root) + 2)).alias("file_name")
    size = col("length").alias("size")
    listing = binary_files.select(file_id("path").alias("file_id"), name, size, *keep)
    # Coalesce because Spark plans a task for every few files, even though none is opened.
    return listing.coalesce(get_shuffle_partitions(spark))


def list_files_with_stats(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str] = ("",),
    recursive: bool = False,
) -> DataFrame:
    """Return the ``list_files`` rows, including empty files, with size statistics for the planner."""
    empty_files = list_files(spark, folder, subfolders, recursive).where("size = 0")
    paths = [posixpath.join(folder, subfolder) for subfolder in subfolders]
    binary_files = spark.read.load(paths, "binaryFile", recursiveFileLookup=recursive)
    return to_file_listing(binary_files, folder).where("size > 0").union(empty_files)


def split_files(files: DataFrame, slice_bytes: int) -> DataFrame:
    """Return one row per file slice, from byte ``start`` up to ``stop``. Empty files get one slice."""
    start_offsets = expr(
        f"explode(sequence(0L, greatest(size - 1, 0), {slice_bytes}L))"
    )
    return files.withColumn("start", start_offsets).withColumn(
        "stop", expr(f"start + {slice_bytes}")
    )


def distribute_slices(files: DataFrame, slice_bytes: int) -> DataFrame:
    """Split the listed files into slices and repartition them before any content is read."""
    return split_files(files, slice_bytes).repartition(
        get_shuffle_partitions(files.sparkSession)
    )


def with_content(slices: DataFrame, folder: str) -> DataFrame:
    """Add ``content``: the bytes of ``file_name`` from ``start`` up to ``stop``."""
    return read_in_tasks(
        slices, folder, read_range, ["start", "stop"], "content binary"
    )


def read_range(file: BinaryIO, start: int, stop: int) -> tuple[bytes]:
    file.seek(start)
    return (file.read(stop - start),)


def read_in_tasks(
    requests: DataFrame,
    folder: str,
    read: Callable[..., tuple],
    arg_columns: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Call ``read`` with each row's open file and ``arg_columns``, and add the results as columns."""
    ship_package(requests.sparkSession)
    fs, root = FileSystem(requests.sparkSession, folder).for_tasks(folder)
    result_schema = StructType.fromDDL(result_ddl)
    fields = list(to_arrow_schema(result_schema))

    def read_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows = zip(
            *batch.select(["file_name", *arg_columns]).to_pydict().values(), strict=True
        )
        for name, file_rows in groupby(rows, itemgetter(0)):
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{name}"), _BUFFER_BYTES
            ) as file:
                yield from (read(file, *values) for _, *values in file_rows)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_size = [], 0
            for rows_read, result in enumerate(read_rows(batch), 1):
                buffer.append(result)
                buffer_size += _value_length(result)
                if buffer_size >= _BATCH_BYTES or rows_read == len(batch):
                    output_batch = batch.slice(rows_read - len(buffer), len(buffer))
                    for field, values in zip(
                        fields, zip(*buffer, strict=True), strict=True
                    ):
                        output_batch = output_batch.append_column(
                            field, pa.array(values, field.type)
                        )
                    yield output_batch
                    buffer, buffer_size = [], 0

    return requests.mapInArrow(
        process_batches, StructType([*requests.schema, *result_schema])
    )


def _list_visible_files(
    fs: arrow_fs.FileSystem, root: str, subfolder: str, recursive: bool
) -> Iterator[dict]:
    for name, size in _entries(fs, posixpath.join(root, subfolder)):
        if name.startswith(("_", ".")):
            continue
        if size is not None:
            yield {"file_name": posixpath.join(subfolder, name), "size": size}
        elif recursive:
            yield from _list_visible_files(
                fs, root, posixpath.join(subfolder, name), recursive
            )


def _entries(fs: arrow_fs.FileSystem, folder: str) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for each file in a folder and ``(name, None)`` for each subfolder.

    Arrow loads a whole listing at once, so local and mounted folders use the lazy ``os.scandir``.
    """
    if not isinstance(fs, arrow_fs.LocalFileSystem):
        for info in fs.get_file_info(arrow_fs.FileSelector(folder)):
            if info.is_file or info.type == arrow_fs.FileType.Directory:
                yield info.base_name, info.size if info.is_file else None
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            # A file may be renamed while the folder is being listed.
            with suppress(FileNotFoundError):
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.stat().st_size if entry.is_file() else None


def _value_length(value: object) -> int:
    if isinstance(value, list | tuple):
        return sum(map(_value_length, value))
    return len(value) if isinstance(value, bytes | str) else 0
