"""Replace a published folder only after its new version is fully written.

Spark's overwrite mode deletes before it writes, so a failed run would lose the existing data.
Instead, the new version is staged and renamed into place, and the previous version is archived in
``_replaced/<name>/`` next to it. Concurrent writers to the same target are not supported.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stockfeed.storage.files import FileSystem


@contextmanager
def staged_replace(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield an unused staging path that replaces ``target`` if the block succeeds."""
    fs = FileSystem(spark, target)
    target = fs.absolute(target)
    _finish_or_roll_back_swap(fs, target)
    _finish_update(fs, target)
    with fs.scratch(posixpath.dirname(target)) as staging_dir:
        staging_path = f"{staging_dir}/next"
        yield staging_path
        if fs.exists(target):
            fs.move(target, _outgoing_path(target))
        try:
            fs.move(staging_path, target)
        finally:
            _finish_or_roll_back_swap(fs, target)


@contextmanager
def staged_update(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield an unused staging path whose entries replace the same-named entries in ``target``.

    This overwrites selected partitions and leaves the rest unchanged. A single rename commits the
    whole update: if moving the partitions into place is then interrupted, ``recover`` completes it.
    """
    fs = FileSystem(spark, target)
    target = fs.absolute(target)
    recover(spark, target)
    fs.make_folder(target)
    with fs.scratch(posixpath.dirname(target)) as staging_dir:
        yield f"{staging_dir}/next"
        fs.move(f"{staging_dir}/next", _incoming_path(target))
    _finish_update(fs, target)


def is_being_updated(fs: FileSystem, target: str) -> bool:
    """Return whether an update is incomplete, so readers may see both old and new partitions."""
    return fs.exists(_incoming_path(fs.absolute(target)))


def recover(spark: SparkSession, target: str) -> None:
    """Roll back a swap interrupted between its two renames, and finish any interrupted update."""
    fs = FileSystem(spark, target)
    target = fs.absolute(target)
    _finish_or_roll_back_swap(fs, target)
    _finish_update(fs, target)


def is_published(spark: SparkSession, target: str) -> bool:
    """Run recovery and return whether ``target`` exists. Only its writer should call this."""
    recover(spark, target)
    return FileSystem(spark, target).exists(target)


def new_archive_path(target: str) -> str:
    """Return a timestamped path for archiving the previous contents of ``target``."""
    return f"{posixpath.dirname(_outgoing_path(target))}/{make_timestamp_name()}"


def make_timestamp_name() -> str:
    """Format the current UTC time as a file name that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")


def _outgoing_path(target: str) -> str:
    parent, name = posixpath.split(target)
    return f"{parent}/_replaced/{name}/outgoing"


def _incoming_path(target: str) -> str:
    return f"{posixpath.dirname(_outgoing_path(target))}/incoming"


def _finish_update(fs: FileSystem, target: str) -> None:
    incoming_path = _incoming_path(target)
    if not fs.exists(incoming_path):
        return
    archive_path = new_archive_path(target)
    for name in fs.names(incoming_path, hidden=True):
        if fs.exists(f"{target}/{name}"):
            fs.move(f"{target}/{name}", f"{archive_path}/{name}")
        fs.move(f"{incoming_path}/{name}", f"{target}/{name}")
    fs.move(incoming_path, f"{archive_path}/_incoming")


def _finish_or_roll_back_swap(fs: FileSystem, target: str) -> None:
    """Archive the previous version if the new one is in place; otherwise restore it."""
    outgoing_path = _outgoing_path(target)
    if not fs.exists(outgoing_path):
        return
    if fs.exists(target):
        fs.move(outgoing_path, new_archive_path(target))
    else:
        fs.move(outgoing_path, target)
