"""Tests that Python worker memory stays bounded regardless of landing folder size."""

import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs as arrow_fs

from stockfeed.sources import landing
from stockfeed.storage.files import FileSystem

MAX_BATCH_BYTES = 2 << 20


@pytest.fixture
def only_small_batches(spark, settings, monkeypatch):
    """Use one shuffle partition and fail on any oversized input or output Arrow batch."""

    def check_sizes(batches):
        for batch in batches:
            if batch.nbytes > MAX_BATCH_BYTES:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_with_size_checks(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: check_sizes(func(check_sizes(batches))), schema
        )

    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_checks)
    settings("spark.sql.shuffle.partitions", 1)


def test_archive_is_unpacked_in_small_batches(spark, tmp_path, only_small_batches):
    content_expr = "binary(repeat(string(id % 10), 100000)) AS content"
    archive_df = spark.range(60).selectExpr("string(id) AS name", content_expr)
    folder = landing.unpack_archive(archive_df, str(tmp_path))

    unpacked_files = {path.name: path.read_text() for path in Path(folder).iterdir()}
    assert unpacked_files == {str(i): str(i % 10) * 100_000 for i in range(60)}


def test_file_listing_uses_bounded_memory(spark, tmp_path, monkeypatch):
    def capture_map_func(df, func, schema):
        map_funcs.append(func)
        return spark.createDataFrame([], schema)

    def count_files() -> int:
        return sum(map(len, map_funcs[0]([pa.record_batch({"id": [0]})])))

    for i in range(4000):
        (tmp_path / f"{i}.tsv").touch()
    map_funcs = []
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", capture_map_func)
    monkeypatch.setattr(landing, "_NAMES_PER_BATCH", 100)
    landing.list_files(spark, str(tmp_path))
    assert count_files() == 4000

    tracemalloc.start()
    count_files()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 400_000


@pytest.mark.parametrize("is_mounted", [True, False])
def test_lists_same_visible_files_across_filesystems(
    spark, tmp_path, monkeypatch, is_mounted
):
    for name in ("in/a", "in/.b", "in/deep/er/cc", "in/_staging/d"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name[4:])
    if not is_mounted:
        filesystem = arrow_fs.SubTreeFileSystem(
            str(tmp_path), arrow_fs.LocalFileSystem()
        )
        monkeypatch.setattr(FileSystem, "for_tasks", lambda *_: (filesystem, "in"))

    for recursive, expected in ((False, {"a": 0}), (True, {"a": 0, "deep/er/cc": 9})):
        files_df = landing.list_files(spark, f"{tmp_path}/in", recursive=recursive)
        assert {row.file_name: row.size for row in files_df.collect()} == expected
