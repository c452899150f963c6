"""Tests for assembling output files from per-task part files, regardless of partitioning."""

import os
import time
from contextlib import ExitStack, suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import desc
from stockfeed.operators import feed, ordering
from stockfeed.operators.rollup import FAMILY_KEY
from stockfeed.session import override_setting
from stockfeed.storage.files import FileSystem
from tests.support.plans import explain_plan

TEXTS_SCHEMA = "file string, run long, position long, text string"


def test_global_row_numbering_adds_no_exchange(spark):
    partitioned_df = ordering.range_partition(spark.range(3, 1003), desc("id"))
    numbered_df = ordering.with_row_number(partitioned_df, "number")

    assert "Exchange" not in explain_plan(numbered_df)
    assert numbered_df.where("id + number = 1003").count() == 1000


def test_chunk_assignment_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def get_remaining_shuffle_bytes() -> int:
        sizes = []
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes.append(path.stat().st_size)
        return sum(sizes)

    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]
    key_exprs = [f"sha2(concat(id, '{name}'), 256) AS {name}" for name in FAMILY_KEY]
    existing_files = list_shuffle_files()
    chunked_df = feed.assign_chunks(spark.range(5000).selectExpr(*key_exprs), 1000)

    # Shuffling the families writes megabytes of data. Cleanup is asynchronous, so poll for it.
    deadline = time.monotonic() + 10
    while get_remaining_shuffle_bytes() > 10_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_remaining_shuffle_bytes() <= 10_000
    assert chunked_df.where("chunk = 4").count() == 1000


def test_setting_override_persists_until_last_overlapping_context_exits(
    spark, settings
):
    settings(key := "spark.sql.shuffle.partitions", 5)
    with ExitStack() as first_override:
        first_override.enter_context(override_setting(spark, key, "77"))
        with override_setting(spark, key, "77"):
            first_override.close()
            assert spark.conf.get(key) == "77"
    assert spark.conf.get(key) == "5"
