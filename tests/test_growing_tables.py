"""Tests for detecting appended rows and incrementally maintaining a multi-part table copy."""

from pathlib import Path

import pytest

from stockfeed.sources.live_tables import LiveTables
from stockfeed.sources.tables import InputError, read_table
from tests.support.tables import backdate, land_file, collect_tuple_counts


def make_fingerprinted_tables(
    spark, data_dir: Path, name: str = "listed_styles"
) -> LiveTables:
    tables = LiveTables(spark, str(data_dir), [name])
    tables.consistently(lambda: None)
    return tables


def list_table_files(data_dir: Path, name: str = "listed_styles") -> list[Path]:
    return list((data_dir / f"{name}.parquet").rglob("*.parquet"))


def test_incremental_read_scans_only_new_files(spark, tmp_path):
    (tmp_path / "listed_styles.parquet").mkdir()
    # Deliberately invalid Parquet, so any attempt to read this file fails.
    (old_file := tmp_path / "listed_styles.parquet" / "old.parquet").write_bytes(
        b"not a Parquet file"
    )
    backdate(old_file, 1)
    tables = make_fingerprinted_tables(spark, tmp_path)
    land_file(tmp_path, "listed_styles", [{"sku": "100002"}] * 2)

    added_df = tables.added_rows("listed_styles", tables.stamps["listed_styles"])
    assert collect_tuple_counts(added_df) == {("100002",): 2}


@pytest.mark.parametrize(
    "alter",
    [
        pytest.param(lambda file: file.unlink(), id="gone"),
        pytest.param(lambda file: file.write_bytes(file.read_bytes()), id="rewritten"),
        pytest.param(
            lambda file: land_file(file.parents[1], "listed_styles", [], 9), id="older"
        ),
    ],
)
def test_deleted_rewritten_or_backdated_file_is_not_treated_as_append(
    spark, tmp_path, alter
):
    for ref in ("100001", "100002"):
        land_file(tmp_path, "listed_styles", [{"sku": ref}], days_old=1)
    tables = make_fingerprinted_tables(spark, tmp_path)
    alter(list_table_files(tmp_path)[0])
    assert tables.added_rows("listed_styles", tables.stamps["listed_styles"]) is None


@pytest.mark.parametrize(
    ("create", "fault"), [(Path.touch, "is empty"), (Path.mkdir, "no files")]
)
def test_zero_byte_table_is_rejected(spark, tmp_path, create, fault):
    create(tmp_path / "listed_styles.parquet")
    with pytest.raises(InputError, match=fault):
        make_fingerprinted_tables(spark, tmp_path)


def test_corrupt_state_file_is_not_reported_as_input_error(spark, tmp_path):
    land_file(tmp_path, "listed_styles", [])
    # Deliberately invalid Parquet, so any attempt to read this file fails.
    (tmp_path / "state.parquet").write_bytes(b"not a Parquet file")
    state_df = spark.read.schema("sku string").parquet(f"{tmp_path}/state.parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
        make_fingerprinted_tables(spark, tmp_path).consistently(state_df.collect)
    assert not isinstance(exc_info.value, InputError)
