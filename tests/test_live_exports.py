"""Tests for export files that are partially downloaded or overwritten in place."""

import pytest

from stockfeed.sources.tables import InputError
from stockfeed.storage.style_list import StyleList
from stockfeed.streaming import registration
from stockfeed.streaming.registration import ExportFileRegistration
from tests.support.tables import backdate, read_parquet_rows


@pytest.fixture
def styles(spark, output_dir) -> StyleList:
    style_list = StyleList.under(spark, output_dir)
    style_list.clear()
    return style_list


@pytest.fixture
def drained(spark, exports_dir, output_dir, styles):
    """Provide a function that processes pending exports and returns the listed refs.

    Each call uses a new registration instance to simulate a restart.
    """

    def drain() -> list[str]:
        ExportFileRegistration(spark, str(exports_dir), output_dir).drain()
        return sorted(row["sku"] for row in read_parquet_rows(styles.path))

    return drain


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_partially_downloaded_file_is_reprocessed(exports_dir, drained, encoding):
    path = exports_dir / "products.txt"
    content = "1\tBoot\t100001010\n2\tClog\t100002010\n".encode(encoding)
    for end_offset, expected_refs in [
        (0, []),
        (-9, ["100001"]),
        (None, ["100001", "100002"]),
    ]:
        path.write_bytes(content[:end_offset])
        assert drained() == expected_refs


def test_only_overwritten_file_is_reprocessed(spark, exports_dir, drained, styles):
    path = exports_dir / "products.txt"
    path.write_text("1\t100001010\n")
    (exports_dir / "older.txt").write_text("2\t100002010\n")
    assert drained() == ["100001", "100002"]

    styles.refill(spark.sql("SELECT '100001' AS sku"))
    path.write_text("3\t100003010\n")
    backdate(path, 365)
    assert drained() == ["100001", "100003"]

    styles.clear()
    assert drained() == ["100001", "100002", "100003"]


def test_file_renamed_during_read_raises_input_error(exports_dir, drained, monkeypatch):
    def rename_then_read(*args, original_read=registration.export_blocks):
        path.rename(exports_dir / "renamed.txt")
        return original_read(*args)

    path = exports_dir / "products.txt"
    path.write_text("1\t100001010\n")
    with monkeypatch.context() as patch, pytest.raises(
        InputError, match="products.txt"
    ):
        patch.setattr(registration, "export_blocks", rename_then_read)
        drained()
    assert drained() == ["100001"]
