"""Tests for export files in each Unicode encoding, validated against whole-file decoding."""

import random

import pytest

from stockfeed.cli import main
from stockfeed.plans.listing import ingest_exports
from stockfeed.sources.tables import read_table
from stockfeed.storage.style_list import StyleList
from stockfeed.streaming.registration import ExportFileRegistration
from tests.support.directory import GOLDEN_FEED
from tests.support.feed_files import read_published_rows
from tests.support.golden import GOLDEN_TABLES
from tests.support.tables import (
    to_multiset,
    collect_rows,
    read_parquet_rows,
    collect_tuple_counts,
)

ENCODINGS = ["UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE", "UTF-32BE"]
GOLDEN_BODY = GOLDEN_TABLES["shop_exports"][0]["body"]


def encode_with_bom(text: str, encoding: str) -> bytes:
    return f"\ufeff{text}".encode(encoding, "surrogatepass")


def test_duplicate_exports_in_any_encoding_register_same_refs_once(
    spark, golden_dir, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "later" / "_partial").mkdir(parents=True)
    (landing_dir / "later" / "_partial" / "9.tsv").write_bytes(b"")
    (landing_dir / "later" / "5.tsv").write_text(GOLDEN_BODY)
    (landing_dir / "later" / "6.tsv").write_bytes(b"")
    (landing_dir / "7.tsv").write_bytes(encode_with_bom("", "UTF-16LE"))
    for export_id, encoding in enumerate(ENCODINGS):
        (landing_dir / f"{export_id}.tsv").write_bytes(
            encode_with_bom(GOLDEN_BODY, encoding)
        )
    listed_df = read_table(spark, golden_dir, "listed_styles")
    expected = len(GOLDEN_BODY), 5, ["100001", "100002", "100006", "100007"], 3

    files = collect_rows(
        ingest_exports(listed_df, str(landing_dir), output_dir).orderBy("export_id")
    )
    assert [tuple(file.values()) for file in files] == [
        *(
            (export_id, encoding, True, *expected)
            for export_id, encoding in enumerate(ENCODINGS)
        ),
        (5, "UTF-8", False, *expected),
        (6, "UTF-8", False, 0, 0, [], 0),
        (7, "UTF-16LE", True, 0, 0, [], 0),
    ]
    dir_args = [
        "--data-dir",
        golden_dir,
        "--exports-dir",
        str(landing_dir),
        "--output-dir",
        output_dir,
    ]
    assert main(["intake", *dir_args]) == 0
    listed_refs = sorted(
        row["sku"] for row in read_parquet_rows(f"{output_dir}/listed_styles")
    )
    assert listed_refs == ["100001", "100002", "100003", "100004", "100006", "100007"]


def test_feed_and_stream_accept_utf16_exports(spark, golden_dir, tmp_path, output_dir):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "products.txt").write_bytes(
        encode_with_bom(GOLDEN_BODY, "UTF-16LE")
    )
    dir_args = ["--data-dir", golden_dir, "--exports-dir", f"{tmp_path}/exports"]
    assert main(["feed", *dir_args, "--output-dir", output_dir, "--skip-weekdays"]) == 0
    assert to_multiset(read_published_rows(output_dir)) == to_multiset(GOLDEN_FEED)

    (tmp_path / "exports" / "more.txt").write_bytes(
        encode_with_bom("1\té🙂0005010\n", "UTF-32BE")
    )
    StyleList.under(spark, output_dir).clear()
    registered_df = ExportFileRegistration(
        spark, f"{tmp_path}/exports", output_dir
    ).drain()
    expected_refs = ["100001", "100002", "100006", "100007", "é🙂0005"]
    assert collect_tuple_counts(registered_df) == {(ref,): 1 for ref in expected_refs}
