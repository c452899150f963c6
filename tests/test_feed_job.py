"""End-to-end tests for the feed job, from input tables to output files."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockfeed import FeedConfig
from stockfeed.plans import feeds, feeds_sql, stages_sql
from stockfeed.sources.tables import InputError
from tests.support.feed_files import (
    build_feed_bytes,
    read_folder_contents,
    parse_feed,
    read_published_rows,
)
from tests.support.golden import (
    GOLDEN_FAMILIES,
    GOLDEN_RECORDS,
    GOLDEN_TABLES,
    HEADER_LINE,
    make_header,
    make_stock_record,
)
from tests.support.tables import (
    to_multiset,
    land_file,
    collect_rows,
    run_sql,
    read_parquet_rows,
    collect_tuple_counts,
    write_tables,
)

MONDAY = date(2019, 3, 18)
SUNDAY = date(2019, 3, 17)


def test_feed_file_matches_golden_records(spark, golden_dir, output_dir):
    for _ in range(2):
        feeds.stock_feed(spark, golden_dir, output_dir)

    ((name, content),) = read_folder_contents(f"{output_dir}/feed").items()
    assert name == "stock.csv"
    assert content.startswith(build_feed_bytes([]))
    assert len(content) == len(build_feed_bytes(GOLDEN_RECORDS))
    for family in GOLDEN_FAMILIES:
        assert "\r\n".join(["", *family, ""]).encode() in content
    listed_refs = sorted(
        row["sku"] for row in read_parquet_rows(f"{output_dir}/listed_styles")
    )
    assert listed_refs == ["100001", "100002", "100003", "100004", "100006", "100007"]


def test_chunks_keep_families_intact_and_overwrite_previous_output(
    spark, golden_dir, output_dir
):
    feeds.stock_feed_chunked(spark, golden_dir, output_dir, chunk_size=2)
    first, second, third, fourth, fifth = GOLDEN_FAMILIES
    assert read_folder_contents(f"{output_dir}/feed") == {
        "stock0.csv": build_feed_bytes(first + second),
        "stock1.csv": build_feed_bytes(third + fourth),
        "stock2.csv": build_feed_bytes(fifth),
    }

    feeds.stock_feed_chunked(spark, golden_dir, output_dir, chunk_size=5)
    assert read_folder_contents(f"{output_dir}/feed") == {
        "stock0.csv": build_feed_bytes(GOLDEN_RECORDS)
    }


def test_manifest_matches_chunk_files(spark, awkward_dir, output_dir):
    feeds.stock_feed_chunked(spark, awkward_dir, output_dir, chunk_size=7)
    files = read_folder_contents(f"{output_dir}/feed")
    manifest = collect_rows(feeds.feed_chunk_manifest(spark, awkward_dir, chunk_size=7))

    assert {f"stock{row['chunk']}.csv": row["feed_rows"] for row in manifest} == {
        name: len(parse_feed(content)) for name, content in files.items()
    }
    assert sum(row["families"] != 7 for row in manifest) <= 1


@pytest.mark.parametrize(
    ("chunk_size", "name"), [(None, "stock.csv"), (10, "stock0.csv")]
)
def test_empty_feed_writes_single_header_only_file(
    spark, empty_dir, output_dir, chunk_size, name
):
    feeds.stock_feed(spark, empty_dir, output_dir, FeedConfig(chunk_size=chunk_size))
    assert read_folder_contents(f"{output_dir}/feed") == {name: build_feed_bytes([])}


def test_feed_file_lines_match_written_file(spark, data_dir, output_dir):
    numbered_lines = sorted(
        collect_tuple_counts(
            feeds.feed_file_lines(spark, data_dir, output_dir)
        ).elements()
    )
    line_numbers, (header, *records) = zip(*numbered_lines, strict=True)

    assert line_numbers == tuple(range(1, len(line_numbers) + 1))
    assert header == HEADER_LINE
    assert (
        build_feed_bytes(records) == Path(output_dir, "feed", "stock.csv").read_bytes()
    )
    assert sorted(records) == sorted(
        run_sql(data_dir, stages_sql.FEED_RECORDS)["line"].to_pylist()
    )


def test_strict_mode_keeps_previous_feed_and_reports_blocking_styles(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "input", **GOLDEN_TABLES)
    land_file(data_dir, "styles", [make_header("100005", None, "1.00")])
    assert feeds.stock_feed_strict(spark, data_dir, output_dir).isEmpty()
    published_files = read_folder_contents(f"{output_dir}/feed")
    assert len(published_files["stock.csv"]) == len(build_feed_bytes(GOLDEN_RECORDS))

    land_file(data_dir, "styles", [make_header("100003", None, "1.00")])
    blocking_df = feeds.stock_feed_strict(spark, data_dir, output_dir)

    assert list(collect_tuple_counts(blocking_df)) == [("100003", "100003010", 2)]
    assert read_folder_contents(f"{output_dir}/feed") == published_files
    runs = sorted(read_folder_contents(f"{output_dir}/runs").items())
    assert [json.loads(run)["outcome"] for _, run in runs] == ["published", "failed"]


def test_undated_styles_are_published_and_reported_by_default(
    spark, tmp_path, output_dir
):
    tables = GOLDEN_TABLES | {"styles": [make_header("100003", None, "1.00")]}
    feeds.stock_feed(spark, write_tables(tmp_path / "input", **tables), output_dir)

    assert [row["sort_date"] for row in read_published_rows(output_dir)] == ["", ""]
    assert read_parquet_rows(f"{output_dir}/reports/undated_styles") == [
        {"style_ref": "100003", "parent_sku": "100003010", "blocked_rows": 2}
    ]


def test_missing_table_or_column_fails_before_writing_output(
    spark, tmp_path, output_dir
):
    data_dir = tmp_path / "input"
    for name in GOLDEN_TABLES.keys() - {"barcodes"}:
        land_file(data_dir, name, GOLDEN_TABLES[name])
    with pytest.raises(InputError, match="barcodes is missing"):
        feeds.stock_feed(spark, str(data_dir), output_dir)

    pq.write_table(
        pa.table({"rec_no": [1], "t2t_code": ["1"]}), data_dir / "barcodes.parquet"
    )
    with pytest.raises(InputError, match="lacks the columns ean_code"):
        feeds.stock_feed(spark, str(data_dir), output_dir)
    assert not Path(output_dir).exists()


def test_branch_feeds_are_partitioned_into_branch_folders(
    spark, awkward_dir, output_dir
):
    feeds.branch_feeds(spark, awkward_dir, output_dir)

    written_rows = []
    for name, content in read_folder_contents(f"{output_dir}/branch_feeds").items():
        folder = Path(name).parent.name
        branch = (
            bytes.fromhex(folder[4:]).decode() if folder.startswith("hex-") else folder
        )
        written_rows += [row | {"branch": branch} for row in parse_feed(content)]
    assert to_multiset(written_rows) == to_multiset(
        run_sql(awkward_dir, feeds_sql.BRANCH_FEEDS).to_pylist()
    )


@pytest.mark.parametrize("partitions", [4, 32])
def test_branch_files_are_chunked_in_key_order(
    spark, tmp_path, output_dir, settings, partitions
):
    data_dir = write_tables(tmp_path / "input", **GOLDEN_TABLES)
    land_file(
        data_dir, "branch_stock", [make_stock_record("100005", "001", "C", q11=1)]
    )
    settings("spark.sql.shuffle.partitions", partitions)
    feeds.branch_feeds(spark, data_dir, output_dir, families_per_file=2)

    files = read_folder_contents(f"{output_dir}/branch_feeds")
    assert {
        name: [row["sku"][:6] for row in parse_feed(content)]
        for name, content in files.items()
    } == {
        "A/stock0.csv": ["100001"] * 6 + ["100002"] * 2,
        "A/stock1.csv": ["", "002"],
        "B/stock0.csv": ["100001"] * 2,
        "C/stock0.csv": [],
        "G/stock0.csv": ["100001"] * 3 + ["100002"] * 2,
        "G/stock1.csv": ["100003"] * 2,
    }


def test_empty_chunks_are_written_unless_trailing(spark, tmp_path, output_dir):
    # A family with no SKU segment and no sizes is still numbered but produces no rows.
    stock_records = [make_stock_record(ref, "004", "A") for ref in ("100001", "100003")]
    tables = GOLDEN_TABLES | {
        "branch_stock": [
            *stock_records,
            make_stock_record("100002", "002", "A", q11=1, ly11=1),
        ]
    }
    feeds.stock_feed_chunked(
        spark, write_tables(tmp_path, **tables), output_dir, chunk_size=1
    )

    assert read_folder_contents(f"{output_dir}/feed") == {
        "stock0.csv": build_feed_bytes([]),
        "stock1.csv": build_feed_bytes(GOLDEN_FAMILIES[1]),
    }
