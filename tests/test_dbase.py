"""Tests for dBASE decoding, validated against a cell-by-cell reference parser."""

from collections import Counter

import pytest

from stockfeed.plans import dbase as jobs
from stockfeed.plans.feeds_sql import STOCK_FEED
from stockfeed.sources import dbase
from stockfeed.sources.tables import SCHEMAS, read_table
from tests.support import dbase_files
from tests.support.datasets import parametrize_datasets
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    read_parquet_rows,
    read_table_rows,
    write_tables,
)


def parse_files(data_dir: str) -> list[tuple[dict, dbase_files.ParsedFile | None]]:
    files = read_table_rows(data_dir, "dbase_files")
    return [(file, dbase_files.parse_file(file.pop("file_bytes"))) for file in files]


def expected_records(data_dir: str, table: str) -> list[dict]:
    columns = {
        name: dtype for name, dtype in SCHEMAS[table].items() if name != "rec_no"
    }
    return dbase_files.scan(read_table_rows(data_dir, "dbase_files"), table, columns)


def expected_bad_cells(data_dir: str) -> list[dict]:
    converters = {"N": dbase_files.parse_number, "D": dbase_files.parse_date}
    return [
        file
        | {
            "record_no": record_no,
            "field_no": field_no,
            "field_name": name,
            "raw_text": text,
        }
        for file, parsed in parse_files(data_dir)
        if parsed
        for record_no, cells in parsed.live()
        for field_no, (name, field_type, _, _) in enumerate(parsed.descriptors, 1)
        if field_type in converters
        and (text := cells[field_no - 1].strip(" "))
        and converters[field_type](text) is None
    ]


def expected_audit(data_dir: str) -> list[dict]:
    def audit_file(parsed: dbase_files.ParsedFile | None) -> dict:
        if not parsed:
            return {
                "status": "unreadable",
                "declared": None,
                "live": None,
                "deleted": None,
            }
        surplus = parsed.capacity - parsed.declared
        live_count = len(list(parsed.live()))
        return {
            "status": (
                "ok" if surplus == 0 else "surplus" if surplus > 0 else "truncated"
            ),
            "declared": parsed.declared,
            "live": live_count,
            "deleted": len(parsed.records) - live_count,
        }

    return [file | audit_file(parsed) for file, parsed in parse_files(data_dir)]


@parametrize_datasets
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.dbase_stock_scan, "branch_stock"),
        (jobs.dbase_styles_scan, "styles"),
        (jobs.load_dbase_table, "barcodes"),
    ],
)
def test_load_writes_records_and_quarantines_unreadable_files(
    spark, data_dir, output_dir, job, table
):
    assert_same_rows(
        job(spark, data_dir, output_dir), expected_records(data_dir, table)
    )

    quarantined = read_parquet_rows(f"{output_dir}/quarantine/unreadable_{table}_files")
    assert {row["file_id"] for row in quarantined} == {
        file["file_id"]
        for file, parsed in parse_files(data_dir)
        if file["source_table"] == table and not parsed
    }


@parametrize_datasets
def test_file_audit(spark, data_dir):
    assert_same_rows(jobs.dbase_file_audit(spark, data_dir), expected_audit(data_dir))


@parametrize_datasets
def test_bad_cells(spark, data_dir):
    assert_same_rows(
        jobs.dbase_bad_cells(spark, data_dir), expected_bad_cells(data_dir)
    )


@parametrize_datasets
def test_schema_drift(spark, data_dir):
    schemas = [
        (file["source_table"], parsed.descriptors)
        for file, parsed in parse_files(data_dir)
        if parsed
    ]
    table_counts = Counter(table for table, _ in schemas)
    name_counts = Counter(
        (table, name) for table, fields in schemas for name in {f[0] for f in fields}
    )
    descriptor_counts = Counter(
        (table, *field) for table, fields in schemas for field in set(fields)
    )
    drift_df = jobs.dbase_schema_drift(spark, data_dir)

    expected = [
        (
            *key,
            file_count,
            table_counts[key[0]],
            table_counts[key[0]] - name_counts[key[:2]],
        )
        for key, file_count in descriptor_counts.items()
    ]
    assert_same_rows(
        drift_df, [dict(zip(drift_df.columns, row, strict=True)) for row in expected]
    )


def test_converted_cells_match_raw_text(spark, awkward_dir):
    rows = collect_rows(jobs.converted_header_cells(spark, awkward_dir))

    assert len(rows) == len(expected_records(awkward_dir, "styles"))
    for row in rows:
        assert row["lastdelv"] == dbase_files.convert_cell(
            row["lastdelv_text"] or "", "date"
        )
        assert row["sell"] == dbase_files.convert_cell(
            row["sell_text"] or "", "decimal"
        )


@pytest.mark.parametrize("job", [jobs.dbase_file_audit, jobs.converted_header_cells])
def test_large_archived_file_is_split_across_partitions(
    spark, tmp_path, monkeypatch, job
):
    content = dbase_files.build_file(
        [("SELL", "N", 99, 2)], [(" ", ["1.50"])] * 300_000
    )
    files = [{"file_id": 1, "source_table": "styles", "file_bytes": content}]
    for decoder in ("file_audit", "dbase_scan"):
        monkeypatch.setattr(dbase, decoder, lambda slices_df, *_: slices_df)

    slices_df = job(spark, write_tables(tmp_path, dbase_files=files))
    assert slices_df.selectExpr("spark_partition_id()").distinct().count() > 1
