"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from stockfeed.cli import available_jobs, build_parser, main
from tests.support import dbase_files
from tests.support.feed_files import read_folder_contents, read_published_rows
from tests.support.golden import GOLDEN_TABLES, make_header
from tests.support.tables import read_parquet_rows, write_tables


def run_feed_command(data_dir: str, output_dir: str, *options: str) -> int:
    path_args = ["--data-dir", data_dir, "--output-dir", output_dir]
    return main(["feed", *path_args, "--run-date", "2019-03-18", *options])


@pytest.mark.usefixtures("spark")
class TestCommands:
    def test_feed_applies_season_branches_and_chunk_size(self, golden_dir, output_dir):
        options = ["--season", "W18", "--branches", "G", "--chunk-size", "2"]
        assert run_feed_command(golden_dir, output_dir, *options) == 0

        assert sorted(read_folder_contents(f"{output_dir}/feed")) == [
            "stock0.csv",
            "stock1.csv",
        ]
        rows_by_sku = {row["sku"]: row for row in read_published_rows(output_dir)}
        assert rows_by_sku["100001010001"]["qty"] == 2
        assert rows_by_sku["100003010"]["sort_date"] == "2019/09/01"

    def test_strict_mode_exits_with_error_on_validation_failure(
        self, tmp_path, output_dir
    ):
        tables = GOLDEN_TABLES | {"styles": [make_header("100003", None, "1.00")]}
        assert (
            run_feed_command(
                write_tables(tmp_path / "input", **tables), output_dir, "--strict"
            )
            == 1
        )
        assert not Path(output_dir, "feed").exists()

    def test_feed_reads_landed_dbase_files_and_exports(
        self, golden_dir, tmp_path, output_dir
    ):
        stock_fields = [(name, "C", 6, 0) for name in ("REF", "COLOUR", "BRANCH")] + [
            ("Q12", "N", 4, 0)
        ]
        records = [(" ", ["700007", "001", "A", "3"])]
        files = {
            "dbase/branch_stock/1.dbf": dbase_files.build_file(stock_fields, records),
            "dbase/styles/1.dbf": dbase_files.build_file(
                stock_fields[:1], [(" ", ["700007"])]
            ),
            "dbase/barcodes/1.dbf": b"",
            "dbase/listed_styles/1.dbf": b"",
            "exports/fetched_at=2019-03-04/1.tsv": b"1\tboot\t700007010\n",
        }
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True)
            (tmp_path / name).write_bytes(content)

        path_args = [
            "--dbase-dir",
            f"{tmp_path}/dbase",
            "--exports-dir",
            f"{tmp_path}/exports",
        ]
        assert run_feed_command(golden_dir, output_dir, *path_args) == 0
        quantities = [
            (row["sku"], row["qty"]) for row in read_published_rows(output_dir)
        ]
        assert quantities == [("700007010002", 3), ("700007010", 0)]

    def test_run_passes_options_and_saves_result(self, golden_dir, output_dir):
        statement = "SELECT user1 FROM styles WHERE style_ref = ?"
        options = ["--statement", statement, "--values", "100002", "--save", output_dir]
        assert main(["run", "bound_sql_query", "--data-dir", golden_dir, *options]) == 0
        assert read_parquet_rows(output_dir) == [{"user1": "s19"}]


def test_all_jobs_require_only_data_dir():
    parser = build_parser()
    for name, job in available_jobs().items():
        assert parser.parse_args(["run", name, "--data-dir", "tables"]).job is job
