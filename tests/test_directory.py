"""Tests for jobs that read the stock system directory, using the golden tables as dBASE files."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from stockfeed.cli import main
from stockfeed.plans import feeds
from tests.support.directory import GOLDEN_FEED, build_table_file
from tests.support.tables import assert_same_rows, read_parquet_rows

SUNDAY = date(2019, 3, 17)
MONDAY = date(2019, 3, 18)


@pytest.mark.parametrize("layout", [[], ["--by-branch"]])
def test_migration_writes_control_totals_and_tables_usable_downstream(
    spark, stock_dir, golden_dir, output_dir, layout
):
    (stock_dir / "Desc.dbf").write_bytes(build_table_file([], {"SKU": "sku"}))
    dir_args = ["--stock-dir", str(stock_dir), "--output-dir", output_dir]
    assert main(["migrate", *dir_args, *layout]) == 0
    assert Path(output_dir, "branch_stock.parquet", "branch_folder=A").exists() == bool(
        layout
    )

    rows = [
        tuple(row.values())
        for row in read_parquet_rows(f"{output_dir}/reports/control_totals")
    ]
    totals = {f"{table}.{column}": metrics for table, column, *metrics in rows}
    assert len(rows) == len(totals) == 47
    assert totals["branch_stock.q11"] == [11, 2, 8, "0", "100", 131]
    assert totals["branch_stock.q22"] == [11, 11, 0, None, None, None]
    assert totals["styles.sell"] == [6, 0, 6, "10.00", "60.00", Decimal("190.49")]
    assert totals["styles.lastdelv"] == [6, 0, 6, "2016-02-29", "2019-02-28", None]
    assert totals["styles.user1"] == [6, 1, 3, "S19", "s19", None]
    assert totals["barcodes.rec_no"] == [5, 0, 5, "2", "6", 20]
    assert totals["listed_styles.sku"] == [0, 0, 0, None, None, None]

    Path(output_dir, "shop_exports.parquet").symlink_to(
        f"{golden_dir}/shop_exports.parquet"
    )
    exported_rows = [row for row in GOLDEN_FEED if row["price"] not in ("35.5", "10")]
    assert_same_rows(feeds.feed_preview(spark, output_dir), exported_rows)
