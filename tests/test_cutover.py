"""Tests for cutover reconciliation against synthetic legacy feed files."""

import json
from pathlib import Path

import pytest

from stockfeed import Tables
from stockfeed.cli import main
from stockfeed.functions.rendering import FEED_COLUMNS
from stockfeed.operators import feed_comparison
from stockfeed.plans.cutover import check_cutover
from tests.support.feed_files import build_feed_bytes
from tests.support.golden import GOLDEN_RECORDS
from tests.support.plans import explain_plan
from tests.support.tables import collect_rows, read_parquet_rows


def write_legacy_files(folder: Path, lines: list[str]) -> str:
    """Write the lines as three chunks, two of which are concatenated in the same file."""
    folder.mkdir()
    (folder / "stock 17.csv").write_bytes(
        build_feed_bytes(lines[:3]) + build_feed_bytes(lines[6:])
    )
    (folder / "stock+4.csv").write_bytes(
        build_feed_bytes(lines[3:6]) + build_feed_bytes([])
    )
    return str(folder)


def test_cutover_ignores_row_order_and_fails_on_malformed_lines(
    spark, golden_dir, tmp_path, output_dir
):
    def run_cutover_command(dir_name: str, lines: list[str]) -> int:
        legacy_dir = write_legacy_files(tmp_path / dir_name, lines)
        path_args = [
            "--data-dir",
            golden_dir,
            "--old-dir",
            legacy_dir,
            "--output-dir",
            output_dir,
        ]
        return main(["cutover", *path_args])

    assert run_cutover_command("equal", GOLDEN_RECORDS[::-1]) == 0
    malformed = ["", '"', GOLDEN_RECORDS[0][:-1], GOLDEN_RECORDS[0] + ',"tenth"']
    assert run_cutover_command("torn", GOLDEN_RECORDS + malformed) == 1

    verdict = json.loads(Path(output_dir, "reports/cutover/verdict.json").read_text())
    assert verdict == {"passed": False, "differing_skus": 0, "quarantined_lines": 4}
    quarantined = read_parquet_rows(f"{output_dir}/quarantine/old_feed_lines")
    assert sorted(row["line"] for row in quarantined) == malformed
    assert {row["file"] for row in quarantined} == {
        f"file:{tmp_path}/torn/stock 17.csv"
    }
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        "quarantine",
        "reports",
    ]


def test_reports_differences_per_sku(spark, golden_dir, tmp_path, output_dir):
    first, second, third, _, *rest = GOLDEN_RECORDS
    lines = [
        first.replace('"5"', '"05"').replace("Leather", '3" heel'),
        *[second] * 2,
        third,
        third.replace("100001010003", "100001010003 "),
        *rest,
    ]
    legacy_dir = write_legacy_files(tmp_path / "old", lines)
    result = check_cutover(Tables(spark, golden_dir), legacy_dir, output_dir)

    assert [
        tuple(row.values()) for row in collect_rows(result.differences.orderBy("sku"))
    ] == [
        ("100001010001", "differs", 1, 1, ["qty", "rem"]),
        ("100001010002", "differs", 2, 1, []),
        ("100001010003 ", "only_old", 1, 0, []),
        ("100001010004", "only_new", 0, 1, []),
    ]
    assert (result.passed, result.quarantined_lines) == (False, 0)
    rows = read_parquet_rows(f"{output_dir}/reports/cutover/rows")
    row_counts = [(row["old_rows"], row["new_rows"]) for row in rows]
    assert sorted(row_counts) == [(0, 1), (0, 1), (1, 0), (1, 0), (2, 1)]


@pytest.mark.parametrize("flood", [200, 6000])
def test_reconciles_non_skewed_skus_in_one_shuffle(spark, monkeypatch, flood):
    def make_skewed_feed(**column_exprs: str):
        hot_sku_expr = (
            "element_at(array('001', '002', '999999010001'), int(id % 3) + 1)"
        )
        column_exprs |= {
            "sku": f"if(id < 50, concat(100000000 + id, '001'), {hot_sku_expr})",
            "ean": "id",
        }
        columns = (f"{column_exprs.get(name, '0')} AS {name}" for name in FEED_COLUMNS)
        return spark.range(50 + 3 * flood).selectExpr(*columns)

    monkeypatch.setattr(feed_comparison, "ROWS_PER_TASK", flood // 2)
    new_feed = make_skewed_feed(qty="int(id IN (7, 51))", price="int(id IN (7, 53))")
    candidates = feed_comparison.find_mismatch_candidates(
        feed_comparison.count_row_occurrences(make_skewed_feed(), new_feed)
    )
    assert explain_plan(candidates).count("Exchange") == 1

    checkpointed = candidates.localCheckpoint()
    assert checkpointed.rdd.getNumPartitions() == 7
    assert [row.sku for row in checkpointed.where("is_whole").collect()] == [
        "100000007001"
    ]
    assert checkpointed.where("size(rows) > 2").isEmpty()
    assert sorted(
        map(tuple, feed_comparison.compute_sku_differences(checkpointed).collect())
    ) == [
        ("001", "differs", flood, flood, ["qty"]),
        ("100000007001", "differs", 1, 1, ["qty", "price"]),
        ("999999010001", "differs", flood, flood, ["price"]),
    ]
