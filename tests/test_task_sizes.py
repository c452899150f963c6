"""Test that per-task memory usage stays bounded as tables grow."""

import re

import pytest

from stockfeed.functions.sizes import QUANTITY_COLUMNS
from stockfeed.operators import changes, control_totals, skew
from tests.support.plans import explain_plan


def make_stock_df(ids_df, units_expr: str = "1"):
    """Build one stock record per ``id``. IDs of 100 and above share a single hot key."""
    key_exprs = [
        "string(least(id, 100)) AS style_ref",
        "string(sign(id)) AS colour",
        "'A' AS branch",
    ]
    null_exprs = (f"int(NULL) AS {name}" for name in QUANTITY_COLUMNS[1:])
    return ids_df.selectExpr(
        *key_exprs, f"{units_expr} AS q11", *null_exprs
    ).localCheckpoint()


def test_control_totals_partition_count_scales_with_input(spark, settings, monkeypatch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(control_totals, "ROWS_PER_TASK", 10)
    df = spark.range(90).selectExpr("id", "nullif(string(id % 3), '0') AS code")
    totals_df = control_totals.control_totals({"codes": df})

    plan_before_shuffle = explain_plan(totals_df).rpartition("Exchange")[2]
    assert re.match(r" hashpartitioning\(.*, 9\)", plan_before_shuffle)
    assert "Aggregate" not in plan_before_shuffle
    assert sorted(map(tuple, totals_df.collect())) == [
        ("codes", "code", 90, 30, 2, "1", "2", None),
        ("codes", "id", 90, 0, 90, "0", "89", 4005),
    ]


@pytest.mark.parametrize("flood", [20, 11_900])
def test_diff_snapshots_partition_count_scales_with_input(
    spark, settings, monkeypatch, flood
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(changes, "RECORDS_PER_TASK", (100 + flood) // 6)
    ids_df = spark.range(100 + flood)
    old_df = make_stock_df(ids_df.where("id != 1"))
    new_df = make_stock_df(ids_df.where("id != 2"), "if(id IN (3, 110), 5, 1)")
    diff_df = changes.diff_snapshots(old_df, new_df)

    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)", explain_plan(diff_df)
    )
    assert partition_counts == (["6", "4", "6", "4"] if flood > 20 else ["6", "6"])
    assert sorted(
        (row.style_ref, row.change_type, row.q11) for row in diff_df.collect()
    ) == [
        ("1", "inserted", 1),
        ("100", "updated", flood + 4),
        ("2", "deleted", None),
        ("3", "updated", 5),
    ]


@pytest.mark.parametrize("flood", [20, 11_900])
def test_changes_are_merged_without_sorting_stock(spark, settings, monkeypatch, flood):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HASHED_ROWS_PER_TASK", 10)
    changes_df = make_stock_df(spark.range(41, 101), "7").selectExpr(
        "*", "style_ref = '41' AS is_deleted"
    )
    merged_df = changes.apply_changes(
        make_stock_df(spark.range(100 + flood)), changes_df
    )

    plan = explain_plan(merged_df)
    assert "Sort" not in plan
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan) == ["6", "6"]
    expected = [(ref, 1 if ref < 41 else 7) for ref in range(101) if ref != 41]
    assert (
        sorted((int(row.style_ref), row.q11) for row in merged_df.collect()) == expected
    )
