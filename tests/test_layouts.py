"""Tests for the storage layout of the feed, style list, stock and streaming state."""

import os
import re
import threading

import pytest

from stockfeed import Tables
from stockfeed.operators import skew
from stockfeed.operators.feed import build_feed_families, with_listed_styles
from stockfeed.plans import listing
from stockfeed.sources.tables import read_table
from stockfeed.storage import style_list
from stockfeed.storage.files import FileSystem
from stockfeed.storage.style_list import StyleList
from stockfeed.streaming import stream_size_availability
from tests.support.golden import make_change
from tests.support.plans import explain_plan
from tests.support.tables import (
    collect_tuple_counts,
)

SMALL_LOG = [
    make_change(1, "2019-03-04", ("100003", "001", "G"), q11=9),
    make_change(2, "2019-03-04", ("100001", "001", "B"), is_deleted=True),
    make_change(3, "2019-03-04", ("100001", "001", "new"), q11=1),
    make_change(4, "2019-03-04", (None, "001", "A")),
]


def make_refs_df(spark, ref_range: range):
    return spark.range(ref_range.start, ref_range.stop).selectExpr("string(id) AS sku")


def assert_list_is_not_shuffled(plan: str) -> None:
    """Assert that the bucketed style list scan feeds a sort-merge join before any exchange."""
    scan_prefixes = re.split(
        r"FileScan parquet spark_catalog\S+ .*Bucketed: true", plan
    )[:-1]
    parent_operators = [
        re.split("FileScan|Range", prefix)[-1] for prefix in scan_prefixes
    ]
    assert any("Sort [" in ops and "Exchange" not in ops for ops in parent_operators)
    assert not any("Exchange hashpartitioning(sku" in ops for ops in parent_operators)


@pytest.mark.parametrize("small_bytes", [0, 1 << 20])
def test_feed_and_registration_do_not_shuffle_style_list(
    spark, golden_dir, tmp_path, settings, monkeypatch, small_bytes
):
    output_dir = str(tmp_path / "the shop's list")
    listing.register_styles(spark, golden_dir, output_dir)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", small_bytes)
    styles = StyleList.under(spark, output_dir)

    families_df = build_feed_families(
        with_listed_styles(Tables(spark, golden_dir), styles.read())
    )
    assert_list_is_not_shuffled(explain_plan(families_df))
    assert families_df.count() == 5
    unlisted_df = styles.unlisted(make_refs_df(spark, range(100_001, 100_007)))
    assert_list_is_not_shuffled(explain_plan(unlisted_df))
    assert collect_tuple_counts(unlisted_df) == {("100005",): 1}
    assert not spark.catalog.listTables(pattern="stockfeed*")


def test_repeated_registrations_keep_file_count_bounded(
    spark, output_dir, settings, monkeypatch
):
    monkeypatch.setattr(style_list, "FILES_PER_BUCKET", 2)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    styles = StyleList.under(spark, output_dir)
    styles.refill(make_refs_df(spark, range(30)))
    for start in range(0, 140, 20):
        settings("spark.sql.shuffle.partitions", 3 if start > 50 else 4)
        styles.register(make_refs_df(spark, range(start, start + 40)))
        assert len(styles.file_names()) <= 3 * 4

    assert collect_tuple_counts(styles.read()) == {
        (str(ref), True): 1 for ref in range(160)
    }
    assert styles.is_in_step()


def test_skewed_style_list_spreads_hot_key_across_files(spark, output_dir):
    styles = StyleList.under(spark, output_dir)
    styles.start_with(
        spark.range(30_000).selectExpr("if(id % 3 = 0, 'flood', string(id)) AS sku")
    )
    styles.register(make_refs_df(spark, range(3)))

    hot_key_df = styles.read().where("sku = 'flood'")
    assert hot_key_df.selectExpr("input_file_name()").distinct().count() > 1
    assert collect_tuple_counts(styles.read().where("is_new")) == {("0", True): 1}
