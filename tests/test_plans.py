"""Check physical query plans for scalability regressions."""

import re

import pytest

from stockfeed import Tables
from stockfeed.operators import feed, skew
from stockfeed.plans import (
    barcodes,
    dbase,
    enquiries,
    estimates,
    feed_audits,
    feeds,
    feeds_sql,
    listing,
    stock_reports,
)
from stockfeed.storage.files import FileSystem
from tests.support.plans import explain_plan
from tests.support.tables import assert_matches_sql


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(settings, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize(
    "job",
    [
        feeds.feed_preview,
        feed_audits.stock_exclusion_reasons,
        feed_audits.join_fanout_audit,
        listing.listing_status,
        listing.export_line_audit,
        barcodes.barcode_validation,
        dbase.dbase_file_audit,
        enquiries.style_stock_lookup,
        enquiries.delivery_recency,
        estimates.approx_branch_overlap,
        stock_reports.stock_valuation_cube,
        stock_reports.transfer_plan,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, golden_dir, job):
    plan = explain_plan(job(spark, golden_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_feed_scans_stock_once_and_pushes_down_branch_filter(spark, golden_dir):
    plan = explain_plan(feeds.feed_preview(spark, golden_dir), "formatted")

    assert plan.count("branch_stock.parquet") == 1
    assert re.search(r"PushedFilters: .*In\(branch, \[A,G\]\)", plan)


def test_barcodes_are_shuffled_once_except_for_slot_only_skus(spark, golden_dir):
    plan = explain_plan(feeds.feed_preview(spark, golden_dir), "formatted")

    assert plan.count("barcodes.parquet") - plan.count("In(t2t_code, [001,") == 1
    # One shuffle each for all barcodes, barcodes of slot-only SKUs and stock totals.
    assert plan.count("hashpartitioning(_prefix") == 3


def test_building_feed_triggers_no_spark_jobs(spark, golden_dir):
    tables = Tables(spark, golden_dir)
    tables.require(*feed.FEED_INPUTS, "shop_exports")
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()

    feed.feed_rows(feed.build_feed_families(feed.preview_registration(tables)))
    assert scheduler.numTotalJobs() == jobs_before


def test_feed_rows_are_not_shuffled_after_explode(spark, golden_dir):
    plan_after_explode = explain_plan(feeds.feed_preview(spark, golden_dir)).partition(
        "Generate"
    )[0]
    assert "Exchange" not in plan_after_explode


def test_bound_parameters_are_pushed_down_to_scan(spark, golden_dir):
    plan = explain_plan(enquiries.style_stock_lookup(spark, golden_dir), "formatted")
    assert "EqualTo(style_ref,999999)" in plan


def test_reports_prune_unused_columns(spark, golden_dir):
    plan = explain_plan(stock_reports.colour_dimension(spark, golden_dir), "formatted")
    assert "ReadSchema: struct<colour:string>" in plan


def test_top_styles_applies_window_group_limit_before_shuffle(spark, golden_dir):
    plan = explain_plan(stock_reports.top_styles_by_season(spark, golden_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(feeds.branch_feeds, feeds_sql.BRANCH_FEEDS, id="branch_feeds"),
        pytest.param(feeds.feed_delta, feeds_sql.FEED_DELTA, id="feed_delta"),
    ],
)
def test_salting_preserves_results(spark, awkward_dir, monkeypatch, job, statement):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PIECE", 1)
    monkeypatch.setattr(skew, "PIECES_PER_PARTITION", 100)
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, statement)
