"""Data quality audits of the feed and its source tables."""

from pyspark.sql import DataFrame, SparkSession

from stockfeed.config import WEB_BRANCHES
from stockfeed.operators import feed_checks
from stockfeed.operators.exports import filter_latest_fetch, extract_parent_skus
from stockfeed.operators.feed import (
    preview_registration,
    build_feed_families,
    build_stock_rollup,
)
from stockfeed.operators.rollup import filter_branches
from stockfeed.plans.feeds import feed_preview
from stockfeed.sources.tables import Tables


def stock_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock records by outcome: included in the feed or dropped by a given filter or join."""
    tables = preview_registration(Tables(spark, data_dir))
    return feed_checks.count_exclusion_reasons(
        tables.branch_stock,
        tables.styles,
        tables.lookups,
        tables.listed_styles,
        WEB_BRANCHES,
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing, header and colour join keys, which inflate or split feed totals."""
    tables = Tables(spark, data_dir)
    return feed_checks.find_duplicate_join_keys(
        filter_branches(tables.branch_stock),
        tables.styles,
        tables.lookups,
        tables.listed_styles,
    )


def misleading_stock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that are flagged as in stock but have no sellable quantity."""
    return feed_checks.find_misleading_flags(
        build_stock_rollup(preview_registration(Tables(spark, data_dir)))
    )


def feed_sku_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with multiple feed rows, which overwrite each other in the shop's import."""
    return feed_checks.find_sku_collisions(
        build_feed_families(preview_registration(Tables(spark, data_dir)))
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellable sizes missing a barcode, price, date or material, per season."""
    return feed_checks.compute_completeness(feed_preview(spark, data_dir))


def shop_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop products missing from the feed, and feed products missing from the shop."""
    tables = preview_registration(Tables(spark, data_dir))
    shop_parent_skus = extract_parent_skus(filter_latest_fetch(tables.shop_exports))
    return feed_checks.find_unmatched_parents(
        shop_parent_skus, build_stock_rollup(tables)
    )
