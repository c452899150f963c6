"""Sync the list of styles sold online with the shop's exports, and report on both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, weekday

from stockfeed.config import DEFAULT_CONFIG, WEB_BRANCHES
from stockfeed.functions.sizes import feed_row_count
from stockfeed.operators import exports, listing
from stockfeed.operators.feed import build_stock_rollup
from stockfeed.sinks.tables import publish_table
from stockfeed.sources.exports import export_scan, land_exports, read_export_files
from stockfeed.sources.tables import Tables, read_table
from stockfeed.storage.style_list import StyleList
from stockfeed.storage.workspace import (
    checkpoint,
    get_landing_folder,
    resolve_output_folder,
)


def register_styles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new style refs from the exports to the stored list, and return the list."""
    tables = Tables(spark, data_dir)
    refs_df = exports.get_distinct_styles(tables.shop_exports)
    style_list = StyleList.under(spark, resolve_output_folder(spark, output_dir))
    style_list.start_and_register(tables.listed_styles, refs_df)
    return style_list.read()


def ingest_exports(
    listed: DataFrame, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the styles from a folder of exports in any encoding, and summarize each file.

    Each row has the file number (``export_id``), ``encoding``, byte order mark flag (``has_mark``),
    counts of ``characters`` and style ``mentions``, sorted ``refs``, and the count of ``new_refs``
    not in ``listed``. The stored list is seeded from ``listed``, and each new ref is appended once.
    """
    spark = listed.sparkSession
    blocks_df = checkpoint(
        exports.extract_block_refs(read_export_files(spark, exports_dir))
    )
    style_list = StyleList.under(spark, resolve_output_folder(spark, output_dir))
    style_list.start_and_register(
        listed, blocks_df.select(explode("refs").alias("sku"))
    )
    return exports.summarize_file_refs(blocks_df, listed)


def resync_listed_styles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recreate: bool = False,
) -> DataFrame:
    """Reload the stored list from the latest export to remove delisted styles from the feed.

    Returns the outcome for each ref. ``recreate`` drops the table instead of truncating it.
    """
    tables = Tables(spark, data_dir)
    style_list = StyleList.under(spark, resolve_output_folder(spark, output_dir))
    previous_df = style_list.read() if style_list.exists() else tables.listed_styles
    refs_df = exports.get_distinct_styles(
        exports.filter_latest_fetch(tables.shop_exports)
    )
    changes_df = checkpoint(listing.diff_listed_styles(previous_df, refs_df))
    style_list.refill(changes_df.where("outcome != 'removed'"), recreate)
    return changes_df


def clear_listed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate the stored list so the next run lists only exported styles; return removed rows."""
    style_list = StyleList.under(spark, resolve_output_folder(spark, output_dir))
    style_list.start_with(read_table(spark, data_dir, "listed_styles"))
    removed_df = checkpoint(style_list.read().select("sku"))
    style_list.clear()
    return removed_df


def recreate_listed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the stored list, even if it is corrupt, and rebuild it from all exports."""
    refs_df = exports.get_distinct_styles(read_table(spark, data_dir, "shop_exports"))
    style_list = StyleList.under(spark, resolve_output_folder(spark, output_dir))
    style_list.refill(refs_df, recreate=True)
    return style_list.read().select("sku")


def replay_feed_passes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the recurring job with one pass per fetch, skipping Sundays; return the log."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    is_run_day = ~weekday("fetched_at").isin(*DEFAULT_CONFIG.skip_weekdays)
    registrations_df = checkpoint(
        listing.find_first_registrations(
            tables.shop_exports.where(is_run_day), tables.listed_styles
        )
    )
    row_counts_df = (
        build_stock_rollup(tables.replace(listed_styles=registrations_df))
        .groupBy(col("style_ref").alias("sku"))
        .agg(F.sum(feed_row_count()).alias("feed_rows"))
    )
    passes_df = tables.shop_exports.select("fetched_at", is_run_day.alias("ran"))
    log_df = listing.build_pass_log(
        passes_df, registrations_df, tables.listed_styles, row_counts_df
    )

    StyleList.under(spark, output_dir).start_and_register(
        tables.listed_styles, registrations_df
    )
    return publish_table(log_df, f"{output_dir}/feed_passes")


def export_style_refs(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the distinct style refs in the landed exports, with first and last seen times.

    If ``landing_dir`` is omitted, the archived exports are first restored to a new landing folder.
    """
    return exports.summarize_mentions(
        exports.extract_style_mentions(export_pieces(spark, data_dir, landing_dir))
    )


def export_pieces(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read the landed exports as the tab-delimited tokens that refs are extracted from."""
    if landing_dir is None:
        archive_df = read_table(spark, data_dir, "shop_exports")
        landing_dir = land_exports(archive_df, get_landing_folder(spark))
    return export_scan(spark, landing_dir)


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export lines that yield a ref and those that are silently skipped, per fetch."""
    return exports.count_line_outcomes(read_table(spark, data_dir, "shop_exports"))


def listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each style's listing as live, stale, stocked but not offered, dormant or unknown."""
    tables = Tables(spark, data_dir)
    shop_styles_df = exports.get_distinct_styles(
        exports.filter_latest_fetch(tables.shop_exports)
    )
    return listing.classify_listing_status(
        tables.styles,
        tables.branch_stock,
        tables.listed_styles,
        shop_styles_df,
        WEB_BRANCHES,
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods during which each style was listed in the shop."""
    return listing.compute_listing_periods(read_table(spark, data_dir, "shop_exports"))
