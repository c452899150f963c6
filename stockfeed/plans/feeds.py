"""Stock feed variants and the aggregations they are built from."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from stockfeed.config import (
    BUSINESS_DATE,
    DEFAULT_CONFIG,
    FAMILIES_PER_CHUNK,
    FeedConfig,
)
from stockfeed.functions.sizes import feed_row_count
from stockfeed.operators import feed
from stockfeed.operators.changes import (
    apply_changes,
    tag_record_versions,
    latest_changes,
)
from stockfeed.operators.feed_checks import find_availability_changes, explode_sku_stems
from stockfeed.operators.rollup import (
    FAMILY_KEY,
    filter_branches,
    join_colours,
    sum_size_runs,
    flatten_size_runs,
)
from stockfeed.operators.skew import join_summary
from stockfeed.plans.feed_job import feed_folder, run_feed_job
from stockfeed.sinks.feed_csv import branch_feed_sink
from stockfeed.sinks.tables import publish_csv
from stockfeed.sources.feed_files import read_feed, read_records
from stockfeed.sources.tables import Tables
from stockfeed.storage.workspace import checkpoint, resolve_output_folder

FAMILIES_PER_BRANCH_FILE = 100_000


def stock_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Register the shop's styles and publish the available stock for each colour and size."""
    output_dir = resolve_output_folder(spark, output_dir)
    return run_feed_job(Tables(spark, data_dir), output_dir, config, run_date).feed


def feed_file_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed as the single file that the shop imports, and read its records back."""
    output_dir = resolve_output_folder(spark, output_dir)
    stock_feed(spark, data_dir, output_dir)
    return read_records(spark, feed_folder(output_dir))


def stock_feed_chunked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_size: int = FAMILIES_PER_CHUNK,
) -> DataFrame:
    """Publish the feed as numbered files of ``chunk_size`` complete style-colours each."""
    return stock_feed(spark, data_dir, output_dir, FeedConfig(chunk_size=chunk_size))


def stock_feed_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed with no negative stock, wrong flags, duplicate listings or invalid SKUs."""
    return stock_feed(spark, data_dir, output_dir, DEFAULT_CONFIG.corrected())


def stock_feed_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish the feed only if all its styles have a delivery date; return those missing one."""
    output_dir = resolve_output_folder(spark, output_dir)
    result = run_feed_job(
        Tables(spark, data_dir), output_dir, FeedConfig(strict=True), run_date
    )
    return result.undated


def delivered_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the feed and read it back, returning the rows as the shop will import them."""
    output_dir = resolve_output_folder(spark, output_dir)
    stock_feed(spark, data_dir, output_dir, config)
    return read_feed(spark, feed_folder(output_dir))


def delivered_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_size: int = FAMILIES_PER_CHUNK,
) -> DataFrame:
    """Publish the feed in chunks and read all chunks back."""
    return delivered_feed(
        spark, data_dir, output_dir, FeedConfig(chunk_size=chunk_size)
    )


def replace_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply the change log to the stock snapshot and overwrite the published feed."""
    tables = Tables(spark, data_dir)
    stock_df = apply_changes(tables.branch_stock, latest_changes(tables.stock_changes))
    output_dir = resolve_output_folder(spark, output_dir)
    return run_feed_job(
        tables.replace(branch_stock=stock_df), output_dir, config, run_date
    ).feed


def feed_preview(
    spark: SparkSession, data_dir: str, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows a run would publish as a single lazy plan, without writing anything."""
    tables = feed.preview_registration(Tables(spark, data_dir), config)
    return feed.feed_rows(feed.build_feed_families(tables, config), config)


def stock_feed_loose_keys(
    spark: SparkSession, data_dir: str, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Preview the feed, ignoring case and trailing spaces in join keys."""
    return feed_preview(spark, data_dir, replace(config, loose_keys=True))


def branch_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    families_per_file: int = FAMILIES_PER_BRANCH_FILE,
) -> DataFrame:
    """Publish a separate feed per branch for in-store collection.

    Each branch gets a folder under ``branch_feeds``. Its style-colours are sorted by key and split
    into ``stock0.csv``, ``stock1.csv``, ... of ``families_per_file`` each.
    """
    tables = feed.preview_registration(Tables(spark, data_dir), config)
    stock_df = tables.branch_stock.where("branch IS NOT NULL")
    families_df = feed.build_feed_families(
        tables.replace(branch_stock=stock_df), config, by=["branch"]
    )
    families_df = feed.assign_chunks(families_df, families_per_file, by=["branch"])
    feeds_dir = f"{resolve_output_folder(spark, output_dir)}/branch_feeds"
    branch_feed_sink(families_df, stock_df.select("branch"), feeds_dir, config)
    return feed.feed_rows(families_df, config, keep=["branch"])


def feed_chunk_manifest(
    spark: SparkSession, data_dir: str, chunk_size: int = FAMILIES_PER_CHUNK
) -> DataFrame:
    """Build a manifest with the family count, style ref range and row count of each chunk."""
    rollup_df = feed.build_stock_rollup(
        feed.preview_registration(Tables(spark, data_dir))
    )
    families_df = rollup_df.select(*FAMILY_KEY, feed_row_count().alias("feed_rows"))
    return (
        feed.assign_chunks(families_df, chunk_size)
        .groupBy("chunk")
        .agg(
            count("*").alias("families"),
            F.min("style_ref").alias("first_ref"),
            F.max("style_ref").alias("last_ref"),
            F.sum("feed_rows").alias("feed_rows"),
        )
    )


def feed_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the SKUs whose availability differs after applying the stock change log.

    Several families can contribute to one SKU, but they all share its stem. Only records sharing
    a stem with a changed record are therefore aggregated (before and after) and exploded.
    """
    tables = feed.preview_registration(Tables(spark, data_dir))
    latest_changes_df = checkpoint(
        latest_changes(filter_branches(tables.stock_changes))
    )
    changed_stems_df = (
        explode_sku_stems(join_colours(latest_changes_df, tables.lookups))
        .select("stem")
        .distinct()
    )
    stock_df = tag_record_versions(
        filter_branches(tables.branch_stock), latest_changes_df
    )
    records_df = explode_sku_stems(join_colours(stock_df, tables.lookups))
    affected_df = join_summary(records_df, changed_stems_df, ["stem"], "left_semi")
    versions_df = affected_df.withColumn("is_after", explode("versions"))
    rollup_df = feed.build_listed_families(
        sum_size_runs(versions_df, by=["stem", "is_after"]), tables
    )
    delta_df = checkpoint(find_availability_changes(feed.build_family_rows(rollup_df)))
    publish_csv(delta_df, f"{resolve_output_folder(spark, output_dir)}/feed_delta")
    return delta_df


def stock_rollup(
    spark: SparkSession, data_dir: str, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum the 13 gross and 13 held quantities across web branches per listed style and colour."""
    tables = feed.preview_registration(Tables(spark, data_dir), config)
    return flatten_size_runs(feed.build_stock_rollup(tables, config))


def size_availability(
    spark: SparkSession, data_dir: str, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the quantity available online for each size, with its gross and held totals."""
    tables = feed.preview_registration(Tables(spark, data_dir), config)
    return feed.build_size_rows(feed.build_stock_rollup(tables, config), config).select(
        "style_ref", "parent_sku", "slot", "sku", "gross", "held", "qty", "is_in_stock"
    )
