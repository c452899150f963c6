"""Data quality checks and diagnostics for the feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    upper,
    when,
)

from stockfeed.functions import sizes
from stockfeed.functions.codes import ends_in_slot, extract_style_ref, strip_slot_suffix
from stockfeed.functions.rendering import FEED_COLUMNS, null_to_empty
from stockfeed.operators.feed import build_family_rows, feed_rows
from stockfeed.operators.rollup import build_colour_dimension
from stockfeed.operators.skew import skew_aware_join, broadcast_if_small
from stockfeed.storage.workspace import checkpoint


def count_exclusion_reasons(
    stock: DataFrame,
    styles: DataFrame,
    lookups: DataFrame,
    listed_styles: DataFrame,
    branches: Sequence[str],
) -> DataFrame:
    """Count the stock records dropped by each feed filter or join, and those that remain."""
    colours = (
        build_colour_dimension(lookups)
        .selectExpr("colour", "true AS has_colour")
        .distinct()
    )
    per_style = (
        stock.join(broadcast_if_small(colours), "colour", "left")
        .groupBy(
            "style_ref", col("branch").isin(*branches).alias("is_web"), "has_colour"
        )
        .agg(count("*").alias("records"), F.sum(sizes.row_total()).alias("units"))
    )
    style_flags = (
        styles.selectExpr("style_ref", "true AS is_header")
        .union(listed_styles.selectExpr("sku", "false"))
        .groupBy("style_ref")
        .agg(
            expr("bool_or(is_header) AS has_header"),
            expr("bool_or(NOT is_header) AS is_listed"),
        )
    )
    reason = expr("""CASE
            WHEN is_web IS NOT TRUE THEN 'other_branch'
            WHEN has_header IS NOT TRUE THEN 'no_header'
            WHEN has_colour IS NOT TRUE THEN 'unknown_colour'
            WHEN NOT is_listed THEN 'unlisted'
            ELSE 'in_feed'
        END""")
    return (
        per_style.join(style_flags, "style_ref", "left")
        .groupBy(reason.alias("reason"))
        .agg(
            F.sum("records").alias("records"),
            count_distinct("style_ref").alias("style_count"),
            F.sum("units").alias("units"),
        )
    )


def find_duplicate_join_keys(
    web_stock: DataFrame,
    styles: DataFrame,
    lookups: DataFrame,
    listed_styles: DataFrame,
) -> DataFrame:
    """Find duplicate join keys in the feed's dimension tables and count affected stock records."""
    listing_duplicates = _find_duplicate_keys(listed_styles, "sku", "listed_styles")
    style_duplicates = listing_duplicates.union(
        _find_duplicate_keys(styles, "style_ref", "styles")
    )
    colour_duplicates = _find_duplicate_keys(
        build_colour_dimension(lookups), "colour", "lookups"
    )
    return _with_web_record_counts(style_duplicates, web_stock, "style_ref").union(
        _with_web_record_counts(colour_duplicates, web_stock, "colour")
    )


def _find_duplicate_keys(df: DataFrame, join_key: str, table_name: str) -> DataFrame:
    versions = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return (
        versions.where(col(join_key).isNotNull())
        .groupBy(col(join_key).alias("join_key"))
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
        .where("copies > 1")
        .withColumn("source_table", lit(table_name))
    )


def _with_web_record_counts(
    duplicates: DataFrame, web_stock: DataFrame, join_key: str
) -> DataFrame:
    record_counts = web_stock.groupBy(col(join_key).alias("join_key")).agg(
        count("*").alias("records")
    )
    return duplicates.join(record_counts, "join_key", "left").selectExpr(
        "source_table",
        "join_key",
        "copies",
        "versions",
        "coalesce(records, 0) AS web_records",
    )


def find_misleading_flags(rollup: DataFrame) -> DataFrame:
    """Find size and parent rows flagged as in stock despite having no sellable quantity."""
    is_parent = f"slot = {sizes.PARENT_SLOT}"
    return (
        build_family_rows(rollup.withColumn("nets", sizes.net_quantity_array()))
        .where(f"is_in_stock = 1 AND if({is_parent}, array_max(nets) <= 0, qty < 0)")
        .selectExpr(
            "style_ref",
            "sku",
            f"if({is_parent}, 'empty_parent', 'negative_size') AS problem",
            f"if({is_parent}, aggregate(nets, 0L, (sum, net) -> sum + net), qty) AS net_qty",
        )
    )


def find_sku_collisions(families: DataFrame) -> DataFrame:
    """Find SKUs with multiple feed rows and summarize how those rows differ.

    Equal SKUs have equal stems, and a family has at most two stems: one for its sizes and one for
    its parent. Only families that share a stem are therefore exploded into feed rows and shuffled.
    """
    parent_stem = when(sizes.has_sizes(), _extract_sku_stem("parent_sku"))
    stems = array_distinct(
        array(null_to_empty("parent_sku"), null_to_empty(parent_stem))
    )
    families_by_stem = checkpoint(families).withColumn("stem", explode(stems))
    duplicate_stems = (
        families_by_stem.groupBy("stem").count().where("count > 1").select("stem")
    )
    candidates = skew_aware_join(
        families_by_stem, duplicate_stems, ["stem"], "left_semi"
    )
    feed = feed_rows(candidates, keep=["stem"]).where(
        col("stem") == _extract_sku_stem("sku")
    )
    versions = feed.groupBy(*FEED_COLUMNS).agg(count("*").alias("copies"))
    return (
        versions.groupBy("sku")
        .agg(
            expr("sum(copies) AS feed_rows"),
            expr("count(*) AS versions"),
            expr("min(qty) AS min_qty"),
            expr("max(qty) AS max_qty"),
            expr("count(DISTINCT price) AS prices"),
        )
        .where("feed_rows > 1")
    )


def explode_sku_stems(df: DataFrame) -> DataFrame:
    """Explode each row into one per distinct ``stem`` of its size SKUs and its ``parent_sku``."""
    stems = array(
        null_to_empty("parent_sku"), null_to_empty(_extract_sku_stem("parent_sku"))
    )
    return df.withColumn("stem", explode(array_distinct(stems)))


def _extract_sku_stem(sku_column: str) -> Column:
    """Strip a SKU's trailing digits if they form a valid slot suffix."""
    return expr(
        f"if({ends_in_slot(sku_column)}, {strip_slot_suffix(sku_column)}, {sku_column})"
    )


def compute_completeness(feed: DataFrame) -> DataFrame:
    """Count sellable sizes per season, and how many are missing each field the shop requires."""
    return (
        feed.where("qty > 0")
        .groupBy(upper("season").alias("season"))
        .agg(
            expr("count(*) AS sizes"),
            expr("sum(qty) AS units"),
            expr("count_if(ean = '') AS no_ean"),
            expr("count_if(price = '') AS no_price"),
            expr("count_if(sort_date = '') AS no_date"),
            expr("count_if(rem = '') AS no_material"),
        )
        .withColumn("ean_share", expr("(sizes - no_ean) / sizes"))
    )


def find_unmatched_parents(shop_parents: DataFrame, rollup: DataFrame) -> DataFrame:
    """Find parent SKUs present in either the shop or the feed, but not both."""
    feed_parents = rollup.where("parent_sku != ''").selectExpr("parent_sku", "false")
    parents = checkpoint(
        shop_parents.selectExpr("parent_sku", "true AS from_shop")
        .union(feed_parents)
        .groupBy("parent_sku")
        .agg(
            expr("bool_or(from_shop) AS in_shop"),
            expr("bool_or(NOT from_shop) AS in_feed"),
        )
        .withColumn("ref", extract_style_ref("parent_sku"))
    )
    style_flags = parents.groupBy("ref").agg(
        expr("bool_or(in_shop) AND bool_or(in_feed) AS style_on_other_side")
    )
    return skew_aware_join(
        parents.where("in_shop != in_feed"), style_flags, ["ref"]
    ).selectExpr(
        "parent_sku",
        "if(in_shop, 'shop_only', 'feed_only') AS side",
        "style_on_other_side",
    )


def find_availability_changes(feed_rows: DataFrame) -> DataFrame:
    """Diff two feeds, distinguished by ``is_after``, and return SKUs whose availability changed.

    Rows whose ``stem`` does not match their own SKU are ignored.
    """
    return (
        feed_rows.where((col("sku") != "") & (col("stem") == _extract_sku_stem("sku")))
        .groupBy("sku")
        .agg(
            expr("sum(qty) FILTER (WHERE NOT is_after) AS old_qty"),
            expr("sum(qty) FILTER (WHERE is_after) AS new_qty"),
            expr("max(is_in_stock) FILTER (WHERE NOT is_after) AS old_in_stock"),
            expr("max(is_in_stock) FILTER (WHERE is_after) AS new_in_stock"),
        )
        .where("NOT (old_qty <=> new_qty AND old_in_stock <=> new_in_stock)")
        .selectExpr(
            "sku",
            """CASE
                WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed' ELSE 'changed'
            END AS change_type""",
            "old_qty",
            "new_qty",
            "old_in_stock",
            "new_in_stock",
        )
    )
