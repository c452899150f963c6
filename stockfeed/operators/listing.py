"""Reconcile the list of styles sold online with the shop's exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    when,
)

from stockfeed.functions.codes import normalize_key
from stockfeed.functions.sizes import row_total
from stockfeed.operators.exports import extract_style_mentions
from stockfeed.operators.skew import join_summary


def find_unlisted_styles(
    refs: DataFrame, listed: DataFrame, normalize_keys: bool = False
) -> DataFrame:
    """Return the distinct values of ``refs.sku`` that are not listed."""
    key = _sku_join_key(normalize_keys)
    # Unlike an anti-join, aggregating the union deduplicates both sides before the shuffle.
    combined = refs.select(key, lit(False).alias("listed")).union(
        listed.select(key, lit(True))
    )
    flags = combined.groupBy("sku").agg(bool_or("listed").alias("listed"))
    return flags.where("NOT listed AND sku IS NOT NULL").select("sku")


def filter_listed_by_refs(
    listed: DataFrame, refs: DataFrame, normalize_keys: bool = False
) -> DataFrame:
    """Return the listed SKUs that have a match in ``refs``."""
    key = _sku_join_key(normalize_keys)
    return join_summary(listed.select(key), refs.select(key), ["sku"], "left_semi")


def _sku_join_key(normalize_keys: bool) -> Column:
    return (normalize_key("sku") if normalize_keys else col("sku")).alias("sku")


def append_missing_refs(
    listed: DataFrame, refs: DataFrame, normalize_keys: bool = False
) -> DataFrame:
    """Append each missing ref to the list once."""
    return listed.select("sku").union(
        find_unlisted_styles(refs, listed, normalize_keys)
    )


def diff_listed_styles(listed: DataFrame, refs: DataFrame) -> DataFrame:
    """Report which refs would be kept, added or removed if ``refs`` replaced the list."""
    combined = listed.selectExpr("sku", "true AS is_old").union(
        refs.selectExpr("sku", "false")
    )
    return (
        combined.where("sku IS NOT NULL")
        .groupBy("sku")
        .agg(count_if("is_old").alias("old_rows"), bool_and("is_old").alias("only_old"))
        .selectExpr(
            "sku",
            "CASE WHEN only_old THEN 'removed' WHEN old_rows = 0 THEN 'added' ELSE 'kept' END"
            " AS outcome",
            "old_rows",
        )
    )


def classify_listing_status(
    styles: DataFrame,
    stock: DataFrame,
    listed: DataFrame,
    shop_refs: DataFrame,
    branches: Sequence[str],
) -> DataFrame:
    """Assign a listing status to every ref that appears in any of the four tables."""
    web_units = when(col("branch").isin(*branches), row_total()).otherwise(0)
    combined = (
        stock.select(
            "style_ref", lit("stock").alias("source"), web_units.alias("units")
        )
        .union(styles.selectExpr("style_ref", "'styles'", "0"))
        .union(listed.selectExpr("sku", "'list'", "0"))
        .union(shop_refs.selectExpr("sku", "'shop'", "0"))
    )
    return (
        combined.where("style_ref IS NOT NULL")
        .groupBy("style_ref")
        .agg(
            expr("bool_or(source = 'styles') AS has_header"),
            expr("bool_or(source = 'list') AS is_listed"),
            expr("bool_or(source = 'shop') AS in_shop"),
            expr("sum(units) AS web_units"),
        )
        .selectExpr(
            "style_ref",
            "is_listed",
            "in_shop",
            "web_units",
            """CASE
                WHEN NOT has_header THEN 'unknown'
                WHEN in_shop THEN 'live'
                WHEN is_listed THEN 'stale'
                WHEN web_units > 0 THEN 'not_offered'
                ELSE 'dormant'
            END AS status""",
        )
    )


def compute_listing_periods(exports: DataFrame) -> DataFrame:
    """Return the periods of consecutive fetches during which each style was offered.

    Window sizes are bounded by the number of fetches, which grows with time, not data volume.
    """
    fetch_timeline = (
        exports.select("fetched_at")
        .distinct()
        .selectExpr(
            "fetched_at",
            "row_number() OVER (ORDER BY fetched_at) AS fetch_no",
            "lead(fetched_at) OVER (ORDER BY fetched_at) AS next_fetch",
        )
    )
    # Gaps and islands: this difference stays constant until the style is missing from a fetch.
    period_id = expr(
        "fetch_no - row_number() OVER (PARTITION BY style_ref ORDER BY fetch_no)"
    )
    return (
        join_summary(
            extract_style_mentions(exports).distinct(), fetch_timeline, ["fetched_at"]
        )
        .withColumn("spell", period_id)
        .groupBy("style_ref", "spell")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("fetches"),
            max_by("next_fetch", "fetch_no").alias("gone_at"),
        )
        .drop("spell")
    )


def find_first_registrations(exports: DataFrame, listed: DataFrame) -> DataFrame:
    """Return each distinct listed or exported ref with its first fetch, or null if already listed."""
    already_listed = listed.selectExpr(
        "CAST(NULL AS timestamp_ntz) AS fetched_at", "sku AS style_ref"
    )
    return (
        extract_style_mentions(exports)
        .union(already_listed)
        .groupBy(col("style_ref").alias("sku"))
        .agg(
            expr("if(bool_or(fetched_at IS NULL), NULL, min(fetched_at)) AS fetched_at")
        )
    )


def build_pass_log(
    passes: DataFrame,
    registrations: DataFrame,
    listed: DataFrame,
    style_row_counts: DataFrame,
) -> DataFrame:
    """Compute the list and feed row counts after each pass, without building a feed per pass.

    The list is append-only, and a style produces the same feed rows whenever it is listed, so both
    counts are running totals over the passes.

    Args:
        passes: ``fetched_at`` and ``ran``, one row per pass.
        registrations: The result of ``find_first_registrations``.
        listed: The list before the first pass.
        style_row_counts: ``sku`` and the number of ``feed_rows`` that the style produces.
    """
    increments = (
        registrations.join(style_row_counts, "sku", "left")
        .selectExpr(
            "fetched_at",
            "int(fetched_at IS NOT NULL) AS added",
            "feed_rows",
            "false AS ran",
        )
        .union(listed.selectExpr("NULL", "count(*)", "0", "false"))
        .union(passes.selectExpr("fetched_at", "0", "0", "ran"))
        .groupBy("fetched_at")
        .agg(
            bool_or("ran").alias("ran"),
            F.sum("added").alias("added"),
            F.sum("feed_rows").alias("new_rows"),
        )
    )
    # The initial state has a null fetched_at, so it sorts first. The window has one row per pass.
    return increments.selectExpr(
        "fetched_at",
        "ran",
        "added",
        "sum(added) OVER (ORDER BY fetched_at) AS listed_rows",
        "if(ran, sum(new_rows) OVER (ORDER BY fetched_at), NULL) AS feed_rows",
    ).where("fetched_at IS NOT NULL")
