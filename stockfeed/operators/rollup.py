"""Aggregate stock records per listed style-colour.

The source has no key constraints, so a duplicate header, listing or colour row multiplies the
matching stock. Joining the records to every duplicate would multiply the work too, so the records
are aggregated first and the sums are scaled by the number of copies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from stockfeed.config import WEB_BRANCHES
from stockfeed.functions.codes import parent_sku
from stockfeed.functions.sizes import slot_exprs, size_arrays
from stockfeed.operators.skew import (
    SALT_COLUMN,
    HotKeySalter,
    broadcast_if_small,
    is_broadcastable,
)
from stockfeed.sources.tables import HEADER_VALUES

# The columns that uniquely identify a rollup row (a family).
FAMILY_KEY = ("style_ref", "parent_sku", *HEADER_VALUES)

_COLOUR_KIND = "COL"
_COLOUR_CODE_LENGTH = 3


def filter_branches(
    stock: DataFrame, branches: Sequence[str] = WEB_BRANCHES
) -> DataFrame:
    return stock.where(col("branch").isin(*branches))


def build_colour_dimension(lookups: DataFrame) -> DataFrame:
    """Select the colour rows of the shared lookup table, with the code that stock records use."""
    return lookups.where(col("look_key").startswith(_COLOUR_KIND)).selectExpr(
        "look_key",
        f"right(look_key, {_COLOUR_CODE_LENGTH}) AS colour",
        "f1 AS master_colour",
        "f7",
    )


def join_colours(stock: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add each record's ``parent_sku`` and the number of matching colour rows as ``copies``.

    Records with an unknown colour are dropped; a colour with two SKU segments yields two rows.
    """
    colour_counts = (
        build_colour_dimension(lookups)
        .groupBy("colour", "f7")
        .agg(count("*").alias("copies"))
    )
    joined = stock.join(broadcast_if_small(colour_counts), "colour")
    return joined.withColumn("parent_sku", parent_sku("style_ref", "f7")).drop("f7")


def compute_colour_totals(
    stock: DataFrame, lookups: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum size runs by style, parent SKU and any ``by`` columns. Supports streaming input."""
    return sum_size_runs(
        join_colours(stock.where("style_ref IS NOT NULL"), lookups), by
    )


def sum_size_runs(enriched_stock: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``join_colours`` into colour totals."""
    return enriched_stock.groupBy(*by, "style_ref", "parent_sku").agg(
        *size_arrays("sum({} * copies)")
    )


def count_listings(listed: DataFrame, dedupe: bool = False) -> DataFrame:
    """Count the ``listings`` of each ``style_ref``. With ``dedupe``, the count is always 1."""
    listing_count = lit(1) if dedupe else count("*")
    return listed.groupBy(col("sku").alias("style_ref")).agg(
        listing_count.alias("listings")
    )


def join_listed(
    totals: DataFrame, listed: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Keep the listed styles, counted once per listing, or just once with ``dedupe``."""
    return _scale_size_runs(
        totals.join(count_listings(listed, dedupe), "style_ref"), "listings"
    )


def join_styles(
    totals: DataFrame, styles: DataFrame, listing_counts: DataFrame | None = None
) -> DataFrame:
    """Join each total to every distinct header of its style, dropping totals without a header.

    Passing the output of ``count_listings`` also applies the ``join_listed`` logic. Totals per
    style are bounded by the number of colours, but headers are unbounded, so they are split across
    salt buckets unless small enough to broadcast. The list is never salted, so a bucketed list
    joins the non-hot headers without being shuffled, while the few hot styles' counts are broadcast.
    """
    valid_styles = styles.where("style_ref IS NOT NULL")
    if is_broadcastable(styles):
        headers = broadcast(_deduplicate_headers(valid_styles))
        if listing_counts is None:
            return _scale_size_runs(totals.join(headers, "style_ref"), "copies")
        joined = totals.join(listing_counts, "style_ref").join(headers, "style_ref")
        return _scale_size_runs(joined, "copies", "listings")
    salter = HotKeySalter(valid_styles, ["style_ref"])
    if listing_counts is None:
        headers = _deduplicate_headers(valid_styles)
    else:
        non_hot = salter.of_other_keys(valid_styles).join(listing_counts, "style_ref")
        hot = valid_styles.join(
            broadcast(salter.of_hot_keys(listing_counts)), "style_ref"
        )
        headers = _deduplicate_headers(non_hot, "listings").union(
            _deduplicate_headers(hot, "listings")
        )
    joined = salter.copied(totals).join(salter.dealt(headers), salter.join_keys)
    return _scale_size_runs(joined.drop(SALT_COLUMN), "copies")


def flatten_size_runs(rollup: DataFrame) -> DataFrame:
    """Flatten a rollup's size arrays into output columns numbered by slot: qty1 to ly13."""
    return rollup.selectExpr(
        "parent_sku",
        "style_ref",
        *HEADER_VALUES,
        *slot_exprs("element_at(gross, {slot}) AS qty{slot}"),
        *slot_exprs("element_at(held, {slot}) AS ly{slot}"),
    )


def _deduplicate_headers(headers: DataFrame, weight: str = "1") -> DataFrame:
    return headers.groupBy("style_ref", *HEADER_VALUES).agg(
        expr(f"sum({weight}) AS copies")
    )


def _scale_size_runs(totals: DataFrame, *factor_cols: str) -> DataFrame:
    """Multiply the size runs by ``factor_cols``, then drop those columns."""
    factor = " * ".join(factor_cols)
    return totals.selectExpr(
        f"* EXCEPT (gross, held, {', '.join(factor_cols)})",
        f"if({factor} = 1, gross, transform(gross, units -> units * {factor})) AS gross",
        f"if({factor} = 1, held, transform(held, units -> units * {factor})) AS held",
    )
