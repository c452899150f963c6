"""Deduplicate, join and validate the barcodes of size-level SKUs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct

from stockfeed.functions import codes
from stockfeed.functions.sizes import slot_array
from stockfeed.operators.components import connected_components
from stockfeed.operators.evaluation import with_columns_evaluated_once
from stockfeed.operators.keyed import first_per_key
from stockfeed.operators.skew import skew_aware_join


def clean_barcodes(barcodes: DataFrame) -> DataFrame:
    """Return ``sku``, the cleaned ``ean`` and ``rec_no`` for rows with a non-null SKU and barcode."""
    return barcodes.where("t2t_code IS NOT NULL AND ean_code IS NOT NULL").select(
        col("t2t_code").alias("sku"),
        codes.strip_line_endings("ean_code").alias("ean"),
        "rec_no",
    )


def get_first_barcodes(barcodes: DataFrame) -> DataFrame:
    """Return the first barcode per SKU and the number of ``candidates`` it was chosen from."""
    return first_per_key(
        clean_barcodes(barcodes), ["sku"], ["rec_no"], candidates=count("*")
    )


def join_barcodes(totals: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Add ``eans``, the first barcode for each of a parent SKU's 13 sizes, null where missing.

    Joining at the style-colour level shuffles one row per style-colour instead of one per size.
    """
    # Style-colours without a parent SKU all share the barcodes of the suffix-only SKUs. That row is
    # broadcast, and their style refs are used as the key of the other join only to avoid skew.
    suffix_only_barcodes = _group_by_parent_sku(
        barcodes.where(col("t2t_code").isin(*codes.SLOT_SUFFIXES))
    )
    keyed_totals = totals.selectExpr(
        "*",
        "if(parent_sku != '', parent_sku, style_ref) AS _prefix",
        "coalesce(parent_sku, '') AS _parent",
    )
    return (
        keyed_totals.join(_group_by_parent_sku(barcodes), "_prefix", "left")
        .join(
            broadcast(suffix_only_barcodes.toDF("_parent", "_bare")), "_parent", "left"
        )
        .selectExpr(
            "* EXCEPT (_prefix, _parent, _bare, eans)",
            "if(_parent = '', _bare, eans) AS eans",
        )
    )


def _group_by_parent_sku(barcodes: DataFrame) -> DataFrame:
    return (
        clean_barcodes(barcodes)
        .where(codes.ends_in_slot("sku"))
        .selectExpr(
            f"{codes.strip_slot_suffix('sku')} AS _prefix",
            f"try_cast(right(sku, {codes.SLOT_DIGITS}) AS int) AS slot",
            "ean",
            "rec_no",
        )
        .groupBy("_prefix")
        .agg(
            slot_array("min_by(ean, rec_no) FILTER (WHERE slot = {slot})").alias("eans")
        )
    )


def find_invalid_barcodes(barcodes: DataFrame) -> DataFrame:
    """Return rows whose barcode fails validation, flagging those that the feed uses."""
    cleaned = with_columns_evaluated_once(
        barcodes, ean=codes.strip_line_endings("ean_code")
    )
    invalid = cleaned.withColumn("problem", codes.ean_rejection_reason("ean")).where(
        "problem IS NOT NULL"
    )
    # Record numbers are unique, so joining on them instead of on SKUs avoids skew.
    first_records = (
        clean_barcodes(barcodes).groupBy("sku").agg(F.min("rec_no").alias("rec_no"))
    )
    return invalid.join(first_records, "rec_no", "left").selectExpr(
        "rec_no", "t2t_code", "ean", "problem", "sku IS NOT NULL AS is_chosen"
    )


def find_shared_barcodes(barcodes: DataFrame) -> DataFrame:
    """Return barcodes that are the first barcode of more than one SKU."""
    return (
        get_first_barcodes(barcodes)
        .where("ean != ''")
        .groupBy("ean")
        .agg(
            count("*").alias("skus"),
            count_distinct(codes.extract_style_ref("sku")).alias("style_count"),
            F.min("sku").alias("first_sku"),
            F.max("sku").alias("last_sku"),
        )
        .where("skus > 1")
    )


def group_linked_skus(barcodes: DataFrame) -> DataFrame:
    """Group SKUs that share a well-formed, non-placeholder barcode, directly or transitively."""
    ean = col("ean")
    is_usable = codes.is_well_formed_ean(ean) & (ean != codes.PLACEHOLDER_EAN)
    sku_barcodes = (
        clean_barcodes(barcodes)
        .where((col("sku") != "") & is_usable)
        .select("ean", "sku")
    )
    # Link each barcode's SKUs to its minimum SKU, which connects them without generating all pairs.
    hubs = (
        sku_barcodes.groupBy("ean")
        .agg(F.min("sku").alias("hub"), F.max("sku").alias("last"))
        .where("hub != last")
    )
    edges = skew_aware_join(sku_barcodes, hubs, ["ean"]).select("sku", "hub")
    members = connected_components(edges).toDF("sku", "group_sku")
    group_sizes = members.groupBy("group_sku").agg(count("*").alias("group_size"))
    return skew_aware_join(members, group_sizes, ["group_sku"]).select(
        "sku", "group_sku", "group_size"
    )
