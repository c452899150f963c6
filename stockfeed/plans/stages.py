"""Intermediate stages of the feed pipeline, for tracing an unexpected row to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stockfeed.config import CURRENT_SEASON, FAMILIES_PER_CHUNK, MATERIAL_ATTRIBUTE
from stockfeed.functions import codes, rendering, sizes
from stockfeed.operators import attributes, exports, feed, rollup
from stockfeed.operators.barcodes import join_barcodes, clean_barcodes
from stockfeed.operators.keyed import first_per_key
from stockfeed.operators.listing import find_unlisted_styles
from stockfeed.sources.tables import STOCK_KEY, Tables, read_table


def exported_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct style refs across all exports."""
    return exports.get_distinct_styles(read_table(spark, data_dir, "shop_exports"))


def styles_to_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported refs that a run would append to the style list."""
    listed_df = read_table(spark, data_dir, "listed_styles")
    return find_unlisted_styles(exported_styles(spark, data_dir), listed_df)


def web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock records of the branches that supply the web shop."""
    return rollup.filter_branches(read_table(spark, data_dir, "branch_stock"))


def web_record_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the web stock records to one row per carried size."""
    return _unpivot_record_sizes(web_records(spark, data_dir))


def coloured_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join web stock records to known colours, adding the parent SKU and lookup match count."""
    return rollup.join_colours(
        web_records(spark, data_dir), read_table(spark, data_dir, "lookups")
    )


def record_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each size of each web stock record to its parent SKU and size SKU."""
    return _unpivot_record_sizes(coloured_records(spark, data_dir)).select(
        *STOCK_KEY,
        "slot",
        "parent_sku",
        codes.size_sku("parent_sku", "slot").alias("sku"),
    )


def listed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed style-colour totals before the header join multiplies, splits or drops them."""
    tables = _load_registered_tables(spark, data_dir)
    return rollup.join_listed(feed.compute_stock_totals(tables), tables.listed_styles)


def totals_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stock totals to style headers, as if every style were listed exactly once."""
    tables = Tables(spark, data_dir)
    return rollup.join_styles(feed.compute_stock_totals(tables), tables.styles)


def parent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's in-stock flag as published and as derived from its sellable sizes."""
    return _build_stock_rollup(spark, data_dir).select(
        *rollup.FAMILY_KEY,
        sizes.parent_in_stock().alias("is_in_stock"),
        sizes.parent_in_stock(from_sizes=True, clamp_negative=True).alias(
            "is_sellable"
        ),
    )


def family_chunks(
    spark: SparkSession, data_dir: str, chunk_size: int = FAMILIES_PER_CHUNK
) -> DataFrame:
    """Return each family's sequence number and assigned feed chunk."""
    return feed.assign_chunks(
        _build_stock_rollup(spark, data_dir).select(*rollup.FAMILY_KEY), chunk_size
    )


def size_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size's quantity with the gross and held totals it is derived from."""
    return feed.build_size_rows(_build_stock_rollup(spark, data_dir)).select(
        "sku", "gross", "held", "qty"
    )


def size_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size's in-stock flag with the quantity it is derived from."""
    return feed.build_size_rows(_build_stock_rollup(spark, data_dir)).select(
        "sku", "qty", "is_in_stock"
    )


def family_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size rows and the parent row of each family."""
    return feed.build_family_rows(_build_stock_rollup(spark, data_dir)).select(
        "style_ref", "parent_sku", "slot", "sku", "qty", "is_in_stock"
    )


def parent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's parent (style-colour) rows, excluding size rows."""
    feed_df = feed.feed_rows(
        feed.build_feed_families(_load_registered_tables(spark, data_dir)),
        keep=["slot"],
    )
    return feed_df.where(col("slot") == sizes.PARENT_SLOT).drop("slot")


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each feed row to the CSV record that would be written."""
    feed_df = feed.feed_rows(
        feed.build_feed_families(_load_registered_tables(spark, data_dir))
    )
    return feed_df.select(rendering.render_csv_record().alias("line"))


def cleaned_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each barcode both raw and with line endings stripped."""
    barcodes_df = read_table(spark, data_dir, "barcodes")
    return barcodes_df.withColumn("ean", codes.strip_line_endings("ean_code"))


def candidate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned barcode rows that are eligible for the feed."""
    return clean_barcodes(read_table(spark, data_dir, "barcodes"))


def first_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candidate barcodes by SKU, keeping the first in source order."""
    return first_per_key(candidate_barcodes(spark, data_dir), ["sku"], ["rec_no"])


def size_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size of the listed style-colours with its barcode, or null if unmatched."""
    barcodes_df = read_table(spark, data_dir, "barcodes")
    sizes_df = feed.build_size_rows(
        join_barcodes(listed_totals(spark, data_dir), barcodes_df)
    )
    return sizes_df.selectExpr("style_ref", "sku", "eans[slot - 1] AS ean")


def material_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the material codes the feed loads, with the number of style headers using each id."""
    tables = Tables(spark, data_dir)
    usage_counts_df = tables.styles.groupBy(
        rendering.null_to_empty("rem").alias("attr_id")
    ).agg(count("*").alias("style_rows"))
    materials_df = attributes.filter_attribute_groups(
        tables.attribute_codes, MATERIAL_ATTRIBUTE
    ).drop("attr_group")
    return materials_df.join(usage_counts_df, "attr_id", "left").fillna(
        0, ["style_rows"]
    )


def header_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each style header's two attribute ids with their resolved names."""
    tables = Tables(spark, data_dir)
    enriched_df = feed.enrich_styles(tables.styles, tables.attribute_codes)
    return enriched_df.select("style_ref", "rem", "material", "rem2", "fit")


def header_sort_dates(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each style header's delivery date and season with the derived shop sort date."""
    sort_date = rendering.season_sort_date("lastdelv", "user1", season).alias(
        "sort_date"
    )
    return read_table(spark, data_dir, "styles").select(
        "style_ref", "user1", "lastdelv", sort_date
    )


def _unpivot_record_sizes(records: DataFrame) -> DataFrame:
    return feed.unpivot_sizes(
        records.select("*", *sizes.size_arrays()).drop(*sizes.QUANTITY_COLUMNS)
    )


def _load_registered_tables(spark: SparkSession, data_dir: str) -> Tables:
    return feed.preview_registration(Tables(spark, data_dir))


def _build_stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.build_stock_rollup(_load_registered_tables(spark, data_dir))
