"""Shop catalogue views of styles, their attributes and product documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockfeed.config import (
    CURRENT_SEASON,
    DEFAULT_CONFIG,
    FIT_ATTRIBUTE,
    MATERIAL_ATTRIBUTE,
    FeedConfig,
)
from stockfeed.operators import attributes, catalogue, feed
from stockfeed.operators.barcodes import join_barcodes
from stockfeed.operators.descriptions import get_latest_titles
from stockfeed.sinks.tables import publish_json
from stockfeed.sources.tables import Tables, read_table
from stockfeed.storage.workspace import checkpoint, resolve_output_folder


def style_catalogue(
    spark: SparkSession, data_dir: str, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return style headers with season-adjusted sort date, formatted price and attribute names."""
    tables = Tables(spark, data_dir)
    return feed.enrich_styles(tables.styles, tables.attribute_codes, config).selectExpr(
        "style_ref", "sort_date", "price", "material AS rem", "fit AS rem2", "season"
    )


def season_rollover(
    spark: SparkSession,
    data_dir: str,
    old_season: str = "W18",
    new_season: str = CURRENT_SEASON,
) -> DataFrame:
    """Compare ranks in the shop's newest-first listing before and after a season change."""
    return catalogue.compute_rollover_ranks(
        read_table(spark, data_dir, "styles"), old_season, new_season
    )


def attribute_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's lookup table, with one name per material and fit ID."""
    codes = read_table(spark, data_dir, "attribute_codes")
    return attributes.build_attribute_dictionary(
        codes, MATERIAL_ATTRIBUTE, FIT_ATTRIBUTE
    )


def attribute_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown attribute IDs and fit IDs decoded incorrectly via the material group."""
    tables = Tables(spark, data_dir)
    return attributes.audit_attribute_decoding(tables.styles, tables.attribute_codes)


def product_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per style, with its title and sizes, for the search index."""
    tables = feed.preview_registration(Tables(spark, data_dir))
    totals = feed.compute_stock_totals(tables).where("parent_sku IS NOT NULL")
    families = feed.build_listed_families(
        join_barcodes(totals, tables.barcodes), tables
    )
    sizes = feed.build_size_rows(families).withColumn("ean", expr("eans[slot - 1]"))
    documents = checkpoint(
        catalogue.build_style_documents(sizes, get_latest_titles(tables.product_copy))
    )
    publish_json(
        documents, f"{resolve_output_folder(spark, output_dir)}/product_documents"
    )
    return documents
