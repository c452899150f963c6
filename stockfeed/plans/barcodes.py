"""Reports on the barcode table."""

from pyspark.sql import DataFrame, SparkSession

from stockfeed.operators import barcodes
from stockfeed.sources.tables import read_table


def barcode_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned barcode that the feed uses for each SKU."""
    return barcodes.get_first_barcodes(read_table(spark, data_dir, "barcodes"))


def barcode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that a marketplace would reject, and flag those used in the feed."""
    return barcodes.find_invalid_barcodes(read_table(spark, data_dir, "barcodes"))


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that the feed uses for more than one SKU."""
    return barcodes.find_shared_barcodes(read_table(spark, data_dir, "barcodes"))


def barcode_sku_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs linked by shared barcodes, so that relabelled products can be merged."""
    return barcodes.group_linked_skus(read_table(spark, data_dir, "barcodes"))
