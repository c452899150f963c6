"""Load product description sheets into the descriptions table."""

from pyspark.sql import DataFrame, SparkSession

from stockfeed.config import SLICE_BYTES
from stockfeed.operators import descriptions
from stockfeed.plans.listing import register_styles
from stockfeed.sinks.tables import publish_csv, publish_table, quarantine
from stockfeed.sources import sheets
from stockfeed.sources.tables import read_table
from stockfeed.storage.publishing import is_published
from stockfeed.storage.workspace import (
    checkpoint,
    get_landing_folder,
    resolve_output_folder,
)


def import_descriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load columns A to J of the description sheet, and quarantine rows with blank cells."""
    product_copy = read_table(spark, data_dir, "product_copy")
    output_dir = resolve_output_folder(spark, output_dir)
    quarantine(
        descriptions.find_incomplete_rows(product_copy),
        output_dir,
        "incomplete_descriptions",
    )
    complete_rows = descriptions.rename_description_columns(
        descriptions.filter_complete_rows(product_copy)
    )
    return publish_table(complete_rows, f"{output_dir}/descriptions")


def description_csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Read a folder of CSV sheets as ten string columns, and quarantine rejected files.

    If ``landing_dir`` is omitted, the archived sheets are first restored to a new landing folder.
    Sheets larger than ``slice_bytes`` are split across tasks, with the same rows and rejections.
    """
    if landing_dir is None:
        archive = read_table(spark, data_dir, "copy_files")
        landing_dir = sheets.land_sheets(archive, get_landing_folder(spark))
    files = sheets.read_sheets(spark, landing_dir, slice_bytes)
    return _read_valid_records(files, resolve_output_folder(spark, output_dir)).drop(
        "saved_at"
    )


def merge_descriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert revised sheets into the stored descriptions, keeping the latest one per style.

    Reads sheets from ``landing_dir``, or from the archive if it is omitted. Each description is
    stored with its source metadata, so it persists after its sheet is removed and is not
    overwritten by a late-arriving older revision.
    """
    product_copy = read_table(spark, data_dir, "product_copy")
    output_dir = resolve_output_folder(spark, output_dir)
    if landing_dir is None:
        files = _read_archived_sheets(spark, data_dir)
    else:
        files = sheets.read_sheets(spark, landing_dir)
    revisions = descriptions.union_revisions(
        product_copy, _read_valid_records(files, output_dir)
    )
    quarantine(
        descriptions.find_incomplete_rows(revisions), output_dir, "incomplete_revisions"
    )

    path = f"{output_dir}/current_descriptions"
    candidates = descriptions.rename_description_columns(
        descriptions.filter_complete_rows(revisions)
    )
    if is_published(spark, path):
        stored = spark.read.schema(candidates.schema).parquet(path)
        candidates = candidates.unionByName(descriptions.stored_to_candidates(stored))
    merged = publish_table(descriptions.get_latest_descriptions(candidates), path)
    return merged.drop(*descriptions.REVISION_ORDER)


def description_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Publish the latest description of every style sold online, and report styles without one.

    The stored descriptions and the stored style list are updated first.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    latest_copy = merge_descriptions(spark, data_dir, output_dir, landing_dir).drop(
        "outcome"
    )
    listed_refs = register_styles(spark, data_dir, output_dir).selectExpr(
        "sku AS style_ref"
    )
    known_refs = read_table(spark, data_dir, "styles").select("style_ref")
    online_refs = known_refs.distinct().join(listed_refs.distinct(), "style_ref")
    online_copy = checkpoint(
        online_refs.join(
            descriptions.match_descriptions_to_styles(latest_copy), "style_ref", "left"
        )
    )
    publish_csv(
        online_copy.where("outcome IS NOT NULL"), f"{output_dir}/description_feed"
    )
    styles_without_copy = online_copy.where("outcome IS NULL").select("style_ref")
    publish_table(styles_without_copy, f"{output_dir}/reports/styles_without_copy")
    return online_copy.fillna("missing", ["outcome"])


def read_sheet_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full description sheet with the table's column names and nulls as empty strings."""
    return descriptions.rename_description_columns(
        read_table(spark, data_dir, "product_copy").fillna("")
    )


def read_archived_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable archived sheets, with their save timestamps."""
    return sheets.scan_descriptions(_read_archived_sheets(spark, data_dir))


def _read_archived_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_table(spark, data_dir, "copy_files")
    return sheets.validate_sheets(archive.dropDuplicates(["file_id"]))


def _read_valid_records(files: DataFrame, output_dir: str) -> DataFrame:
    validated_files = checkpoint(files)
    quarantine(
        sheets.get_rejected_sheets(validated_files), output_dir, "rejected_sheets"
    )
    return sheets.scan_descriptions(validated_files)
