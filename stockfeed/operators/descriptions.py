"""Transformations for product copy, the ten text columns of a description sheet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, max_by, struct

from stockfeed.functions.codes import normalize_ref
from stockfeed.operators.keyed import first_per_key, last_per_key
from stockfeed.sources.tables import BULLETS, COPY_CELLS

# The descriptions table uses the stock system's column names, where the title is 'descriptio'.
_COLUMN_MAPPING = {"title": "descriptio"} | {
    name: name.replace("_", "") for name in BULLETS
}

# Later revisions take precedence. The original sheet has a null saved_at, which sorts first.
REVISION_ORDER = ("saved_at", "file_id", "record_no")

_IS_COMPLETE = " AND ".join(f"coalesce({name}, '') != ''" for name in COPY_CELLS)


def filter_complete_rows(product_copy: DataFrame) -> DataFrame:
    """Return rows with no null or empty cells. Whitespace-only cells count as populated."""
    return product_copy.where(_IS_COMPLETE)


def find_incomplete_rows(product_copy: DataFrame) -> DataFrame:
    """Return rows with null or empty cells, listing the affected columns in ``blank_columns``."""
    blank_column_exprs = ", ".join(
        f"if({name} != '', NULL, '{name}')" for name in COPY_CELLS
    )
    return product_copy.where(f"NOT ({_IS_COMPLETE})").selectExpr(
        "*", f"array_compact(array({blank_column_exprs})) AS blank_columns"
    )


def rename_description_columns(product_copy: DataFrame) -> DataFrame:
    """Rename the sheet's columns to match the descriptions table schema."""
    return product_copy.withColumnsRenamed(_COLUMN_MAPPING)


def union_revisions(product_copy: DataFrame, sheet_records: DataFrame) -> DataFrame:
    """Union the original sheet's rows, which get a null ``file_id``, with those of later sheets."""
    original = product_copy.withColumnRenamed("row_no", "record_no")
    return sheet_records.unionByName(original, allowMissingColumns=True)


def stored_to_candidates(stored: DataFrame) -> DataFrame:
    """Convert stored descriptions to merge candidates.

    Rows from an earlier original sheet get a null ``record_no`` so the current one overrides them.
    """
    return stored.withColumn("record_no", expr("if(file_id IS NULL, NULL, record_no)"))


def get_latest_descriptions(candidates: DataFrame) -> DataFrame:
    """Return the latest candidate for each ref with its upsert ``outcome``."""
    outcome = expr("""CASE count(file_id)
            WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated'
        END""")
    return last_per_key(candidates, ["t2tref"], REVISION_ORDER, outcome=outcome)


def match_descriptions_to_styles(descriptions: DataFrame) -> DataFrame:
    """Match one description to each ``style_ref``, with ``outcome`` 'exact' or 'repaired'.

    Prefer an exact match, falling back to the lowest ``t2tref`` that normalizes to the ref.
    """
    exact_match = struct(
        col("t2tref").alias("style_ref"), lit("exact").alias("outcome")
    )
    normalized_match = struct(
        normalize_ref("t2tref").alias("style_ref"), lit("repaired").alias("outcome")
    )
    candidates = descriptions.select(inline(array(exact_match, normalized_match)), "*")
    deduplicated = candidates.where("outcome = 'exact' OR style_ref != t2tref")
    return first_per_key(deduplicated, ["style_ref"], ["outcome", "t2tref"])


def get_latest_titles(product_copy: DataFrame) -> DataFrame:
    """Return the last non-null title in the sheet for each ``style_ref``."""
    return (
        product_copy.where("t2tref IS NOT NULL AND title IS NOT NULL")
        .groupBy(col("t2tref").alias("style_ref"))
        .agg(max_by("title", "row_no").alias("title"))
    )
