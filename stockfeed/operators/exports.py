"""Extract style refs and SKUs from the shop's product exports.

An export is tab-separated text whose last field is a SKU. These functions take export files as
rows of ``export_id``, ``fetched_at`` and ``body``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    split,
    substring,
    substring_index,
    trim,
)

from stockfeed.functions.codes import PARENT_SKU_LENGTH, REF_LENGTH
from stockfeed.operators.skew import join_summary

# Captures the first six characters of a tab-delimited field with more than six before its first LF.
# As a result, it skips a final line with no LF and misreads a long header cell as a ref.
_REF_PATTERN = rf"\t([^\t\n]{{{REF_LENGTH}}})[^\t\n]++\n"

_LINE_OUTCOMES = ("blank", "unterminated", "no_tab", "short", "read")


def extract_refs(text: Column | str) -> Column:
    """Extract all refs, including duplicates, from an export or one of its blocks."""
    return regexp_extract_all(concat(lit("\t"), text), lit(_REF_PATTERN), 1)


def extract_style_mentions(exports: DataFrame) -> DataFrame:
    """Return one row of ``fetched_at`` and ``style_ref`` per style mention."""
    return exports.select(
        "fetched_at", explode(extract_refs("body")).alias("style_ref")
    )


def get_distinct_styles(exports: DataFrame) -> DataFrame:
    """Return the distinct refs in the exports, aliased to ``sku`` to match ``listed_styles``."""
    return exports.select(explode(extract_refs("body")).alias("sku")).distinct()


def summarize_mentions(mentions: DataFrame) -> DataFrame:
    """Compute each style's mention count and its first and last fetch times."""
    return mentions.groupBy("style_ref").agg(
        count("*").alias("mentions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def extract_block_refs(blocks: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``characters`` and ``mentions`` counts and distinct ``refs``."""
    return blocks.withColumn("found", extract_refs("body")).selectExpr(
        "* EXCEPT (body, found)",
        "length(body) AS characters",
        "size(found) AS mentions",
        "array_distinct(found) AS refs",
    )


def summarize_file_refs(blocks: DataFrame, listed_styles: DataFrame) -> DataFrame:
    """Aggregate stored ``extract_block_refs`` output per file and count its unlisted refs."""
    refs = blocks.select("file_name", explode("refs").alias("sku")).distinct()
    listed_refs = (
        listed_styles.select("sku").distinct().withColumn("is_listed", lit(True))
    )
    refs_by_file = (
        join_summary(refs, listed_refs, ["sku"], "left")
        .groupBy("file_name")
        .agg(
            collect_list("sku").alias("refs"),
            expr("count_if(is_listed IS NULL) AS new_refs"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("characters", "mentions")]
    file_totals = blocks.groupBy("file_name", "file_id", "encoding", "has_mark").agg(
        *sum_exprs
    )
    return file_totals.join(refs_by_file, "file_name", "left").selectExpr(
        "file_id AS export_id",
        "encoding",
        "has_mark",
        "characters",
        "mentions",
        "sort_array(coalesce(refs, array())) AS refs",
        "coalesce(new_refs, 0) AS new_refs",
    )


def filter_latest_fetch(exports: DataFrame) -> DataFrame:
    """Return the files from the latest full export."""
    return exports.where(
        col("fetched_at") == exports.select(F.max("fetched_at")).scalar()
    )


def extract_parent_skus(exports: DataFrame) -> DataFrame:
    """Extract each line's parent SKU, if any, parsing more leniently than ``extract_refs``."""
    lines = exports.select(explode(split("body", "\n")).alias("line"))
    skus = lines.select(
        trim(substring_index("line", "\t", -1), lit(' "\r')).alias("sku")
    )
    return skus.where(length("sku") >= PARENT_SKU_LENGTH).select(
        substring("sku", 1, PARENT_SKU_LENGTH).alias("parent_sku")
    )


def count_line_outcomes(exports: DataFrame) -> DataFrame:
    """Count lines per fetch by parse outcome: either read or the reason they were skipped."""
    split_exports = exports.selectExpr(
        "export_id", "fetched_at", r"split(body, '\n') AS pieces"
    ).selectExpr(
        "export_id", "fetched_at", "pieces", "size(pieces) - 1 AS last_position"
    )
    lines = split_exports.selectExpr(
        "export_id",
        "fetched_at",
        "last_position",
        "posexplode_outer(pieces) AS (position, line)",
    )
    outcome = expr(rf"""CASE
            WHEN line IS NULL OR (line = '' AND position = last_position) THEN NULL
            WHEN line IN ('', '\r') THEN 'blank'
            WHEN position = last_position THEN 'unterminated'
            WHEN position > 0 AND NOT contains(line, '\t') THEN 'no_tab'
            WHEN length(substring_index(line, '\t', -1)) <= {REF_LENGTH} THEN 'short'
            ELSE 'read'
        END""")
    # Repeated deliveries of a file are identical, so dividing by the delivery count deduplicates
    # them without shuffling any text.
    delivery_count = "greatest(count_if(position = 0), 1)"
    per_file = (
        lines.withColumn("outcome", outcome)
        .groupBy("export_id", "fetched_at")
        .agg(
            *[
                expr(f"count_if(outcome = '{name}') div {delivery_count}").alias(name)
                for name in _LINE_OUTCOMES
            ]
        )
    )
    return (
        per_file.unpivot("fetched_at", list(_LINE_OUTCOMES), "outcome", "lines")
        .where("lines > 0")
        .groupBy("fetched_at", "outcome")
        .agg(F.sum("lines").alias("line_count"), count("*").alias("files"))
    )
