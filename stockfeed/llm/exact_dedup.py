"""Exact deduplication by sorting normalised texts and comparing adjacent rows in full."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    desc,
    length,
    lit,
    replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)

from stockfeed.llm.corpus import keep_one_per_key, row_key, sanitized_text
from stockfeed.llm.sorted_runs import mark_runs

# Spark samples up to a million sort keys to choose range boundaries, so keys must be short. Texts
# that share a prefix of this length are ordered by digest, and are still compared byte for byte.
SPLITTER_BYTES = 32


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return reduce(lambda acc, char: replace(acc, lit(char)), string.whitespace, text)


def find_exact_duplicates(
    docs_df: DataFrame, normalised: Column | None = None
) -> DataFrame:
    """Group documents with equal ``normalised`` text (by default, text with whitespace removed).

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the digest of the
    normalised text) for every row. Each group keeps the row with the most code points, breaking
    ties by smallest id, nulls last. Exactly one row is kept, even among identical rows. Null,
    empty and whitespace-only texts form one group.
    """
    return _sort_by_content(docs_df, normalised).selectExpr(
        "row.doc_id",
        "head.doc_id AS keep_id",
        "run_size AS group_size",
        "is_head AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, normalised: Column | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return keep_one_per_key(
        docs_df, _sort_by_content(docs_df, normalised).where("is_head").select("row")
    )


def _sort_by_content(docs_df: DataFrame, normalised: Column | None) -> DataFrame:
    if normalised is None:
        normalised = remove_whitespace(sanitized_text())
    content_df = docs_df.select(
        coalesce(normalised, lit("")).cast("binary").alias("content"),
        length(sanitized_text()).alias("length"),
        row_key().alias("row"),
        # The source partition id lets a range boundary fall between otherwise identical rows.
        spark_partition_id().alias("origin"),
    ).withColumns(
        {
            "prefix": substring("content", 1, SPLITTER_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )
    priority_cols = [desc("length"), "row"]
    partitioned_df = content_df.repartitionByRange(
        "prefix", "digest", *priority_cols, "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "prefix", "digest", "content", *priority_cols
    )
    return mark_runs(sorted_df, key=["content"], carry=["row", "digest"])
