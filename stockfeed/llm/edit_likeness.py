"""Measure each document's fingerprint similarity to an edited copy and to an unrelated document.

The two scores help choose a similarity threshold for a given corpus and type of edit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    expr,
    get,
    inline,
    lead,
    lit,
    percentile_approx,
    sha2,
    when,
)

from stockfeed.llm.corpus import sanitized_text
from stockfeed.llm.order_minhash import add_fingerprints, signature_similarity
from stockfeed.session import get_shuffle_partitions

# Sentinel that sorts null ids last in descending order.
_NO_ID = -(1 << 63)


def with_next_document(docs_df: DataFrame) -> DataFrame:
    """Fingerprint each (``doc_id``, ``text``) row and add ``next_text`` and ``next_signature``.

    Documents are ordered by descending id, then by text, wrapping around from last to first. Texts
    are shuffled once, into id range partitions. Each partition also receives a copy of the document
    that follows its last row (flagged ``is_guest``), so ``lead`` works across partition boundaries.
    """
    keyed_df = docs_df.select(
        "doc_id",
        sanitized_text().alias("text"),
        coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("place"),
    )
    sort_cols = ["is_guest", desc("place"), "text"]
    window = Window.partitionBy("range").orderBy(*sort_cols)
    lead_cols = {
        f"next_{name}": lead(name).over(window) for name in ("text", "signature")
    }
    return (
        add_fingerprints(
            _partition_by_id_range(keyed_df).sortWithinPartitions("range", *sort_cols)
        )
        .withColumns(lead_cols)
        .where("NOT is_guest")
        .select("doc_id", "text", "signature", "fingerprint", *lead_cols)
    )


def compare_edits(paired_df: DataFrame) -> DataFrame:
    """Compare each row from ``with_next_document`` with its caller-supplied ``edited_text``.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the similarity to the
    edited text (``near_edited``) and to the next document (``near_next``). Null text counts as empty.
    """
    edited_df = paired_df.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_chars",
        "signature AS original_signature",
        "fingerprint AS original_fingerprint",
        "next_signature",
        "coalesce(edited_text, '') AS text",
    )
    return add_fingerprints(edited_df).select(
        "doc_id",
        "n_chars",
        sha2("text", 256).alias("edited_sha256"),
        col("original_fingerprint").alias("fingerprint"),
        col("fingerprint").alias("edited_fingerprint"),
        signature_similarity("original_signature", "signature").alias("near_edited"),
        signature_similarity("original_signature", "next_signature").alias("near_next"),
    )


def _partition_by_id_range(docs_df: DataFrame) -> DataFrame:
    """Range-partition on id quantiles, replicating each upper-bound row to the next partition.

    The quantiles are always ids that exist in the data.
    """
    num_partitions = get_shuffle_partitions(docs_df.sparkSession)
    fractions = [i / num_partitions for i in range(1, num_partitions + 1)]
    quantiles, max_id = docs_df.agg(
        percentile_approx("place", fractions), F.max("place")
    ).first()
    upper_bounds = sorted({*(quantiles or []), max_id or 0})
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in upper_bounds)})")
    primary = expr("struct(home AS range, false AS is_guest)")
    replica = expr(
        f"struct((home + 1) % {len(upper_bounds)} AS range, true AS is_guest)"
    )
    is_boundary = get(bounds_array, "home") == col("place")
    return (
        docs_df.withColumn(
            "home", _count_below(bounds_array, len(upper_bounds), col("place"))
        )
        .select(
            "*",
            inline(
                when(is_boundary, array(primary, replica)).otherwise(array(primary))
            ),
        )
        .repartitionById(len(upper_bounds), "range")
    )


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = lit([1 << power for power in reversed(range(size.bit_length()))])
    return aggregate(steps, lit(0), advance)
