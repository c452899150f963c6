"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_union_agg,
    posexplode,
)

from stockfeed.functions.sizes import any_slot, slot_array
from stockfeed.operators.changes import drop_null_keys
from stockfeed.operators.frequency import (
    find_frequent_keys,
    key_hash_in_sql,
    merge_group_key,
)
from stockfeed.session import get_shuffle_partitions
from stockfeed.storage.workspace import checkpoint

# 2^14 entries give a standard error of 0.8% for distinct counts and at most 0.004 for overlaps.
_LG_NOMINAL_ENTRIES = 14


def build_assortment_sketches(stock: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the ``styles`` and ``sizes`` that each branch has in stock."""
    in_stock = (
        drop_null_keys(stock)
        .select("branch", "style_ref", "colour", posexplode(slot_array("{gross}")))
        .where("col > 0")
    )
    return (
        in_stock.groupBy("branch", merge_group_key())
        .agg(
            expr(
                f"hll_sketch_agg(xxhash64(style_ref), {_LG_NOMINAL_ENTRIES}) AS styles"
            ),
            expr(
                f"hll_sketch_agg(xxhash64(style_ref, colour, pos), {_LG_NOMINAL_ENTRIES}) AS sizes"
            ),
        )
        .groupBy("branch")
        .agg(
            hll_union_agg("styles").alias("styles"),
            hll_union_agg("sizes").alias("sizes"),
        )
    )


def estimate_branch_assortments(sketches: DataFrame) -> DataFrame:
    """Estimate the ``style_count`` and ``size_count`` of each branch."""
    return sketches.selectExpr(
        "branch",
        "hll_sketch_estimate(styles) AS style_count",
        "hll_sketch_estimate(sizes) AS size_count",
    )


def estimate_combined_assortment(
    sketches: DataFrame, branches: Sequence[str] | None = None
) -> DataFrame:
    """Return one row of estimated distinct counts across the given branches (all by default)."""
    if branches is not None:
        sketches = sketches.where(col("branch").isin(*branches))
    return sketches.selectExpr(
        "hll_sketch_estimate(hll_union_agg(styles)) AS style_count",
        "hll_sketch_estimate(hll_union_agg(sizes)) AS size_count",
    )


def estimate_assortment_overlaps(stock: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of in-stock style-colours for each pair of branches.

    Pairs are formed from one theta sketch per branch, never from the stock records.
    """
    sketches = checkpoint(
        drop_null_keys(stock)
        .where(any_slot("{gross} > 0"))
        .groupBy("branch", merge_group_key())
        .agg(
            expr(
                f"theta_sketch_agg(xxhash64(style_ref, colour), {_LG_NOMINAL_ENTRIES}) AS sketch"
            )
        )
        .groupBy("branch")
        .agg(expr(f"theta_union_agg(sketch, {_LG_NOMINAL_ENTRIES}) AS sketch"))
    )
    all_branches = explode(sketches.agg(collect_list("branch")).scalar())
    pairs = sketches.select(
        col("branch").alias("branch_a"), all_branches.alias("branch_b")
    )
    # The union keeps every entry of both sketches, so its sampling rate matches the intersection's.
    intersection_size = "theta_sketch_estimate(theta_intersection(a, b))"
    union_size = f"theta_sketch_estimate(theta_union(a, b, {_LG_NOMINAL_ENTRIES + 2}))"
    return (
        pairs.where("branch_a < branch_b")
        .repartition(get_shuffle_partitions(stock.sparkSession), "branch_a")
        .join(sketches.toDF("branch_a", "a"), "branch_a")
        .join(sketches.toDF("branch_b", "b"), "branch_b")
        .selectExpr(
            "branch_a",
            "branch_b",
            f"least({intersection_size} / {union_size}, 1D) AS overlap",
        )
    )


def find_frequent_style_colours(stock: DataFrame, one_in: int) -> DataFrame:
    """Return the style-colours with at least ``1 / one_in`` of the stock records, and their counts.

    A frequent-items sketch finds candidates with no false negatives. Only their rows are then
    counted, so the shuffle does not grow with the number of style-colours.
    """
    keys = ["style_ref", "colour"]
    valid_stock = stock.where("style_ref IS NOT NULL AND colour IS NOT NULL")
    total_rows, candidates = find_frequent_keys(valid_stock, keys, one_in)
    return (
        valid_stock.where(key_hash_in_sql(keys, candidates))
        .groupBy(*keys)
        .agg(count("*").alias("records"))
        .where(col("records") * one_in >= total_rows)
    )
