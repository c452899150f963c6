"""Compare two feeds exactly, as multisets of rows with every value cast to string.

The feeds are shuffled once, on the ``lot`` partition key. All rows of a style-colour share one
``lot``, so these similar rows compress well and each SKU is compared within a single partition.
Only SKUs with a potentially unbounded row count are *spread* over many ``lot`` values and
re-aggregated afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    inline,
    lit,
    posexplode,
    transform,
    when,
)

from stockfeed.functions.codes import PARENT_SKU_LENGTH
from stockfeed.functions.rendering import FEED_COLUMNS
from stockfeed.operators.frequency import find_frequent_keys, key_hash_in_sql
from stockfeed.operators.skew import MIN_ROWS_PER_PIECE, join_summary
from stockfeed.session import estimate_task_count

ROWS_PER_TASK = 500_000
MAX_COLLECTED_ROWS = 100

# A style-colour with fewer than one in this many rows is never treated as a hot key.
_HOT_KEY_ONE_IN = 500
_PARENT_SKU_EXPR = f"left(sku, {PARENT_SKU_LENGTH})"
_VALUE_COLUMNS = FEED_COLUMNS[1:]
_COUNT_COLUMNS = ("old_rows", "new_rows")


def count_row_occurrences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in the two feeds as ``old_rows`` and ``new_rows``.

    The result also includes the ``lot`` key and ``is_spread`` flag. ``old_df`` is scanned twice.
    """
    total_rows, key_counts = find_frequent_keys(
        old_df, [_PARENT_SKU_EXPR], _HOT_KEY_ONE_IN
    )
    hot_hashes = [
        key_hash for key_hash, count in key_counts.items() if count > MIN_ROWS_PER_PIECE
    ]
    is_spread = f"length(sku) < {PARENT_SKU_LENGTH} OR {key_hash_in_sql([_PARENT_SKU_EXPR], hot_hashes)}"
    partition_key = (
        f"if(is_spread, hash({', '.join(FEED_COLUMNS)}), hash({_PARENT_SKU_EXPR}))"
    )

    casts = [f"string({name}) AS {name}" for name in FEED_COLUMNS]
    combined = old_df.selectExpr(*casts, "true AS is_old").union(
        new_df.selectExpr(*casts, "false")
    )
    return (
        combined.selectExpr(
            "*", f"({is_spread}) IS NOT FALSE AS is_spread", f"{partition_key} AS lot"
        )
        .repartition(
            estimate_task_count(old_df.sparkSession, total_rows, ROWS_PER_TASK), "lot"
        )
        .groupBy("lot", "is_spread", *FEED_COLUMNS)
        .agg(
            expr("count_if(is_old) AS old_rows"),
            expr("count_if(NOT is_old) AS new_rows"),
        )
    )


def find_mismatch_candidates(counts: DataFrame) -> DataFrame:
    """Drop SKUs known to match from the ``count_row_occurrences`` output, without another shuffle.

    When ``is_whole`` is true, ``rows`` contains all rows of the ``sku``. A SKU that is spread or has
    too many rows is not collected into one array; it gets one entry per distinct row instead.
    """
    sku_window = "OVER (PARTITION BY lot, sku)"
    flagged = counts.selectExpr(
        "lot",
        "sku",
        f"struct({', '.join(_VALUE_COLUMNS + _COUNT_COLUMNS)}) AS counted",
        f"is_spread OR bool_or(old_rows != new_rows) {sku_window} AS is_suspect",
        f"NOT is_spread AND count(*) {sku_window} <= {MAX_COLLECTED_ROWS} AS is_whole",
    )
    return (
        flagged.where("is_suspect")
        .groupBy("lot", "sku", "is_whole", expr("if(is_whole, NULL, counted)"))
        .agg(collect_list("counted").alias("rows"))
        .select("sku", "is_whole", "rows")
    )


def find_mismatched_rows(candidates: DataFrame) -> DataFrame:
    """Return the rows from ``find_mismatch_candidates`` whose counts differ between the feeds."""
    return candidates.select("sku", inline("rows")).where("old_rows != new_rows")


def compute_sku_differences(candidates: DataFrame) -> DataFrame:
    """Return each mismatched SKU with the columns that differ.

    ``candidates`` is the materialized output of ``find_mismatch_candidates``. A column differs if
    its set of values differs between the feeds.
    """
    by_sku = _diff_by_sets(candidates.where("is_whole")).union(
        _diff_by_values(candidates.where("NOT is_whole"))
    )
    outcome = expr(
        "if(new_rows = 0, 'only_old', if(old_rows = 0, 'only_new', 'differs'))"
    )
    column_names = transform("places", lambda index: lit(list(FEED_COLUMNS))[index])
    differing = when(outcome == "differs", column_names).otherwise(array())
    return by_sku.select(
        "sku",
        outcome.alias("outcome"),
        "old_rows",
        "new_rows",
        differing.alias("differing"),
    )


def _diff_by_sets(candidates: DataFrame) -> DataFrame:
    """Return row counts and differing column indices (``places``) for fully collected SKUs."""

    def value_set_sql(side: str, name: str) -> str:
        return f"sort_array(array_distinct({side}.{name}))"

    sides = ("old", "new")
    side_exprs = (
        f"filter(rows, counted -> counted.{side}_rows > 0) AS {side}" for side in sides
    )
    count_exprs = (
        f"aggregate({x}.{x}_rows, 0L, (sum, more) -> sum + more) AS {x}_rows"
        for x in sides
    )
    indices_sql = ", ".join(
        f"if({value_set_sql('old', name)} = {value_set_sql('new', name)}, NULL, {FEED_COLUMNS.index(name)})"
        for name in _VALUE_COLUMNS
    )
    by_side = candidates.selectExpr("sku", *side_exprs)
    return by_side.selectExpr(
        "sku", *count_exprs, f"array_compact(array({indices_sql})) AS places"
    )


def _diff_by_values(candidates: DataFrame) -> DataFrame:
    """Like ``_diff_by_sets``, but explode the values to support any number of rows per SKU."""
    mismatched_skus = find_mismatched_rows(candidates).select("sku").distinct()
    count_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    by_column = (
        join_summary(
            candidates.select("sku", inline("rows")),
            mismatched_skus,
            ["sku"],
            "left_semi",
        )
        .select("*", posexplode(array(*FEED_COLUMNS)).alias("place", "value"))
        .groupBy("sku", "place", "value")
        .agg(*count_aggs)
        .groupBy("sku", "place")
        .agg(*count_aggs, expr("bool_or(old_rows = 0 OR new_rows = 0) AS differs"))
    )
    return by_column.groupBy("sku", *_COUNT_COLUMNS).agg(
        expr("sort_array(collect_list(if(differs, place, NULL))) AS places")
    )
