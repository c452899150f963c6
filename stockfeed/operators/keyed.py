"""Deduplicate to one row per key, using aggregates so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any extra per-key aggregates."""
    return _one_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with any extra per-key aggregates."""
    return _one_per_key(max_by, df, keys, order_by, aggregates)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    selected_row = agg_func(expr(f"struct({value_columns})"), struct(*order_by)).alias(
        "_chosen"
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *extra_aggs)
        .selectExpr(*keys, "_chosen.*", *aggregates)
    )
