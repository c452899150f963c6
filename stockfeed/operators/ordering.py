"""Distributed row numbers, running totals and lag/lead for data too large for a single task.

A regular window puts an entire group, or the entire table, into one task. Here the data is
range-partitioned into similar sizes, each partition is processed independently, and a summary with
one row per partition carries state across the boundaries. The partition count equals the number of
shuffle partitions regardless of data size, so the summary is safe to sort in one task and to
broadcast. If the number of partitions or groups can grow with the data, set ``many_groups`` to
check the summary's row count before broadcasting it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stockfeed.operators.skew import join_summary
from stockfeed.storage.workspace import checkpoint

RANGE_ID_COLUMN = "_range"
POSITION_COLUMN = "_position"


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort rows, adding the range ID and position used by the functions below.

    Partition boundaries are sampled and could change on a retry, so the result is
    checkpointed. It may be filtered before use. Rows should not tie on ``order_by``.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    metadata_cols = {
        RANGE_ID_COLUMN: spark_partition_id(),
        POSITION_COLUMN: monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(metadata_cols))


def with_row_number(
    sorted_df: DataFrame,
    output_col: str,
    by: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add 1-based row numbers to the unfiltered ``range_partition`` output, without reshuffling it.

    Numbering restarts for each ``by`` group. The ``by`` columns must be non-null and a prefix of
    the sort order.
    """
    partition_stats = sorted_df.groupBy(RANGE_ID_COLUMN, *by).agg(
        F.count("*").alias("rows"), F.max(POSITION_COLUMN).alias("last")
    )
    if not by and not many_groups:
        return sorted_df.withColumn(
            output_col, col(POSITION_COLUMN) + _partition_offset(partition_stats)
        )
    running_count = F.sum("rows").over(Window.partitionBy(*by).orderBy(RANGE_ID_COLUMN))
    offsets = partition_stats.select(
        RANGE_ID_COLUMN, *by, (running_count - col("last")).alias("_shift")
    )
    joined = _join_partition_summary(sorted_df, offsets, by, many_groups)
    return joined.withColumn(output_col, expr(f"{POSITION_COLUMN} + _shift")).drop(
        "_shift"
    )


def with_running_total(
    sorted_df: DataFrame,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add the sum of ``value_col`` up to and including each row, within each ``by`` group.

    The ``by`` columns must be a prefix of the sort order. They and ``value_col`` must be non-null.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a partition can have rows in earlier partitions.
    offsets = (
        sorted_df.groupBy(RANGE_ID_COLUMN, *by)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            RANGE_ID_COLUMN,
            *by,
            F.sum("_total").over(preceding_window).alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    window = (
        Window.partitionBy(RANGE_ID_COLUMN, *by)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _join_partition_summary(
            sorted_df.withColumn(output_col, F.sum(value_col).over(window)),
            offsets,
            by,
            many_groups,
        )
        .withColumn(output_col, expr(f"{output_col} + coalesce(_carried, 0)"))
        .drop("_carried")
    )


def with_previous(
    sorted_df: DataFrame, value_col: str, output_col: str, by: Sequence[str]
) -> DataFrame:
    """Add the lag of ``value_col`` within each group. ``by`` must be a prefix of the sort order."""
    return _with_adjacent_value(
        sorted_df, value_col, output_col, by, col(POSITION_COLUMN)
    )


def with_next(
    sorted_df: DataFrame, value_col: str, output_col: str, by: Sequence[str]
) -> DataFrame:
    """Add the lead of ``value_col`` within each group. ``by`` must be a prefix of the sort order."""
    return _with_adjacent_value(
        sorted_df, value_col, output_col, by, -col(POSITION_COLUMN)
    )


def _partition_offset(partition_stats: DataFrame) -> Column:
    """Return the offset from position to row number, as a literal per partition to avoid a join."""
    stats_by_id = {
        range_id: (count, max_position)
        for range_id, count, max_position in partition_stats.collect()
    }
    offsets, running_count = [], 0
    for range_id in range(max(stats_by_id, default=0) + 1):
        count, max_position = stats_by_id.get(range_id, (0, 0))
        running_count += count
        offsets.append(f"{running_count - max_position}L")
    return expr(f"array({', '.join(offsets)})[{RANGE_ID_COLUMN}]")


def _join_partition_summary(
    sorted_df: DataFrame, summary: DataFrame, by: Sequence[str], many_groups: bool
) -> DataFrame:
    if many_groups:
        return join_summary(sorted_df, summary, [RANGE_ID_COLUMN, *by], "left")
    return sorted_df.join(broadcast(summary), [RANGE_ID_COLUMN, *by], "left")


def _with_adjacent_value(
    sorted_df: DataFrame,
    value_col: str,
    output_col: str,
    by: Sequence[str],
    sort_key: Column,
) -> DataFrame:
    df = sorted_df.withColumn("_step", sort_key)
    group_key = struct(*by)
    boundary_row = struct(group_key.alias("group"), col(value_col).alias("value"))
    boundary_values = (
        df.groupBy(RANGE_ID_COLUMN)
        .agg(
            F.max("_step").alias("_step"), max_by(boundary_row, "_step").alias("_edge")
        )
        .selectExpr(RANGE_ID_COLUMN, "lag(_edge) OVER (ORDER BY _step) AS _edge")
    )
    window = Window.partitionBy(RANGE_ID_COLUMN, *by).orderBy("_step")
    crosses_boundary = (row_number().over(window) == 1) & (
        col("_edge.group") == group_key
    )
    adjacent_value = when(crosses_boundary, col("_edge.value")).otherwise(
        lag(value_col).over(window)
    )
    return (
        df.join(broadcast(boundary_values), RANGE_ID_COLUMN)
        .withColumn(output_col, adjacent_value)
        .drop("_step", "_edge")
    )
