"""Track the sellable quantity of each size on days when the feed is not refreshed.

Rather than rebuilding the feed at every timestamp, each change is converted to deltas at record,
then style-colour, then SKU grain. A stock level is the running total of its deltas. Running totals
use range partitioning, so a skewed style with a third of all changes is spread across tasks.
"""

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date

from stockfeed.functions.codes import size_sku
from stockfeed.functions.sizes import explode_slots, net_quantity, size_arrays
from stockfeed.operators.changes import CHANGE_ORDER, drop_null_keys
from stockfeed.operators.keyed import last_per_key
from stockfeed.operators.ordering import (
    range_partition,
    with_previous,
    with_running_total,
)
from stockfeed.operators.rollup import filter_branches, join_colours, count_listings
from stockfeed.operators.skew import join_summary
from stockfeed.sources.tables import STOCK_KEY, Tables

_IS_SUNDAY = f"weekday(day) = {calendar.SUNDAY:d}"


def find_sunday_shortfalls(tables: Tables, branches: Sequence[str]) -> DataFrame:
    """Find each Sunday and SKU where stock fell below its start-of-day level."""
    sku_deltas = _compute_sku_deltas(
        _compute_size_deltas(_build_record_states(tables, branches)), tables
    )
    partitioned = range_partition(sku_deltas, "sku", "moment")
    # The opening balance has a null timestamp, so use a Monday in the distant past as a sentinel.
    dated = partitioned.withColumn(
        "day", F.expr("coalesce(date(moment), DATE '0001-01-01')")
    )
    totals = with_running_total(dated, "step", "total", ["sku"])
    sunday_levels = with_running_total(totals, "step", "today", ["sku", "day"]).where(
        _IS_SUNDAY
    )
    # A stockout adds the time remaining until midnight; a restock subtracts the time then left.
    stockout_delta = "int(total <= 0) - int(total - step <= 0)"
    time_to_midnight = "CAST(day + 1 AS timestamp_ntz) - moment"
    return (
        sunday_levels.selectExpr(
            "*", "greatest(total, 0) AS level", "greatest(total - today, 0) AS shown"
        )
        .groupBy(col("day").alias("sunday"), "sku", col("shown").alias("shown_qty"))
        .agg(
            F.expr("min(level) AS lowest_qty"),
            F.expr("min(if(level < shown, moment, NULL)) AS short_from"),
            F.expr(
                f"bigint(sum(({time_to_midnight}) * ({stockout_delta}))) AS sold_out_seconds"
            ),
        )
        .where("lowest_qty < shown_qty")
    )


def _build_record_states(tables: Tables, branches: Sequence[str]) -> DataFrame:
    """Build each stock key's ``runs`` as of each ``moment``, for parent SKUs with Sunday changes.

    Only a key's latest non-Sunday change per week is kept, timestamped just before the next Sunday.
    """
    changes = drop_null_keys(filter_branches(tables.stock_changes, branches))
    changes = changes.withColumn("day", to_date("changed_at"))
    end_of_saturday = (
        "CAST(next_day(day, 'SUNDAY') AS timestamp_ntz) - INTERVAL 1 MICROSECOND"
    )
    updates = changes.select(
        *STOCK_KEY,
        *CHANGE_ORDER,
        F.expr(f"if({_IS_SUNDAY}, changed_at, {end_of_saturday}) AS moment"),
        struct(*size_arrays("if(is_deleted, 0, coalesce({}, 0))")).alias("runs"),
    )
    opening_stock = (
        drop_null_keys(filter_branches(tables.branch_stock, branches))
        .groupBy(*STOCK_KEY)
        .agg(struct(*size_arrays("sum(coalesce({}, 0))")).alias("runs"))
    )
    states = last_per_key(updates, [*STOCK_KEY, "moment"], CHANGE_ORDER).drop(
        *CHANGE_ORDER
    )
    states_with_colours = join_colours(
        states.unionByName(opening_stock, allowMissingColumns=True), tables.lookups
    )
    sunday_parents = join_colours(changes.where(_IS_SUNDAY), tables.lookups).select(
        "parent_sku"
    )
    return join_summary(
        states_with_colours, sunday_parents.distinct(), ["parent_sku"], "left_semi"
    )


def _compute_size_deltas(states: DataFrame) -> DataFrame:
    """Compute gross and held quantity deltas per style-colour, size and timestamp."""
    record_key = ["parent_sku", *STOCK_KEY]
    lagged = with_previous(
        range_partition(states, *record_key, "moment"), "runs", "before", record_key
    )
    delta_exprs = {
        f"{measure}_step": f"(runs.{measure}[slot - 1] - coalesce(before.{measure}[slot - 1], 0)) * copies"
        for measure in ("gross", "held")
    }
    return (
        lagged.withColumn("slot", explode_slots())
        .withColumns({name: F.expr(expr) for name, expr in delta_exprs.items()})
        .where("gross_step != 0 OR held_step != 0")
        .groupBy(size_sku("parent_sku", "slot").alias("sku"), "style_ref", "moment")
        .agg(*(F.sum(name).alias(name) for name in delta_exprs))
    )


def _compute_sku_deltas(size_deltas: DataFrame, tables: Tables) -> DataFrame:
    """Compute SKU quantity deltas, weighting each style by header count times listing count."""
    size_key = ["sku", "style_ref"]
    running_totals = range_partition(size_deltas, *size_key, "moment")
    for measure in ("gross", "held"):
        running_totals = with_running_total(
            running_totals, f"{measure}_step", measure, size_key
        )
    previous_quantity = net_quantity(
        F.expr("gross - gross_step"), F.expr("held - held_step")
    )
    delta = net_quantity(col("gross"), col("held")) - previous_quantity
    weights = (
        tables.styles.groupBy("style_ref")
        .count()
        .join(count_listings(tables.listed_styles), "style_ref")
        .selectExpr("style_ref", "count * listings AS weight")
    )
    return (
        join_summary(running_totals, weights, ["style_ref"])
        .groupBy("sku", "moment")
        .agg(F.sum(delta * col("weight")).alias("step"))
    )
