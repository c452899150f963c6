"""Stock by size: size mixes, gaps in size runs, top-stocked styles and transfers.

Records stay in wide format, with one column per slot, until they have been aggregated and filtered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, inline

from stockfeed.functions import sizes
from stockfeed.operators.catalogue import aggregate_style_headers
from stockfeed.operators.changes import drop_null_keys
from stockfeed.operators.feed import unpivot_sizes
from stockfeed.operators.rollup import filter_branches
from stockfeed.sources.tables import STOCK_KEY


def sum_across_branches(stock: DataFrame, branches: Sequence[str]) -> DataFrame:
    """Sum the 26 quantity columns per style and colour across the given branches."""
    branch_stock = filter_branches(drop_null_keys(stock), branches)
    return branch_stock.groupBy("style_ref", "colour").agg(*sizes.slot_sums())


def unpivot_branch_sizes(stock: DataFrame) -> DataFrame:
    """Unpivot stock to one row per style, colour, branch and carried size."""
    size_runs = (
        drop_null_keys(stock).groupBy(*STOCK_KEY).agg(*sizes.size_arrays("sum({})"))
    )
    return unpivot_sizes(size_runs).withColumn(
        "qty", sizes.net_quantity(col("gross"), col("held"))
    )


def compute_size_mix(stock: DataFrame) -> DataFrame:
    """Compute each size slot's share of units per branch and across the whole chain."""
    per_branch = (
        stock.where("branch IS NOT NULL").groupBy("branch").agg(*sizes.positive_sums())
    )
    per_slot = (
        per_branch.withColumn("branch_units", sizes.row_total())
        .where("branch_units > 0")
        .select(
            "branch",
            "branch_units",
            inline(sizes.slot_array("named_struct('slot', {slot}, 'units', {gross})")),
        )
    )
    # Every branch has a row for every slot, so summing branch_units per slot gives the chain total.
    return per_slot.selectExpr(
        "branch",
        "slot",
        "units",
        "units / branch_units AS share",
        "sum(units) OVER (PARTITION BY slot) / sum(branch_units) OVER (PARTITION BY slot)"
        " AS chain_share",
    )


def find_broken_size_runs(stock: DataFrame, branches: Sequence[str]) -> DataFrame:
    """Find style-colours with an unsellable size between two sellable sizes."""
    sellable_slots = array_compact(
        sizes.slot_array(f"if({sizes.IS_SELLABLE}, {{slot}}, NULL)")
    )
    size_runs = sum_across_branches(stock, branches).select(
        "style_ref",
        "colour",
        sellable_slots.alias("slots"),
        sizes.sellable_total().alias("sellable"),
    )
    return size_runs.selectExpr(
        "style_ref",
        "colour",
        "array_min(slots) AS first_slot",
        "array_max(slots) AS last_slot",
        "array_except(sequence(first_slot, last_slot), slots) AS holes",
        "sellable",
    ).where("array_size(holes) > 0")


def get_top_stocked_styles(
    stock: DataFrame, styles: DataFrame, branches: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` styles per season by sellable units.

    Spark applies the rank limit within each task before shuffling by season, so a large
    season shuffles no more rows than a small one.
    """
    sellable_totals = (
        sum_across_branches(stock, branches)
        .groupBy("style_ref")
        .agg(F.sum(sizes.sellable_total()).alias("sellable"))
        .where("sellable > 0")
    )
    return (
        sellable_totals.join(
            aggregate_style_headers(styles).where("season != ''"), "style_ref"
        )
        .selectExpr(
            "season",
            "row_number() OVER (PARTITION BY season ORDER BY sellable DESC, style_ref) AS place",
            "style_ref",
            "sellable",
        )
        .where(col("place") <= top_n)
    )


def plan_transfers(stock: DataFrame, web_branches: Sequence[str]) -> DataFrame:
    """Plan transfers to cover sizes oversold by the web branches, using the largest surplus first.

    Only style-colours with a shortfall are unpivoted, and each window has one row per branch.
    """
    balances = sizes.slot_array("sum(coalesce({gross}, 0L) - coalesce({held}, 0L))")
    is_web = col("branch").isin(*web_branches)
    oversold = (
        drop_null_keys(stock.where(is_web))
        .groupBy("style_ref", "colour")
        .agg(balances.alias("web"))
        .where("array_min(web) < 0")
    )
    surplus = (
        drop_null_keys(stock.where(~is_web))
        .groupBy(*STOCK_KEY)
        .agg(balances.alias("spares"))
        .where("array_max(spares) > 0")
    )
    candidates = (
        surplus.join(oversold, ["style_ref", "colour"])
        .selectExpr(*STOCK_KEY, "web", "posexplode_outer(spares) AS (index, spare)")
        .selectExpr(
            *STOCK_KEY, "index + 1 AS slot", "spare", "-web[index] AS shortfall"
        )
        .where("spare > 0 AND shortfall > 0")
    )
    preceding_surplus = "sum(spare) OVER (PARTITION BY style_ref, colour, slot ORDER BY spare DESC, branch) - spare"
    return candidates.selectExpr(
        "style_ref",
        "colour",
        "slot",
        "branch AS from_branch",
        f"least(spare, shortfall - ({preceding_surplus})) AS units",
        "shortfall",
    ).where("units > 0")
