"""Reports computed from compact, mergeable sketches of the stock data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockfeed.config import WEB_BRANCHES
from stockfeed.operators import sketches
from stockfeed.operators.valuation import compute_price_quantiles
from stockfeed.sinks.tables import publish_table
from stockfeed.sources.tables import Tables, read_table
from stockfeed.storage.workspace import resolve_output_folder


def approx_branch_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct in-stock style and size counts for each branch, the web shop and the chain.

    The sketches are persisted, so ``sketches.estimate_combined_assortment`` can merge them for any
    other set of branches without rescanning the stock table.
    """
    branch_sketches = publish_table(
        sketches.build_assortment_sketches(read_table(spark, data_dir, "branch_stock")),
        f"{resolve_output_folder(spark, output_dir)}/branch_range_summaries",
    )
    web = sketches.estimate_combined_assortment(
        branch_sketches, WEB_BRANCHES
    ).selectExpr("'web'", "''", "*")
    chain = sketches.estimate_combined_assortment(branch_sketches).selectExpr(
        "'chain'", "''", "*"
    )
    branches = sketches.estimate_branch_assortments(branch_sketches).selectExpr(
        "'branch' AS scope", "*"
    )
    return branches.union(web).union(chain)


def approx_branch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the assortment similarity of each pair of branches, from 0 to 1."""
    return sketches.estimate_assortment_overlaps(
        read_table(spark, data_dir, "branch_stock")
    )


def approx_heavy_styles(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: style-colours with at least ``1 / one_in`` of the stock records."""
    return sketches.find_frequent_style_colours(
        read_table(spark, data_dir, "branch_stock"), one_in
    )


def approx_stock_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute unit-weighted price quantiles per branch, for setting the shop's price bands."""
    tables = Tables(spark, data_dir)
    return compute_price_quantiles(tables.branch_stock, tables.styles, percents)
