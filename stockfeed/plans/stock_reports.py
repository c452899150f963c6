"""Chain-wide stock reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockfeed.config import BUSINESS_DATE, WEB_BRANCHES
from stockfeed.operators import size_runs, valuation
from stockfeed.operators.changes import find_null_key_records
from stockfeed.operators.coverage import greedy_set_cover
from stockfeed.sinks.tables import quarantine
from stockfeed.sources.tables import Tables, read_table
from stockfeed.storage.branch_table import BranchTable
from stockfeed.storage.workspace import resolve_output_folder


def branch_size_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    branch: str | None = None,
) -> DataFrame:
    """Write size-level stock partitioned by branch, overwriting only ``branch`` if given."""
    stock_df = read_table(spark, data_dir, "branch_stock")
    output_dir = resolve_output_folder(spark, output_dir)
    sizes_df = size_runs.unpivot_branch_sizes(stock_df)
    table = BranchTable(
        spark, f"{output_dir}/branch_size_stock", sizes_df.schema.toDDL()
    )
    quarantine(find_null_key_records(stock_df), output_dir, "keyless_stock")
    if branch is None:
        table.replace(sizes_df)
    else:
        table.replace_branch(sizes_df, branch)
    return table.read(branch)


def colour_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colours in the shared lookup table with their stock record counts."""
    tables = Tables(spark, data_dir)
    return valuation.count_colour_usage(tables.branch_stock, tables.lookups)


def stock_valuation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value stock at selling price by branch, season and master colour, with all subtotals."""
    tables = Tables(spark, data_dir)
    return valuation.build_valuation_cube(
        tables.branch_stock, tables.styles, tables.lookups
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank styles by retail stock value and assign ABC classes for stocktaking."""
    tables = Tables(spark, data_dir)
    return valuation.classify_abc(tables.branch_stock, tables.styles)


def stock_ageing(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Bucket each branch's stock by time since the last delivery to find markdown candidates."""
    tables = Tables(spark, data_dir)
    return valuation.compute_age_bands(tables.branch_stock, tables.styles, today)


def top_styles_by_season(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each season's top ``count`` styles by sellable web branch stock, for promotion."""
    tables = Tables(spark, data_dir)
    return size_runs.get_top_stocked_styles(
        tables.branch_stock, tables.styles, WEB_BRANCHES, count
    )


def size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's size distribution with the chain-wide distribution."""
    return size_runs.compute_size_mix(read_table(spark, data_dir, "branch_stock"))


def broken_size_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find style-colours with gaps between their smallest and largest size available online."""
    return size_runs.find_broken_size_runs(
        read_table(spark, data_dir, "branch_stock"), WEB_BRANCHES
    )


def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan stock transfers from other branches to cover the sizes that are oversold online."""
    return size_runs.plan_transfers(
        read_table(spark, data_dir, "branch_stock"), WEB_BRANCHES
    )


def web_branch_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select additional branches to supply the web shop, ranked by incremental size coverage."""
    return greedy_set_cover(read_table(spark, data_dir, "branch_stock"), WEB_BRANCHES)
