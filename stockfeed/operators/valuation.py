"""Stock valuation and ageing.

Stock is aggregated per style before it is joined to the headers, so a heavily skewed style is
reduced to a few rows before the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, explode, expr, lit

from stockfeed.functions.sizes import positive_total, row_total
from stockfeed.operators.catalogue import aggregate_style_headers
from stockfeed.operators.ordering import (
    range_partition,
    with_row_number,
    with_running_total,
)
from stockfeed.operators.rollup import build_colour_dimension
from stockfeed.operators.skew import broadcast_if_small, join_summary

# Class A and B cutoffs, as the cumulative percentage of total value that precedes a style.
_CLASS_A_PERCENT = 80
_CLASS_B_PERCENT = 95


def count_colour_usage(stock: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count the stock records that reference each colour row."""
    record_counts = stock.groupBy("colour").agg(count("*").alias("records"))
    return (
        build_colour_dimension(lookups)
        .join(record_counts, "colour", "left")
        .selectExpr(
            "colour", "master_colour", "f7", "coalesce(records, 0) AS stock_records"
        )
    )


def build_valuation_cube(
    stock: DataFrame, styles: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Cube units and retail value by branch, season and master colour; null marks a subtotal."""
    colours = (
        build_colour_dimension(lookups)
        .groupBy("colour")
        .agg(F.max("master_colour").alias("master_colour"))
    )
    dimensions = ["branch", "season", "master_colour"]
    # The cube expands its input eightfold, so pre-aggregate the styles to the cube's finest grain.
    base_totals = (
        stock.join(broadcast_if_small(colours), "colour", "left")
        .groupBy("style_ref", "branch", "master_colour")
        .agg(count("*").alias("records"), F.sum(row_total()).alias("units"))
        .join(aggregate_style_headers(styles), "style_ref", "left")
        .fillna("", dimensions)
        .groupBy(*dimensions)
        .agg(
            expr("sum(records) AS records"),
            expr("sum(units) AS units"),
            expr("sum(coalesce(units * price, 0)) AS retail_value"),
            expr("sum(if(price IS NULL, units, 0)) AS unpriced_units"),
        )
    )
    return base_totals.cube(*dimensions).agg(
        expr("sum(records) AS records"),
        expr("sum(units) AS units"),
        expr("CAST(sum(retail_value) AS decimal(38, 2)) AS retail_value"),
        expr("sum(unpriced_units) AS unpriced_units"),
    )


def classify_abc(stock: DataFrame, styles: DataFrame) -> DataFrame:
    """Rank styles by the retail value of their stock and classify them as A, B or C."""
    style_values = (
        stock.groupBy("style_ref")
        .agg(F.sum(row_total()).alias("units"))
        .join(aggregate_style_headers(styles), "style_ref")
        .selectExpr(
            "style_ref", "CAST(units * price AS decimal(38, 2)) AS retail_value"
        )
        .where("retail_value > 0")
    )
    sorted_df = range_partition(style_values, desc("retail_value"), "style_ref")
    ranked = with_running_total(
        with_row_number(sorted_df, "place"), "retail_value", "so_far"
    )
    return ranked.withColumn(
        "total", sorted_df.agg(F.sum("retail_value")).scalar()
    ).selectExpr(
        "style_ref",
        "retail_value",
        "place",
        "double(so_far) / double(total) AS cumulative_share",
        f"""CASE
            WHEN (so_far - retail_value) * 100 < total * {_CLASS_A_PERCENT} THEN 'A'
            WHEN (so_far - retail_value) * 100 < total * {_CLASS_B_PERCENT} THEN 'B'
            ELSE 'C'
        END AS abc_class""",
    )


def compute_age_bands(
    stock: DataFrame, styles: DataFrame, as_of_date: date
) -> DataFrame:
    """Group each branch's units into age bands by days since the style's last delivery."""
    age_band = expr("""CASE
            WHEN age IS NULL THEN 'unknown'
            WHEN age < 0 THEN 'future'
            WHEN age <= 90 THEN '0-90'
            WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365'
            ELSE '366+'
        END""")
    return (
        _sum_positive_units(stock)
        .join(aggregate_style_headers(styles), "style_ref", "left")
        .withColumn("age", datediff(lit(as_of_date), "lastdelv"))
        .groupBy("branch", age_band.alias("age_band"))
        .agg(count("style_ref").alias("style_count"), F.sum("units").alias("units"))
        .withColumn("share", expr("units / sum(units) OVER (PARTITION BY branch)"))
    )


def compute_price_quantiles(
    stock: DataFrame, styles: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return, per branch and percentile, the lowest price covering that share of the branch's units.

    Spark's quantile sketches do not support weights. A histogram of units by price is just as
    mergeable and gives exact quantiles.
    """
    histogram = (
        _sum_positive_units(stock)
        .join(aggregate_style_headers(styles).where("price IS NOT NULL"), "style_ref")
        .groupBy("branch", "price")
        .agg(F.sum("units").alias("units"))
    )
    sorted_df = range_partition(histogram, "branch", "price")
    totals = sorted_df.groupBy("branch").agg(F.sum("units").alias("total"))
    cumulative = with_running_total(sorted_df, "units", "so_far", by=["branch"])
    return (
        join_summary(cumulative, totals, ["branch"])
        .withColumn("pct", explode(lit(list(percentiles))))
        .where("(so_far - units) * 100 < total * pct AND total * pct <= so_far * 100")
        .select("branch", "pct", "price")
    )


def _sum_positive_units(stock: DataFrame) -> DataFrame:
    """Sum the positive ``units`` per style and branch."""
    return (
        stock.where("branch IS NOT NULL")
        .groupBy("style_ref", "branch")
        .agg(F.sum(positive_total()).alias("units"))
        .where("units > 0")
    )
