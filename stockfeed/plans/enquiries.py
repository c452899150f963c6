"""Stock enquiries: SQL queries with positional bind parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockfeed.config import CURRENT_SEASON, MATERIAL_ATTRIBUTE, WEB_BRANCHES
from stockfeed.functions.sizes import slot_exprs
from stockfeed.sources.statements import run_parameterized_query
from stockfeed.sources.tables import Tables

# Fallback style ref used at the point of sale for items with no assigned style.
CATCH_ALL_STYLE = "999999"

_GROSS = " + ".join(slot_exprs("coalesce({gross}, 0L)"))
_HELD = " + ".join(slot_exprs("coalesce({held}, 0L)"))

_SEASON_STOCK = f"""
    WITH stock AS (
        SELECT style_ref, branch, sum({_GROSS}) AS gross, sum({_HELD}) AS held
        FROM branch_stock
        WHERE branch IN (?, ?)
        GROUP BY style_ref, branch
    )
    SELECT style_ref, branch, gross, held
    FROM stock JOIN (SELECT DISTINCT style_ref FROM styles WHERE user1 = ?) USING (style_ref)
"""

_STYLE_STOCK = f"""
    WITH stock AS (
        SELECT style_ref, colour, branch,
               count(*) AS records, sum({_GROSS}) AS gross, sum({_HELD}) AS held
        FROM branch_stock
        WHERE style_ref = ?
        GROUP BY style_ref, colour, branch
    )
    SELECT colour, branch, records, gross, held, sku IS NOT NULL AS is_listed
    FROM stock LEFT JOIN (SELECT DISTINCT sku FROM listed_styles) ON sku = style_ref
"""

_NEW_ARRIVALS = f"""
    WITH deliveries AS (
        SELECT style_ref, max(lastdelv) AS lastdelv,
               date(?) AS last_month, date(?) AS last_week, date(?) AS yesterday
        FROM styles
        GROUP BY style_ref
    ), stock AS (
        SELECT style_ref, sum({_GROSS}) AS units
        FROM branch_stock
        WHERE branch = ?
        GROUP BY style_ref
    )
    SELECT style_ref, lastdelv,
           CASE WHEN lastdelv = yesterday THEN 'yesterday'
                WHEN lastdelv >= last_week THEN 'week'
                ELSE 'month'
           END AS band,
           units
    FROM deliveries JOIN stock USING (style_ref)
    WHERE lastdelv >= last_month AND lastdelv <= yesterday
"""

_MATERIAL_PRICES = """
    WITH prices AS (
        SELECT rem, count(*) AS style_rows, min(sell) AS cheapest, max(sell) AS dearest
        FROM styles
        GROUP BY rem
    )
    SELECT rec_no, attr_id, attr_name, style_rows, cheapest, dearest
    FROM attribute_codes JOIN prices ON rem = attr_id
    WHERE attr_group = ?
"""


def bound_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    values: Sequence = (),
) -> DataFrame:
    """Run ad hoc Spark SQL on the six stock tables, binding ``values`` to the ``?`` placeholders.

    If ``statement`` is omitted, return the web branches' stock for each current-season style.
    """
    if statement is None:
        statement = _SEASON_STOCK
        values = values or (*WEB_BRANCHES, CURRENT_SEASON)
    return run_parameterized_query(Tables(spark, data_dir), statement, values)


def material_prices(
    spark: SparkSession, data_dir: str, group: str = MATERIAL_ATTRIBUTE
) -> DataFrame:
    """Return the minimum and maximum style price for each material in an attribute group."""
    table_names = ["styles", "attribute_codes"]
    return run_parameterized_query(
        Tables(spark, data_dir), _MATERIAL_PRICES, [group], table_names
    )


def style_stock_lookup(
    spark: SparkSession, data_dir: str, style_ref: str = CATCH_ALL_STYLE
) -> DataFrame:
    """Return one style's stock totals by colour and branch."""
    table_names = ["branch_stock", "listed_styles"]
    return run_parameterized_query(
        Tables(spark, data_dir), _STYLE_STOCK, [style_ref], table_names
    )


def delivery_recency(
    spark: SparkSession,
    data_dir: str,
    last_month: str = "2019-02-18",
    last_week: str = "2019-03-11",
    yesterday: str = "2019-03-17",
    branch: str = "A",
) -> DataFrame:
    """Bucket a branch's new arrivals by delivery date: yesterday, past week or past month."""
    values = [last_month, last_week, yesterday, branch]
    table_names = ["styles", "branch_stock"]
    return run_parameterized_query(
        Tables(spark, data_dir), _NEW_ARRIVALS, values, table_names
    )
