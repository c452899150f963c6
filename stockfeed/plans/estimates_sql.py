"""DuckDB reference queries for the ``estimates`` results that are exact."""

from stockfeed.plans import common_sql as common

HEAVY_STYLE_COLOURS = """
    SELECT style_ref, colour, count(*) AS records
    FROM branch_stock
    WHERE style_ref IS NOT NULL AND colour IS NOT NULL
    GROUP BY style_ref, colour
    QUALIFY records * 1000 >= sum(records) OVER ()
"""

PRICE_QUANTILES = f"""
    WITH priced AS (
        SELECT branch, price, {common.POSITIVE_UNITS} AS units
        FROM branch_stock JOIN ({common.STYLE_HEADER_AGGREGATES}) USING (style_ref)
        WHERE branch IS NOT NULL AND price IS NOT NULL AND units > 0
    ), cumulative AS (
        SELECT branch, price, sum(units) OVER (PARTITION BY branch ORDER BY price) AS no_dearer,
               sum(units) OVER (PARTITION BY branch) AS total
        FROM priced
    )
    SELECT branch, pct, min(price) AS price
    FROM cumulative, (SELECT unnest([10, 25, 50, 75, 90, 99]) AS pct)
    WHERE no_dearer * 100 >= total * pct
    GROUP BY ALL
"""
