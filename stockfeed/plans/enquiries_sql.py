"""DuckDB reference queries for ``enquiries``, using the default parameter values."""

from stockfeed.plans import common_sql as common

_SUMS = f"sum({common.GROSS_UNITS})::BIGINT AS gross, sum({common.HELD_UNITS})::BIGINT AS held"

SEASON_STOCK = f"""
    SELECT style_ref, branch, {_SUMS}
    FROM ({common.WEB_STOCK})
    WHERE style_ref IN (SELECT style_ref FROM styles WHERE user1 = 'S19')
    GROUP BY ALL
"""

MATERIAL_PRICES = """
    SELECT rec_no, attr_id, attr_name,
           count(*) AS style_rows, min(sell) AS cheapest, max(sell) AS dearest
    FROM attribute_codes JOIN styles ON rem = attr_id
    WHERE attr_group = 'REM1'
    GROUP BY ALL
"""

STYLE_STOCK_LOOKUP = f"""
    SELECT colour, branch, count(*) AS records, {_SUMS},
           EXISTS (FROM listed_styles WHERE sku = '999999') AS is_listed
    FROM branch_stock
    WHERE style_ref = '999999'
    GROUP BY colour, branch
"""

DELIVERY_RECENCY = f"""
    SELECT style_ref, lastdelv,
           CASE WHEN lastdelv = DATE '2019-03-17' THEN 'yesterday'
                WHEN lastdelv >= DATE '2019-03-11' THEN 'week'
                ELSE 'month'
           END AS band,
           sum({common.GROSS_UNITS})::BIGINT AS units
    FROM branch_stock JOIN ({common.STYLE_HEADER_AGGREGATES}) USING (style_ref)
    WHERE branch = 'A' AND lastdelv BETWEEN DATE '2019-02-18' AND DATE '2019-03-17'
    GROUP BY ALL
"""
