"""DuckDB SQL equivalents of the plans in ``stock_reports``."""

from stockfeed.plans import common_sql as common

BRANCH_SIZE_STOCK = f"""
    SELECT *, {common.NET_QUANTITY} AS qty
    FROM (
        SELECT style_ref, colour, branch, slot,
               sum(gross)::BIGINT AS gross, coalesce(sum(held), 0)::BIGINT AS held
        FROM ({common.STOCK_SIZES})
        WHERE {common.HAS_KEY}
        GROUP BY ALL
    )
    WHERE gross IS NOT NULL
"""

COLOUR_DIMENSION = f"""
    SELECT colour, f1 AS master_colour, f7,
           (SELECT count(*) FROM branch_stock WHERE colour = colours.colour) AS stock_records
    FROM ({common.COLOUR_ROWS}) colours
"""

STOCK_VALUATION_CUBE = f"""
    SELECT branch, season, master_colour, count(*) AS records, sum(units)::BIGINT AS units,
           sum(units * coalesce(price, 0)::DECIMAL(20, 2))::DECIMAL(38, 2) AS retail_value,
           coalesce(sum(units) FILTER (price IS NULL), 0)::BIGINT AS unpriced_units
    FROM (
        SELECT coalesce(branch, '') AS branch, coalesce(season, '') AS season,
               coalesce(f1, '') AS master_colour, {common.GROSS_UNITS} AS units, price
        FROM branch_stock
        LEFT JOIN ({common.STYLE_HEADER_AGGREGATES}) USING (style_ref)
        LEFT JOIN (SELECT colour, max(f1) AS f1 FROM ({common.COLOUR_ROWS}) GROUP BY 1)
            USING (colour)
    )
    GROUP BY CUBE (branch, season, master_colour)
    HAVING records > 0
"""

ABC_CLASSES = f"""
    WITH worth AS (
        SELECT style_ref,
               sum({common.GROSS_UNITS} * price::DECIMAL(20, 2))::DECIMAL(38, 2) AS retail_value
        FROM branch_stock JOIN ({common.STYLE_HEADER_AGGREGATES}) USING (style_ref)
        GROUP BY style_ref
        HAVING retail_value > 0
    ), ranked AS (
        SELECT *, row_number() OVER dearest AS place, sum(retail_value) OVER dearest AS so_far,
               sum(retail_value) OVER () AS total
        FROM worth
        WINDOW dearest AS (ORDER BY retail_value DESC, style_ref)
    )
    SELECT style_ref, retail_value, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
           CASE WHEN so_far - retail_value < total * 0.8 THEN 'A'
                WHEN so_far - retail_value < total * 0.95 THEN 'B'
                ELSE 'C'
           END AS abc_class
    FROM ranked
"""

STOCK_AGEING = f"""
    WITH aged AS (
        SELECT branch, style_ref, {common.POSITIVE_UNITS} AS held_units,
               DATE '2019-03-18' - lastdelv AS age
        FROM branch_stock LEFT JOIN ({common.STYLE_HEADER_AGGREGATES}) USING (style_ref)
        WHERE branch IS NOT NULL AND held_units > 0
    )
    SELECT branch,
           CASE WHEN age < 0 THEN 'future'
                WHEN age BETWEEN 0 AND 90 THEN '0-90'
                WHEN age BETWEEN 91 AND 180 THEN '91-180'
                WHEN age BETWEEN 181 AND 365 THEN '181-365'
                WHEN age > 365 THEN '366+'
                ELSE 'unknown'
           END AS age_band,
           count(DISTINCT style_ref) AS style_count, sum(held_units)::BIGINT AS units,
           units / sum(units) OVER (PARTITION BY branch) AS share
    FROM aged
    GROUP BY 1, 2
"""

_WEB_SIZES = f"""
    SELECT style_ref, colour, slot,
           coalesce(sum(gross), 0)::BIGINT AS gross, coalesce(sum(held), 0)::BIGINT AS held
    FROM ({common.STOCK_SIZES})
    WHERE {common.HAS_KEY} AND branch IN ('A', 'G')
    GROUP BY ALL
"""

TOP_STYLES_BY_SEASON = f"""
    SELECT season, style_ref, sum(gross - held)::BIGINT AS sellable,
           row_number() OVER (PARTITION BY season ORDER BY sellable DESC, style_ref)::INT AS place
    FROM ({_WEB_SIZES}) JOIN ({common.STYLE_HEADER_AGGREGATES}) USING (style_ref)
    WHERE gross > 0 AND gross > held AND season <> ''
    GROUP BY season, style_ref
    QUALIFY place <= 10
"""

SIZE_CURVES = f"""
    WITH mix AS (
        SELECT branch, slot, coalesce(sum(gross) FILTER (gross > 0), 0)::BIGINT AS units
        FROM ({common.STOCK_SIZES}) WHERE branch IS NOT NULL GROUP BY ALL
    )
    SELECT *, units / sum(units) OVER (PARTITION BY branch) AS share,
              sum(units) OVER (PARTITION BY slot) / sum(units) OVER () AS chain_share
    FROM mix
    QUALIFY sum(units) OVER (PARTITION BY branch) > 0
"""

BROKEN_SIZE_RUNS = f"""
    WITH runs AS (
        SELECT style_ref, colour, min(slot) AS first_slot, max(slot) AS last_slot,
               sum(gross - held)::BIGINT AS sellable
        FROM ({_WEB_SIZES}) WHERE gross > 0 AND gross > held GROUP BY ALL
    )
    SELECT style_ref, colour, first_slot, last_slot, list(slot ORDER BY slot) AS holes, sellable
    FROM runs JOIN ({_WEB_SIZES}) USING (style_ref, colour)
    WHERE slot BETWEEN first_slot AND last_slot AND NOT (gross > 0 AND gross > held)
    GROUP BY ALL
"""

TRANSFER_PLAN = f"""
    WITH spare AS (
        SELECT style_ref, colour, slot, branch,
               coalesce(sum(gross), 0) - coalesce(sum(held), 0) AS spare
        FROM ({common.STOCK_SIZES})
        WHERE {common.HAS_KEY} AND branch NOT IN ('A', 'G')
        GROUP BY ALL
    )
    SELECT style_ref, colour, slot, branch AS from_branch, held - gross AS shortfall,
           least(spare, shortfall - coalesce(sum(spare) OVER (
               PARTITION BY style_ref, colour, slot ORDER BY spare DESC, branch
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0))::BIGINT AS units
    FROM spare JOIN ({_WEB_SIZES}) USING (style_ref, colour, slot)
    WHERE spare > 0 AND held > gross
    QUALIFY units > 0
"""
