"""DuckDB reference queries for ``feed_audits``."""

from stockfeed.plans import common_sql as common
from stockfeed.plans.feeds_sql import STOCK_FEED

STOCK_EXCLUSION_REASONS = f"""
    SELECT CASE
               WHEN branch IS NULL OR branch NOT IN ('A', 'G') THEN 'other_branch'
               WHEN style_ref IN (SELECT style_ref FROM styles) IS NOT TRUE THEN 'no_header'
               WHEN colour IN (SELECT colour FROM ({common.COLOUR_ROWS})) IS NOT TRUE
                   THEN 'unknown_colour'
               WHEN style_ref IN (SELECT sku FROM ({common.REGISTERED_LIST})) IS NOT TRUE
                   THEN 'unlisted'
               ELSE 'in_feed'
           END AS reason,
           count(*) AS records,
           count(DISTINCT style_ref) AS style_count,
           sum({common.GROSS_UNITS})::BIGINT AS units
    FROM branch_stock
    GROUP BY 1
"""


def _duplicate_keys_sql(source_name: str, table: str, key: str, stock_key: str) -> str:
    return f"""
        SELECT '{source_name}' AS source_table, join_key, copies, versions,
               (SELECT count(*) FROM ({common.WEB_STOCK}) WHERE {stock_key} = join_key)
                   AS web_records
        FROM (
            SELECT {key} AS join_key, count(*) AS copies, count(DISTINCT whole) AS versions
            FROM {table} whole WHERE {key} IS NOT NULL GROUP BY 1 HAVING copies > 1
        )
    """


JOIN_FANOUT_AUDIT = f"""
    {_duplicate_keys_sql("listed_styles", "listed_styles", "sku", "style_ref")}
    UNION ALL {_duplicate_keys_sql("styles", "styles", "style_ref", "style_ref")}
    UNION ALL {_duplicate_keys_sql("lookups", f"({common.COLOUR_ROWS})", "colour", "colour")}
"""

MISLEADING_STOCK_FLAGS = f"""
    WITH sizes AS ({common.size_rows(common.ROLLUP)})
    SELECT style_ref, sku, 'negative_size' AS problem, qty AS net_qty FROM sizes WHERE qty < 0
    UNION ALL
    SELECT style_ref, parent_sku, 'empty_parent', sum(qty)::BIGINT
    FROM sizes
    WHERE parent_sku <> ''
    GROUP BY {common.FAMILY_KEY}
    HAVING max(gross) > 0 AND max(qty) <= 0
"""

FEED_SKU_COLLISIONS = f"""
    SELECT sku, count(*) AS feed_rows, count(DISTINCT whole) AS versions,
           min(qty) AS min_qty, max(qty) AS max_qty, count(DISTINCT price) AS prices
    FROM ({STOCK_FEED}) whole
    GROUP BY sku
    HAVING feed_rows > 1
"""

FEED_COMPLETENESS = f"""
    SELECT upper(season) AS season, count(*) AS sizes, sum(qty)::BIGINT AS units,
           count(*) FILTER (ean = '') AS no_ean,
           count(*) FILTER (price = '') AS no_price,
           count(*) FILTER (sort_date = '') AS no_date,
           count(*) FILTER (rem = '') AS no_material,
           count(*) FILTER (ean <> '') / count(*) AS ean_share
    FROM ({STOCK_FEED})
    WHERE qty > 0
    GROUP BY 1
"""

SHOP_FEED_RECONCILIATION = f"""
    WITH lines AS (
        SELECT unnest(string_split(body, chr(10))) AS line FROM shop_exports
        WHERE fetched_at = (SELECT max(fetched_at) FROM shop_exports)
    ),
    skus AS (SELECT trim(string_split(line, chr(9))[-1], ' "' || chr(13)) AS sku FROM lines),
    shop AS (SELECT left(sku, 9) AS parent_sku FROM skus WHERE length(sku) >= 9),
    fed AS (SELECT parent_sku FROM ({common.ROLLUP}) WHERE parent_sku <> '')
    SELECT parent_sku, 'shop_only' AS side,
           left(parent_sku, 6) IN (SELECT left(parent_sku, 6) FROM fed) AS style_on_other_side
    FROM (FROM shop EXCEPT FROM fed)
    UNION ALL
    SELECT parent_sku, 'feed_only', left(parent_sku, 6) IN (SELECT left(parent_sku, 6) FROM shop)
    FROM (FROM fed EXCEPT FROM shop)
"""
