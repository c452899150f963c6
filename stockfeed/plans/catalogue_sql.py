"""DuckDB reference queries for ``catalogue``."""

from stockfeed.plans import common_sql as common
from stockfeed.plans.feeds_sql import SIZE_AVAILABILITY

STYLE_CATALOGUE = f"SELECT style_ref, {common.header_texts('styles')} FROM styles"

SEASON_ROLLOVER = f"""
    SELECT *, rank() OVER (ORDER BY old_date DESC) AS old_rank,
              rank() OVER (ORDER BY new_date DESC) AS new_rank
    FROM (
        SELECT style_ref,
               max({common.sort_date("W18")}) AS old_date,
               max({common.sort_date("S19")}) AS new_date
        FROM styles
        WHERE style_ref IS NOT NULL AND lastdelv IS NOT NULL
        GROUP BY style_ref
    )
"""

ATTRIBUTE_DICTIONARY = """
    SELECT attr_group, coalesce(attr_id, '') AS attr_id,
           arg_min(coalesce(attr_name, ''), rec_no) AS attr_name,
           arg_min(coalesce(attr_property, ''), rec_no) AS attr_property,
           count(*) - 1 AS shadowed
    FROM attribute_codes
    WHERE attr_group IN ('REM1', 'REM2')
    GROUP BY 1, 2
"""

ATTRIBUTE_DECODE_AUDIT = f"""
    WITH ids AS (
        SELECT 'rem' AS field_name, coalesce(rem, '') AS attr_id, count(*) AS style_rows
        FROM styles GROUP BY 2
        UNION ALL
        SELECT 'rem2', coalesce(rem2, ''), count(*) FROM styles GROUP BY 2
    ), named AS (
        SELECT *, {common.attribute_name("ids.attr_id")} AS feed_name,
               CASE field_name WHEN 'rem' THEN {common.attribute_name("ids.attr_id")}
                               ELSE {common.attribute_name("ids.attr_id", "REM2")}
               END AS own_name
        FROM ids
    )
    SELECT *, CASE WHEN own_name IS NULL THEN 'unknown'
                   WHEN feed_name = own_name THEN 'ok'
                   ELSE 'wrong_group'
              END AS status
    FROM named
"""

PRODUCT_DOCUMENTS = f"""
    WITH variants AS (
        SELECT style_ref, sku, sum(qty)::BIGINT AS qty
        FROM ({SIZE_AVAILABILITY}) WHERE parent_sku IS NOT NULL GROUP BY ALL
    )
    SELECT style_ref,
           (SELECT arg_max(title, row_no) FROM product_copy WHERE t2tref = style_ref) AS title,
           sum(greatest(qty, 0))::BIGINT AS sellable,
           list({{'sku': sku, 'qty': qty, 'ean': ean}} ORDER BY sku) AS variants
    FROM variants LEFT JOIN ({common.FIRST_BARCODES}) USING (sku)
    GROUP BY style_ref
"""
