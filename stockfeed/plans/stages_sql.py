"""DuckDB SQL equivalents of the plans in ``stages``."""

from stockfeed.plans import common_sql as common
from stockfeed.plans.feeds_sql import SIZE_AVAILABILITY, STOCK_FEED

EXPORTED_STYLES = f"SELECT DISTINCT sku FROM ({common.EXPORT_MENTIONS})"

STYLES_TO_REGISTER = common.UNLISTED_REFS

WEB_RECORDS = common.WEB_STOCK

WEB_RECORD_SIZES = f"""
    SELECT * REPLACE (coalesce(held, 0) AS held) FROM ({common.STOCK_SIZES})
    WHERE branch IN ('A', 'G') AND gross IS NOT NULL
"""

COLOURED_RECORDS = f"""
    SELECT * EXCLUDE (f7), style_ref || f7 AS parent_sku
    FROM ({common.WEB_STOCK})
    JOIN (SELECT colour, f7, count(*) AS copies FROM ({common.COLOUR_ROWS}) GROUP BY ALL)
        USING (colour)
"""

RECORD_SKUS = f"""
    SELECT style_ref, colour, branch, slot, parent_sku, sku
    FROM ({common.size_rows(COLOURED_RECORDS)})
"""

_SIZE_ARRAYS = f"[{common.expand_slot_template('q{n}')}] AS gross, [{common.expand_slot_template('ly{n}')}] AS held"

_LISTED_SUMS = f"""
    SELECT style_ref, style_ref || f7 AS parent_sku, {common.QUANTITY_SUMS}
    FROM ({common.WEB_STOCK})
    JOIN ({common.COLOUR_ROWS}) USING (colour)
    JOIN ({common.REGISTERED_LIST}) ON sku = style_ref
    GROUP BY ALL
"""

LISTED_TOTALS = f"SELECT style_ref, parent_sku, {_SIZE_ARRAYS} FROM ({_LISTED_SUMS})"

TOTALS_WITH_HEADERS = f"""
    SELECT {common.FAMILY_KEY}, {_SIZE_ARRAYS}
    FROM ({common.rollup(listed="SELECT DISTINCT style_ref AS sku FROM styles")})
"""

PARENT_FLAGS = f"""
    SELECT {common.FAMILY_KEY},
           coalesce(max(gross) > 0, false)::INT AS is_in_stock,
           (max({common.NET_QUANTITY}) > 0)::INT AS is_sellable
    FROM (SELECT *, {common.SIZE_CELLS} FROM ({common.ROLLUP}))
    GROUP BY ALL
"""

FAMILY_CHUNKS = (
    f"SELECT {common.FAMILY_KEY}, family_no, chunk FROM ({common.NUMBERED_ROLLUP})"
)

SIZE_QUANTITIES = f"SELECT sku, gross, held, qty FROM ({SIZE_AVAILABILITY})"

SIZE_FLAGS = f"SELECT sku, qty, is_in_stock FROM ({SIZE_AVAILABILITY})"

FAMILY_MEMBERS = f"""
    SELECT style_ref, parent_sku, slot, sku, qty, is_in_stock FROM ({common.FAMILY_ROWS})
"""

PARENT_ROWS = common.feed(f"FROM ({common.FAMILY_ROWS}) WHERE slot = 14")

FEED_RECORDS = f"""
    SELECT array_to_string([
        '"' || replace(cell, '"', '""') || '"'
        FOR cell IN [sku, qty::TEXT, is_in_stock::TEXT, sort_date, ean, price, rem, rem2, season]
    ], ',') AS line
    FROM ({STOCK_FEED})
"""

CLEANED_CODES = f"SELECT *, {common.CLEAN_EAN} AS ean FROM barcodes"

CANDIDATE_BARCODES = f"""
    SELECT t2t_code AS sku, ean, rec_no FROM ({CLEANED_CODES})
    WHERE t2t_code IS NOT NULL AND ean_code IS NOT NULL
"""

FIRST_BARCODES = common.FIRST_BARCODES

SIZE_BARCODES = f"""
    SELECT style_ref, sku, ean
    FROM ({common.size_rows(_LISTED_SUMS)}) LEFT JOIN ({FIRST_BARCODES}) USING (sku)
"""

MATERIAL_CODES = """
    SELECT rec_no, coalesce(code.attr_id, '') AS attr_id, coalesce(attr_name, '') AS attr_name,
           coalesce(attr_property, '') AS attr_property,
           (SELECT count(*) FROM styles WHERE coalesce(rem, '') = coalesce(code.attr_id, ''))
               AS style_rows
    FROM attribute_codes code
    WHERE attr_group = 'REM1'
"""

HEADER_ATTRIBUTES = f"""
    SELECT style_ref, rem, rem2,
           coalesce({common.attribute_name("rem")}, '') AS material,
           coalesce({common.attribute_name("rem2")}, '') AS fit
    FROM styles
"""

HEADER_SORT_DATES = f"""
    SELECT style_ref, user1, lastdelv, {common.sort_date()} AS sort_date FROM styles
"""
