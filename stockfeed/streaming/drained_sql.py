"""DuckDB SQL for the expected result of each streaming job after all input is processed."""

from stockfeed.plans import common_sql as common
from stockfeed.plans.feeds_sql import CHANGED_STOCK_FEED

REFRESHED_FEED = CHANGED_STOCK_FEED

APPENDED_STYLES = common.UNLISTED_REFS

FIRST_BARCODES = common.FIRST_BARCODES

CURRENT_STOCK = (
    f"SELECT * EXCLUDE (is_deleted) FROM ({common.LATEST_CHANGES}) WHERE NOT is_deleted"
)

SIZE_AVAILABILITY = f"""
    SELECT {common.FAMILY_KEY}, slot, sku, qty, is_in_stock
    FROM ({common.size_rows(common.rollup(listed="FROM listed_styles"))})
"""

BRANCH_ACTIVITY = """
    SELECT branch, date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
           count(*) FILTER (is_deleted) AS deletions, count(DISTINCT style_ref) AS style_count,
           max(changed_at) AS last_change
    FROM (SELECT DISTINCT * FROM stock_changes)
    WHERE branch IS NOT NULL
    GROUP BY 1, 2
"""

SELLOUT_ALERTS = f"""
    WITH sizes AS (
        SELECT change_id, changed_at, is_deleted, style_ref, colour, branch, {common.SIZE_CELLS}
        FROM (SELECT DISTINCT * FROM stock_changes)
        WHERE {common.HAS_KEY} AND branch IN ('A', 'G')
    ), states AS (
        SELECT *, NOT is_deleted AND coalesce(gross, 0) > greatest(held, 0) AS available
        FROM sizes
    )
    SELECT change_id, slot, style_ref, colour, branch, changed_at,
           CASE WHEN available THEN 'back_in_stock' ELSE 'sold_out' END AS alert
    FROM states
    QUALIFY available <> lag(available) OVER (
        PARTITION BY style_ref, colour, branch, slot ORDER BY changed_at, change_id
    )
"""
