"""DuckDB reference queries for ``changes``."""

from stockfeed.plans import common_sql as common

CHANGED_STOCK = common.CHANGED_STOCK

STOCK_HISTORY = f"""
    WITH moments AS (
        SELECT style_ref, colour, branch, changed_at, is_deleted,
               {common.GROSS_UNITS} AS gross, {common.HELD_UNITS} AS held,
               CASE WHEN is_deleted THEN 'deleted' ELSE gross || '/' || held END AS state
        FROM stock_changes
        WHERE {common.HAS_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY style_ref, colour, branch, changed_at ORDER BY change_id DESC
        ) = 1
    ), starts AS (
        FROM moments
        QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY style_ref, colour, branch ORDER BY changed_at)
    )
    SELECT style_ref, colour, branch, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY style_ref, colour, branch ORDER BY changed_at)
               AS valid_to,
           gross, held
    FROM starts
    QUALIFY NOT is_deleted
"""

DAILY_BRANCH_STOCK = f"""
    WITH changes AS (FROM stock_changes WHERE {common.HAS_KEY}),
    stock AS (FROM branch_stock WHERE {common.HAS_KEY}),
    days AS (SELECT DISTINCT changed_at::DATE AS stock_date FROM changes),
    changed AS (
        SELECT style_ref, colour, branch, stock_date,
               CASE WHEN is_deleted THEN 0 ELSE {common.GROSS_UNITS} END AS units
        FROM changes JOIN days ON changed_at::DATE <= stock_date
        QUALIFY row_number() OVER (
            PARTITION BY style_ref, colour, branch, stock_date
            ORDER BY changed_at DESC, change_id DESC
        ) = 1
    )
    SELECT branch, stock_date, sum(units)::BIGINT AS units
    FROM (
        SELECT branch, stock_date, units FROM changed
        UNION ALL
        SELECT branch, stock_date, {common.GROSS_UNITS}
        FROM (FROM stock, days) ANTI JOIN changed USING (style_ref, colour, branch, stock_date)
        UNION ALL
        SELECT branch, stock_date, 0 FROM (SELECT DISTINCT branch FROM changes), days
    )
    GROUP BY ALL
"""

STOCK_MOVEMENT_LEDGER = f"""
    WITH openings AS (
        SELECT style_ref, colour, branch, slot, sum(coalesce(gross, 0))::BIGINT AS opening
        FROM ({common.STOCK_SIZES}) WHERE {common.HAS_KEY} GROUP BY ALL
    ), levels AS (
        SELECT *, CASE WHEN is_deleted THEN 0 ELSE coalesce(gross, 0) END AS level
        FROM (SELECT *, {common.SIZE_CELLS} FROM (SELECT DISTINCT * FROM stock_changes))
        WHERE {common.HAS_KEY}
    ), steps AS (
        SELECT style_ref, colour, slot, is_deleted,
               level - coalesce(lag(level) OVER in_order, opening, 0) AS step,
               CASE WHEN row_number() OVER in_order = 1 THEN opening END AS first_level,
               CASE WHEN lead(level) OVER in_order IS NULL THEN coalesce(level, opening) END
                   AS last_level
        FROM levels FULL JOIN openings USING (style_ref, colour, branch, slot)
        WINDOW in_order AS (
            PARTITION BY style_ref, colour, branch, slot ORDER BY changed_at, change_id
        )
    )
    SELECT *, greatest(closing, 0) * 14 / nullif(units_out, 0) AS days_of_cover
    FROM (
        SELECT style_ref, colour, slot,
               coalesce(sum(first_level), 0)::BIGINT AS opening,
               coalesce(sum(step) FILTER (step > 0), 0)::BIGINT AS units_in,
               coalesce(sum(-step) FILTER (step < 0 AND NOT is_deleted), 0)::BIGINT AS units_out,
               coalesce(sum(-step) FILTER (step < 0 AND is_deleted), 0)::BIGINT AS units_removed,
               sum(last_level)::BIGINT AS closing
        FROM steps GROUP BY ALL HAVING bool_or(step <> 0)
    )
"""

BRANCH_PARTITIONS = f"""
    SELECT branch, count(*) AS records, sum({common.GROSS_UNITS})::BIGINT AS units,
           CASE WHEN regexp_full_match(branch, '[A-Z0-9]+') THEN branch
                ELSE coalesce('hex-' || hex(branch), 'no-branch')
           END AS folder
    FROM branch_stock GROUP BY branch
"""

_SIZES_AT_MOMENTS = common.size_rows(
    common.rollup("FROM stock_then WHERE is_deleted IS NOT TRUE", by="parent, moment,")
)

# Reconstruct each parent SKU's stock as of the end of Saturday and as of each Sunday change.
SUNDAY_SHORTFALLS = f"""
    WITH records AS (
        SELECT * EXCLUDE (f7), style_ref || f7 AS parent
        FROM (SELECT DISTINCT * FROM stock_changes UNION ALL BY NAME FROM branch_stock)
        JOIN (SELECT DISTINCT colour, f7 FROM ({common.COLOUR_ROWS})) USING (colour)
        WHERE branch IN ('A', 'G') AND style_ref || f7 IS NOT NULL
    ), moments AS (
        SELECT DISTINCT parent, changed_at::DATE AS sunday,
               unnest([changed_at, changed_at::DATE - INTERVAL 1 MICROSECOND]) AS moment
        FROM records WHERE dayname(changed_at) = 'Sunday'
    ), stock_then AS (
        FROM moments JOIN records USING (parent)
        WHERE changed_at IS NULL OR changed_at <= moment
        QUALIFY rank() OVER (
            PARTITION BY parent, moment, style_ref, colour, branch
            ORDER BY changed_at DESC NULLS LAST, change_id DESC
        ) = 1
    ), totals AS (
        SELECT parent, moment, slot, sum(qty)::BIGINT AS total
        FROM ({_SIZES_AT_MOMENTS}) WHERE parent_sku = parent GROUP BY ALL
    ), levels AS (
        SELECT sunday, parent || lpad(slot::VARCHAR, 3, '0') AS sku, moment,
               greatest(total, 0) AS qty,
               first_value(greatest(total, 0)) OVER that_day AS shown_qty,
               lead(moment, 1, sunday + INTERVAL 1 DAY) OVER that_day AS next_moment
        FROM (SELECT *, unnest(range(1, 14)) AS slot FROM moments)
        LEFT JOIN totals USING (parent, moment, slot)
        WINDOW that_day AS (PARTITION BY parent, slot, sunday ORDER BY moment)
    )
    SELECT sunday, sku, shown_qty, min(qty) AS lowest_qty,
           min(moment) FILTER (qty < shown_qty) AS short_from,
           (sum((epoch_us(next_moment) - epoch_us(moment)) * (qty = 0)::INT) // 1000000)::BIGINT
               AS sold_out_seconds
    FROM levels
    GROUP BY sunday, sku, shown_qty
    HAVING min(qty) < shown_qty
"""
