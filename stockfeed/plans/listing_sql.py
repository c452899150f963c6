"""DuckDB SQL equivalents of the plans in ``listing``."""

from stockfeed.plans import common_sql as common

REGISTERED_STYLES = common.REGISTERED_LIST

CLEARED_STYLES = "SELECT sku FROM listed_styles"

RECREATED_LIST = f"SELECT DISTINCT sku FROM ({common.EXPORT_MENTIONS})"

RESYNC_OUTCOMES = f"""
    SELECT sku,
           CASE WHEN copies IS NULL THEN 'added' WHEN exported THEN 'kept' ELSE 'removed'
           END AS outcome,
           coalesce(copies, 0) AS old_rows
    FROM (SELECT sku, count(*) AS copies FROM listed_styles WHERE sku IS NOT NULL GROUP BY sku)
    FULL JOIN (SELECT sku, true AS exported FROM ({common.LATEST_REFS})) USING (sku)
"""

FEED_PASSES = f"""
    WITH passes AS (
        SELECT DISTINCT fetched_at, dayname(fetched_at) <> 'Sunday' AS ran FROM shop_exports
    ),
    appended AS (
        SELECT sku, min(fetched_at) AS added_at
        FROM ({common.EXPORT_MENTIONS}) ANTI JOIN listed_styles USING (sku)
        WHERE dayname(fetched_at) <> 'Sunday'
        GROUP BY sku
    ),
    lists AS (
        SELECT fetched_at, sku FROM passes, listed_styles
        UNION ALL
        SELECT fetched_at, sku FROM passes JOIN appended ON added_at <= fetched_at
    ),
    feeds AS ({common.family_rows(common.rollup(listed="FROM lists", by="fetched_at,"))})
    SELECT fetched_at, ran,
           (SELECT count(*) FROM appended WHERE added_at = passes.fetched_at) AS added,
           (SELECT count(*) FROM lists WHERE fetched_at = passes.fetched_at) AS listed_rows,
           CASE WHEN ran THEN (SELECT count(*) FROM feeds WHERE fetched_at = passes.fetched_at)
           END AS feed_rows
    FROM passes
"""

EXPORT_PIECES = (
    f"SELECT fetched_at, piece AS body FROM ({common.EXPORT_PIECES}) WHERE piece <> ''"
)

EXPORT_STYLE_REFS = f"""
    SELECT sku AS style_ref, count(*) AS mentions,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM ({common.EXPORT_MENTIONS})
    GROUP BY sku
"""

EXPORT_LINE_AUDIT = """
    WITH files AS (
        SELECT DISTINCT export_id, fetched_at, string_split(body, chr(10)) AS lines
        FROM shop_exports
    ), lines AS (
        SELECT export_id, fetched_at, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS line_no, len(lines) AS pieces
        FROM files
    )
    SELECT fetched_at,
           CASE WHEN line IN ('', chr(13)) THEN 'blank'
                WHEN line_no = pieces THEN 'unterminated'
                WHEN line_no > 1 AND strpos(line, chr(9)) = 0 THEN 'no_tab'
                WHEN length(string_split(line, chr(9))[-1]) <= 6 THEN 'short'
                ELSE 'read'
           END AS outcome,
           count(*) AS line_count, count(DISTINCT export_id) AS files
    FROM lines
    WHERE line_no < pieces OR line <> ''
    GROUP BY 1, 2
"""

LISTING_STATUS = f"""
    WITH shop AS ({common.LATEST_REFS}),
    refs AS (
        SELECT style_ref FROM styles UNION SELECT style_ref FROM branch_stock
        UNION FROM listed_styles UNION FROM shop
    ),
    web AS (
        SELECT style_ref, sum({common.GROSS_UNITS}) AS units FROM ({common.WEB_STOCK}) GROUP BY 1
    ),
    flags AS (
        SELECT style_ref,
               style_ref IN (FROM listed_styles) IS TRUE AS is_listed,
               style_ref IN (FROM shop) AS in_shop,
               coalesce(units, 0)::BIGINT AS web_units
        FROM refs LEFT JOIN web USING (style_ref)
        WHERE style_ref IS NOT NULL
    )
    SELECT *, CASE WHEN style_ref IN (SELECT style_ref FROM styles) IS NOT TRUE THEN 'unknown'
                   WHEN in_shop THEN 'live'
                   WHEN is_listed THEN 'stale'
                   WHEN web_units > 0 THEN 'not_offered'
                   ELSE 'dormant'
              END AS status
    FROM flags
"""

LISTING_SPELLS = f"""
    WITH fetches AS (SELECT DISTINCT fetched_at FROM shop_exports),
    seen AS (SELECT DISTINCT sku, fetched_at FROM ({common.EXPORT_MENTIONS})),
    missed AS (
        SELECT sku, fetched_at FROM (SELECT DISTINCT sku FROM seen), fetches EXCEPT FROM seen
    )
    SELECT sku AS style_ref, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           count(*) AS fetches, gone_at
    FROM (
        SELECT *, (
            SELECT min(fetched_at) FROM missed WHERE sku = seen.sku AND fetched_at > seen.fetched_at
        ) AS gone_at
        FROM seen
    )
    GROUP BY sku, gone_at
"""
