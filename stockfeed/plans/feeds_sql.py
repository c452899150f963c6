"""DuckDB SQL equivalents of the plans in ``feeds``."""

import string

from stockfeed.plans import common_sql as common

STOCK_FEED = common.feed(common.FAMILY_ROWS)

CHANGED_STOCK_FEED = common.feed(
    common.family_rows(
        common.rollup(
            f"SELECT * FROM ({common.CHANGED_STOCK}) WHERE branch IN ('A', 'G')"
        )
    )
)

STOCK_FEED_CHUNKED = common.feed(
    common.family_rows(common.NUMBERED_ROLLUP), keep="chunk, family_no, slot,"
)

_CORRECTED_ROWS = f"""
    WITH sizes AS (
        SELECT {common.FAMILY_KEY}, slot, sku,
               greatest(qty, 0) AS qty, (qty > 0)::INT AS is_in_stock
        FROM ({common.size_rows(common.rollup(listed="FROM listed_once"))})
        WHERE parent_sku <> ''
    )
    FROM sizes
    UNION ALL
    SELECT {common.FAMILY_KEY}, 14, parent_sku, 0, max(is_in_stock)
    FROM sizes GROUP BY {common.FAMILY_KEY}
"""

STOCK_FEED_CORRECTED = f"""
    WITH listed_once AS (SELECT DISTINCT sku FROM ({common.REGISTERED_LIST}))
    {common.feed(_CORRECTED_ROWS, rem2_group="REM2")}
"""

STOCK_FEED_STRICT = f"""
    SELECT style_ref, coalesce(parent_sku, '') AS parent_sku, count(*) AS blocked_rows
    FROM ({common.FAMILY_ROWS})
    WHERE lastdelv IS NULL
    GROUP BY 1, 2
"""


def _normalize_keys_sql(table: str, *keys: str) -> str:
    translate_args = f"'{string.ascii_lowercase}', '{string.ascii_uppercase}'"
    key_exprs = ", ".join(
        f"translate(rtrim({key}, ' '), {translate_args}) AS {key}" for key in keys
    )
    return f"SELECT * REPLACE ({key_exprs}) FROM {table}"


STOCK_FEED_LOOSE_KEYS = f"""
    WITH branch_stock AS ({_normalize_keys_sql("branch_stock", "style_ref", "colour", "branch")}),
         styles AS ({_normalize_keys_sql("styles", "style_ref")}),
         lookups AS ({_normalize_keys_sql("lookups", "look_key", "f7")}),
         listed_styles AS ({_normalize_keys_sql("listed_styles", "sku")}),
         barcodes AS ({_normalize_keys_sql("barcodes", "t2t_code")}),
         attribute_codes AS ({_normalize_keys_sql("attribute_codes", "attr_group")}),
         refs AS ({_normalize_keys_sql(f"({common.EXPORT_MENTIONS})", "sku")}),
         listed AS (FROM listed_styles UNION ALL (SELECT sku FROM refs EXCEPT FROM listed_styles))
    {common.feed(common.family_rows(common.rollup(listed="FROM listed")))}
"""

BRANCH_FEEDS = common.feed(
    common.family_rows(
        common.rollup("FROM branch_stock WHERE branch IS NOT NULL", by="branch,")
    ),
    keep="branch,",
)

FEED_CHUNK_MANIFEST = f"""
    WITH numbered AS ({common.NUMBERED_ROLLUP}),
         lines AS (
             SELECT chunk, count(*) AS lines FROM ({common.family_rows("FROM numbered")}) GROUP BY 1
         )
    SELECT chunk, count(*) AS families,
           arg_min(style_ref, family_no) AS first_ref, arg_max(style_ref, family_no) AS last_ref,
           coalesce(max(lines), 0) AS feed_rows
    FROM numbered LEFT JOIN lines USING (chunk)
    GROUP BY chunk
"""

_ENTRIES = """
    SELECT sku, sum(qty)::BIGINT AS qty, max(is_in_stock) AS flag
    FROM {feed} WHERE sku <> '' GROUP BY sku
"""

FEED_DELTA = f"""
    WITH old_feed AS ({STOCK_FEED}), new_feed AS ({CHANGED_STOCK_FEED})
    SELECT sku,
           CASE WHEN a.qty IS NULL THEN 'added' WHEN b.qty IS NULL THEN 'removed' ELSE 'changed'
           END AS change_type,
           a.qty AS old_qty, b.qty AS new_qty, a.flag AS old_in_stock, b.flag AS new_in_stock
    FROM ({_ENTRIES.format(feed="old_feed")}) a
    FULL JOIN ({_ENTRIES.format(feed="new_feed")}) b USING (sku)
    WHERE a.qty IS DISTINCT FROM b.qty OR a.flag IS DISTINCT FROM b.flag
"""

STOCK_ROLLUP = f"""
    SELECT {common.FAMILY_KEY}, {common.expand_slot_template("sums.q{n} AS qty{i}, sums.ly{n} AS ly{i}")}
    FROM ({common.ROLLUP}) sums
"""

SIZE_AVAILABILITY = f"""
    SELECT style_ref, parent_sku, slot, sku, gross, held, qty, is_in_stock
    FROM ({common.size_rows(common.ROLLUP)})
"""
