"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Each rule is implemented as directly as possible, using explicit joins that fan out on duplicate
keys. Nothing is imported from the Spark code that these queries are compared against.
"""

SLOTS = range(1, 14)


def expand_slot_template(template: str, separator: str = ", ") -> str:
    """Expand a template per size slot; ``{i}`` is the slot and ``{n}`` its source column suffix."""
    return separator.join(template.format(i=slot, n=10 + slot) for slot in SLOTS)


QUANTITY_COLUMNS = f"{expand_slot_template('q{n}')}, {expand_slot_template('ly{n}')}"
QUANTITY_SUMS = expand_slot_template(
    "sum(q{n})::BIGINT AS q{n}, sum(ly{n})::BIGINT AS ly{n}"
)
GROSS_UNITS = f"({expand_slot_template('coalesce(q{n}, 0)::BIGINT', ' + ')})"
HELD_UNITS = f"({expand_slot_template('coalesce(ly{n}, 0)::BIGINT', ' + ')})"
POSITIVE_UNITS = (
    f"({expand_slot_template('greatest(coalesce(q{n}, 0), 0)::BIGINT', ' + ')})"
)
HAS_KEY = "style_ref IS NOT NULL AND colour IS NOT NULL AND branch IS NOT NULL"
SIZE_CELLS = f"""
    unnest([{expand_slot_template("{i}")}]) AS slot,
    unnest([{expand_slot_template("q{n}")}])::BIGINT AS gross,
    unnest([{expand_slot_template("ly{n}")}])::BIGINT AS held
"""
CLEAN_EAN = "translate(ean_code, chr(13) || chr(10) || chr(8232) || chr(8233), '')"
SIZE_SKU = "coalesce(parent_sku, '') || lpad(slot::VARCHAR, 3, '0')"
NET_QUANTITY = "CASE WHEN gross > 0 THEN gross - coalesce(held, 0) ELSE 0 END"

WEB_STOCK = "SELECT * FROM branch_stock WHERE branch IN ('A', 'G')"

STOCK_SIZES = f"SELECT style_ref, colour, branch, {SIZE_CELLS} FROM branch_stock"

COLOUR_ROWS = """
    SELECT look_key, right(look_key, 3) AS colour, f1, f7
    FROM lookups WHERE left(look_key, 3) = 'COL'
"""

EXPORT_PIECES = """
    SELECT fetched_at, unnest(string_split(body, chr(9))) AS piece
    FROM (SELECT DISTINCT * FROM shop_exports)
"""

EXPORT_MENTIONS = f"""
    SELECT fetched_at, left(piece, 6) AS sku FROM ({EXPORT_PIECES}) WHERE strpos(piece, chr(10)) > 7
"""

LATEST_REFS = f"""
    SELECT DISTINCT sku FROM ({EXPORT_MENTIONS})
    WHERE fetched_at = (SELECT max(fetched_at) FROM shop_exports)
"""

UNLISTED_REFS = (
    f"SELECT sku FROM ({EXPORT_MENTIONS}) EXCEPT SELECT sku FROM listed_styles"
)

REGISTERED_LIST = f"""
    SELECT sku, false AS is_new FROM listed_styles
    UNION ALL
    SELECT sku, true FROM ({UNLISTED_REFS})
"""

FIRST_BARCODES = f"""
    SELECT t2t_code AS sku, {CLEAN_EAN} AS ean, rec_no
    FROM barcodes
    WHERE t2t_code IS NOT NULL AND ean_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t2t_code ORDER BY rec_no) = 1
"""

LATEST_CHANGES = f"""
    SELECT * FROM stock_changes
    WHERE {HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY style_ref, colour, branch ORDER BY changed_at DESC, change_id DESC
    ) = 1
"""

CHANGED_STOCK = f"""
    SELECT * FROM branch_stock ANTI JOIN ({LATEST_CHANGES}) USING (style_ref, colour, branch)
    UNION ALL
    SELECT style_ref, colour, branch, {QUANTITY_COLUMNS}
    FROM ({LATEST_CHANGES}) WHERE NOT is_deleted
"""

STYLE_HEADER_AGGREGATES = """
    SELECT style_ref, max(sell) AS price, max(upper(user1)) AS season, max(lastdelv) AS lastdelv
    FROM styles GROUP BY style_ref
"""


def attribute_name(attr_id: str, group: str = "REM1") -> str:
    """Build a subquery for the first name of an attribute ID in a group, or null if unmatched."""
    return f"""(
        SELECT arg_min(coalesce(code.attr_name, ''), code.rec_no) FROM attribute_codes code
        WHERE code.attr_group = '{group}' AND coalesce(code.attr_id, '') = coalesce({attr_id}, '')
    )"""


def sort_date(season: str = "S19") -> str:
    return f"""(CASE
        WHEN lower(user1) = '{season.lower()}' THEN lastdelv + INTERVAL 1 YEAR ELSE lastdelv
    END)::DATE"""


def header_texts(header_alias: str, rem2_group: str = "REM1") -> str:
    """Build the feed's five string columns from the style header table ``header_alias``."""
    return f"""
        coalesce(strftime({sort_date()}, '%Y/%m/%d'), '') AS sort_date,
        coalesce(rtrim(rtrim(sell::VARCHAR, '0'), '.'), '') AS price,
        coalesce({attribute_name(f"{header_alias}.rem")}, '') AS rem,
        coalesce({attribute_name(f"{header_alias}.rem2", rem2_group)}, '') AS rem2,
        coalesce(user1, '') AS season
    """


def rollup(
    stock_sql: str = WEB_STOCK, listed: str = REGISTERED_LIST, by: str = ""
) -> str:
    """Build a query that sums quantities per family, keeping the source column names.

    ``by`` lists any extra grouping columns, with a trailing comma.
    """
    return f"""
        SELECT {by} style_ref || f7 AS parent_sku, style_ref, lastdelv, sell, rem, rem2, user1,
               {QUANTITY_SUMS}
        FROM ({stock_sql})
        JOIN styles USING (style_ref)
        JOIN ({COLOUR_ROWS}) USING (colour)
        JOIN ({listed}) ON sku = style_ref
        GROUP BY ALL
    """


def size_rows(families_sql: str) -> str:
    """Build a query that explodes families into one row per size with a non-null gross quantity."""
    return f"""
        SELECT * REPLACE (coalesce(held, 0) AS held),
               {SIZE_SKU} AS sku, {NET_QUANTITY} AS qty, (qty <> 0)::INT AS is_in_stock
        FROM (SELECT *, {SIZE_CELLS} FROM ({families_sql}))
        WHERE gross IS NOT NULL
    """


def family_rows(families_sql: str) -> str:
    """Build a query that unions each family's size rows with its parent row."""
    return f"""
        {size_rows(families_sql)}
        UNION ALL BY NAME
        SELECT *, 14 AS slot,
               CASE WHEN coalesce({expand_slot_template("q{n}")}) IS NULL THEN '' ELSE parent_sku END AS sku,
               0 AS qty,
               CASE WHEN {expand_slot_template("q{n} > 0", " OR ")} THEN 1 ELSE 0 END AS is_in_stock
        FROM ({families_sql})
        WHERE parent_sku <> ''
    """


def feed(rows_sql: str, keep: str = "", rem2_group: str = "REM1") -> str:
    """Build a query that selects the nine feed columns from family rows.

    ``keep`` lists any extra columns to select, with a trailing comma.
    """
    return f"""
        SELECT {keep} member.sku, qty, is_in_stock,
               CASE WHEN slot < 14 THEN coalesce(ean, '') ELSE '' END AS ean,
               {header_texts("member", rem2_group)}
        FROM ({rows_sql}) member LEFT JOIN ({FIRST_BARCODES}) USING (sku)
    """


ROLLUP = rollup()
FAMILY_ROWS = family_rows(ROLLUP)
FAMILY_KEY = "style_ref, parent_sku, lastdelv, sell, rem, rem2, user1"
NUMBERED_ROLLUP = f"""
    SELECT *, (family_no - 1) // 5000 AS chunk
    FROM (
        SELECT *, row_number() OVER (
            ORDER BY {FAMILY_KEY.replace(",", " NULLS FIRST,")} NULLS FIRST
        ) AS family_no
        FROM ({ROLLUP})
    )
"""
