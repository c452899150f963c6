"""DuckDB reference queries for the ``descriptions`` results that need no CSV parsing."""

_BULLETS = range(1, 8)

SHEET_DESCRIPTIONS = f"""
    SELECT row_no, coalesce(t2tref, '') AS t2tref, coalesce(title, '') AS descriptio,
           coalesce(description, '') AS description,
           {", ".join(f"coalesce(bullet_{number}, '') AS bullet{number}" for number in _BULLETS)}
    FROM product_copy
"""

COMPLETE_DESCRIPTIONS = (
    f"FROM ({SHEET_DESCRIPTIONS}) WHERE COLUMNS(* EXCLUDE (row_no)) <> ''"
)
