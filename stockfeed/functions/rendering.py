"""Output formatting for feed values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    expr,
    lit,
    lower,
    ltrim,
    regexp_replace,
    when,
)

# The feed schema, and the CSV header that the shop's import expects.
FEED_TYPES = {
    "sku": "string",
    "qty": "bigint",
    "is_in_stock": "int",
    "sort_date": "string",
    "ean": "string",
    "price": "string",
    "rem": "string",
    "rem2": "string",
    "season": "string",
}
FEED_COLUMNS = tuple(FEED_TYPES)
FEED_HEADER = "sku,qty,is_in_stock,sort_date,ean,price,REM,REM2,season"
RECORD_END = "\r\n"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def season_sort_date(
    delivery_date: Column | str, style_season: Column | str, season: str
) -> Column:
    """Return the delivery date, plus one year for styles in ``season`` (case-insensitive)."""
    is_current = lower(null_to_empty(style_season)) == season.lower()
    return add_months(delivery_date, when(is_current, 12).otherwise(0))


def format_date(date_col: Column | str) -> Column:
    """Format a date as yyyy/MM/dd, stripping the plus sign that Spark adds to five-digit years."""
    return null_to_empty(ltrim(date_format(date_col, "yyyy/MM/dd"), lit("+")))


def format_price(price: Column) -> Column:
    """Format a price without trailing decimal zeros: 35.50 becomes 35.5 and 100.00 becomes 100."""
    return null_to_empty(
        regexp_replace(price.cast("decimal(12,2)").cast("string"), r"\.00$|0$", "")
    )


def render_csv_record(columns: Iterable[str] = FEED_COLUMNS) -> Column:
    """Render a CSV record with all values quoted, quotes doubled, and nulls as empty strings."""
    fields = ", ".join(
        f"""replace(coalesce(string({name}), ''), '"', '""')""" for name in columns
    )
    return expr(f"""concat('"', concat_ws('","', {fields}), '"')""")
