"""Build feed rows from the input tables.

A *family* is one rollup row enriched with all its feed attributes. All joins happen at that
grain; only the last step explodes a family into up to 13 size rows and a parent row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from stockfeed.config import DEFAULT_CONFIG, MATERIAL_ATTRIBUTE, FeedConfig
from stockfeed.functions import sizes
from stockfeed.functions.codes import normalize_key, size_sku
from stockfeed.functions.rendering import (
    FEED_COLUMNS,
    format_date,
    null_to_empty,
    format_price,
    season_sort_date,
)
from stockfeed.operators import ordering
from stockfeed.operators.attributes import join_attribute_name, get_attribute_names
from stockfeed.operators.barcodes import join_barcodes
from stockfeed.operators.exports import get_distinct_styles
from stockfeed.operators.listing import append_missing_refs
from stockfeed.operators.rollup import (
    FAMILY_KEY,
    filter_branches,
    compute_colour_totals,
    join_styles,
    count_listings,
)
from stockfeed.sources.tables import STOCK_KEY, Tables
from stockfeed.storage.workspace import shuffle_cleanup

ROLLUP_INPUTS = ("branch_stock", "styles", "lookups", "listed_styles")
FEED_INPUTS = (*ROLLUP_INPUTS, "barcodes", "attribute_codes")

# Key columns that the legacy database compares ignoring case and trailing spaces.
_KEY_COLUMNS = {
    "branch_stock": ("style_ref", "colour", "branch"),
    "styles": ("style_ref",),
    "lookups": ("look_key", "f7"),
    "listed_styles": ("sku",),
    "barcodes": ("t2t_code",),
    "attribute_codes": ("attr_group",),
}


def with_normalized_keys(tables: Tables) -> Tables:
    """Normalize the feed tables' join keys so that equi-joins ignore case and trailing spaces."""
    return tables.replace(
        **{
            name: getattr(tables, name).withColumns(
                {key: normalize_key(key) for key in keys}
            )
            for name, keys in _KEY_COLUMNS.items()
        }
    )


def preview_registration(tables: Tables, config: FeedConfig = DEFAULT_CONFIG) -> Tables:
    """Return the tables with the exports' styles registered as in a run, without writing them."""
    tables.require(*ROLLUP_INPUTS, "shop_exports")
    refs = get_distinct_styles(tables.shop_exports)
    listed_styles = append_missing_refs(tables.listed_styles, refs, config.loose_keys)
    return with_listed_styles(tables, listed_styles, config)


def with_listed_styles(
    tables: Tables, listed_styles: DataFrame, config: FeedConfig = DEFAULT_CONFIG
) -> Tables:
    """Replace the ``listed_styles`` table and normalize keys if ``config.loose_keys`` is set."""
    tables = tables.replace(listed_styles=listed_styles)
    return with_normalized_keys(tables) if config.loose_keys else tables


def filter_feed_records(
    records: DataFrame, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter stock records or changes to the configured branches, leaving their keys unchanged."""
    branch = normalize_key("branch") if config.loose_keys else col("branch")
    return records.where(branch.isin(*config.branches))


def aggregate_feed_records(
    stock: DataFrame, config: FeedConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``filter_feed_records`` output to one row per key, which yields the same feed."""
    return (
        filter_feed_records(stock, config)
        .groupBy(*by, *STOCK_KEY)
        .agg(*sizes.slot_sums())
    )


def compute_stock_totals(
    tables: Tables, config: FeedConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the size runs of the configured branches per style and parent SKU.

    ``by`` lists additional stock columns to group by. If it includes ``branch``, every branch is
    aggregated separately and ``config.branches`` is ignored.
    """
    stock = tables.branch_stock
    if "branch" not in by:
        stock = filter_branches(stock, config.branches)
    totals = compute_colour_totals(stock, tables.lookups, by)
    if config.drop_malformed_skus:
        totals = totals.where((col("parent_sku") != "") & sizes.has_sizes())
    return totals


def build_listed_families(
    totals: DataFrame, tables: Tables, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build one row per listed total and header. Both joins are on the ref and share a shuffle."""
    listing_counts = count_listings(tables.listed_styles, config.dedupe_listed)
    return join_styles(totals, tables.styles, listing_counts)


def build_stock_rollup(
    tables: Tables, config: FeedConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Build the stock rollup, with one row of size runs per ``FAMILY_KEY``."""
    return build_listed_families(
        compute_stock_totals(tables, config, by), tables, config
    )


def build_feed_families(
    tables: Tables, config: FeedConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Build the stock rollup enriched with barcodes and formatted style attributes."""
    tables.require(*FEED_INPUTS)
    return build_enriched_families(
        compute_totals_with_barcodes(tables, config, by), tables, config
    )


def compute_totals_with_barcodes(
    tables: Tables, config: FeedConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Join barcodes to ``compute_stock_totals`` output. Does not depend on ``listed_styles``."""
    return join_barcodes(compute_stock_totals(tables, config, by), tables.barcodes)


def build_enriched_families(
    totals: DataFrame, tables: Tables, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Enrich ``build_listed_families`` output with formatted style attributes."""
    return enrich_styles(
        build_listed_families(totals, tables, config), tables.attribute_codes, config
    )


def enrich_styles(
    styles: DataFrame, attribute_codes: DataFrame, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add sort_date, price, material, fit and season to style headers, formatted for the shop."""
    materials = get_attribute_names(attribute_codes, MATERIAL_ATTRIBUTE)
    is_same_group = config.rem2_group == MATERIAL_ATTRIBUTE
    fits = (
        materials
        if is_same_group
        else get_attribute_names(attribute_codes, config.rem2_group)
    )
    enriched = join_attribute_name(styles, materials, "rem", "material")
    enriched = join_attribute_name(enriched, fits, "rem2", "fit")
    return enriched.withColumns(
        {
            "sort_date": format_date(
                season_sort_date("lastdelv", "user1", config.season)
            ),
            "price": format_price(col("sell")),
            "material": null_to_empty("material"),
            "fit": null_to_empty("fit"),
            "season": null_to_empty("user1"),
        }
    )


def unpivot_sizes(size_runs: DataFrame) -> DataFrame:
    """Unpivot to one row of ``slot``, ``gross`` and ``held`` per carried size (non-null gross)."""
    return _unpivot(size_runs, "gross").where("gross IS NOT NULL")


def _unpivot(size_runs: DataFrame, gross_expr: str) -> DataFrame:
    # The arrays are never empty. posexplode_outer just avoids a redundant filter in the query plan.
    return size_runs.selectExpr(
        "*", f"posexplode_outer({gross_expr}) AS (_index, _gross)"
    ).selectExpr(
        "* EXCEPT (gross, held, _index, _gross)",
        "_index + 1 AS slot",
        "_gross AS gross",
        "coalesce(get(held, _index), 0) AS held",
    )


def build_size_rows(
    rollup: DataFrame, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Explode a rollup into one row per carried size, with ``sku``, ``qty`` and ``is_in_stock``."""
    quantity = sizes.net_quantity(col("gross"), col("held"), config.clamp_negative)
    return unpivot_sizes(rollup).withColumns(
        {
            "sku": size_sku("parent_sku", "slot"),
            "qty": quantity,
            "is_in_stock": sizes.size_in_stock(quantity),
        }
    )


def build_family_rows(
    rollup: DataFrame, config: FeedConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the same rows as ``build_size_rows``, followed by each family's parent in slot 14.

    Parent and size rows come from the same generator because a union would compute the rollup
    twice and lose the row order. A family with no carried sizes gets a parent with an empty SKU.
    """
    families = rollup.withColumns(
        {
            "_parent_sku": when(sizes.has_sizes(), col("parent_sku")).otherwise(""),
            "_parent_flag": sizes.parent_in_stock(
                config.parent_flag_from_sizes, config.clamp_negative
            ),
        }
    )
    rows = _unpivot(families, "array_append(gross, NULL)").where(
        f"gross IS NOT NULL OR (slot = {sizes.PARENT_SLOT} AND parent_sku != '')"
    )
    is_size = col("slot") != sizes.PARENT_SLOT
    quantity = sizes.net_quantity(col("gross"), col("held"), config.clamp_negative)
    is_in_stock = when(is_size, sizes.size_in_stock(quantity)).otherwise(
        col("_parent_flag")
    )
    sku = when(is_size, size_sku("parent_sku", "slot")).otherwise(col("_parent_sku"))
    return rows.withColumns(
        {"sku": sku, "qty": quantity, "is_in_stock": is_in_stock}
    ).drop("_parent_sku", "_parent_flag")


def select_feed_columns(family_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the nine feed columns from enriched family rows."""
    source_exprs = {
        "ean": "coalesce(get(eans, slot - 1), '')",
        "rem": "material",
        "rem2": "fit",
    }
    columns = [f"{source_exprs.get(name, name)} AS {name}" for name in FEED_COLUMNS]
    return family_rows.selectExpr(*keep, *columns)


def feed_rows(
    families: DataFrame, config: FeedConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()
) -> DataFrame:
    """Build feed rows, keeping each family's rows contiguous and in slot order."""
    return select_feed_columns(build_family_rows(families, config), keep)


def assign_chunks(
    families: DataFrame, chunk_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each family a 1-based ``family_no`` in key order, and the corresponding ``chunk``.

    Numbering and chunking restart for each group of the ``by`` columns, which must be non-null.
    The families are materialized and their shuffle files removed to free space for the output.
    """
    with shuffle_cleanup(families.sparkSession):
        partitioned = ordering.range_partition(families, *by, *FAMILY_KEY)
    numbered = ordering.with_row_number(
        partitioned, "family_no", by, many_groups=bool(by)
    )
    chunked = numbered.withColumn("chunk", expr(f"(family_no - 1) div {chunk_size:d}"))
    return chunked.drop(ordering.RANGE_ID_COLUMN, ordering.POSITION_COLUMN)


def find_undated_families(rollup: DataFrame) -> DataFrame:
    """Find style-colours that would have no sort date in the feed and count their feed rows."""
    return (
        rollup.where("lastdelv IS NULL")
        .groupBy("style_ref", null_to_empty("parent_sku").alias("parent_sku"))
        .agg(F.sum(sizes.feed_row_count()).alias("blocked_rows"))
        .where("blocked_rows > 0")
    )
