"""Build style-level data for the shop catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stockfeed.functions.rendering import season_sort_date
from stockfeed.operators.skew import join_summary
from stockfeed.storage.workspace import checkpoint


def aggregate_style_headers(styles: DataFrame) -> DataFrame:
    """Return the maximum ``price``, ``season`` and ``lastdelv`` across each style's headers."""
    return (
        styles.where("style_ref IS NOT NULL")
        .groupBy("style_ref")
        .agg(
            expr("max(sell) AS price"),
            expr("max(upper(user1)) AS season"),
            expr("max(lastdelv) AS lastdelv"),
        )
    )


def compute_rollover_ranks(
    styles: DataFrame, old_season: str, new_season: str
) -> DataFrame:
    """Compute each style's sort date and newest-first rank under the old and new seasons."""
    sort_dates = checkpoint(
        styles.where("style_ref IS NOT NULL AND lastdelv IS NOT NULL")
        .groupBy("style_ref")
        .agg(
            F.max(season_sort_date("lastdelv", "user1", old_season)).alias("old_date"),
            F.max(season_sort_date("lastdelv", "user1", new_season)).alias("new_date"),
        )
    )
    ranked = join_summary(
        sort_dates, _rank_dates(sort_dates, "old_date", "old_rank"), ["old_date"]
    )
    ranked = join_summary(
        ranked, _rank_dates(sort_dates, "new_date", "new_rank"), ["new_date"]
    )
    return ranked.select("style_ref", "old_date", "new_date", "old_rank", "new_rank")


def _rank_dates(sort_dates: DataFrame, date_column: str, rank_column: str) -> DataFrame:
    """Rank by date, newest first. Ties share a rank, so the global window needs one row per date."""
    daily_counts = sort_dates.groupBy(date_column).agg(count("*").alias("styles"))
    newer_count_expr = f"sum(styles) OVER (ORDER BY {date_column} DESC) - styles"
    return daily_counts.selectExpr(
        date_column, f"1 + {newer_count_expr} AS {rank_column}"
    )


def build_style_documents(sizes: DataFrame, titles: DataFrame) -> DataFrame:
    """Build one document per style with its title and nested variants (``sku``, ``qty``, ``ean``).

    Duplicate SKUs are summed first, so a document has at most 13 variants per colour.
    """
    variants = sizes.groupBy("style_ref", "sku", "ean").agg(F.sum("qty").alias("qty"))
    documents = variants.groupBy("style_ref").agg(
        expr("sum(greatest(qty, 0)) AS sellable"),
        expr("sort_array(collect_list(struct(sku, qty, ean))) AS variants"),
    )
    return documents.join(titles, "style_ref", "left").select(
        "style_ref", "title", "sellable", "variants"
    )
