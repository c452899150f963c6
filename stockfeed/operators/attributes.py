"""Look up names for the material and fit ids in style headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stockfeed.config import FIT_ATTRIBUTE, MATERIAL_ATTRIBUTE
from stockfeed.functions.rendering import null_to_empty
from stockfeed.operators.keyed import first_per_key
from stockfeed.operators.skew import broadcast_if_small


def filter_attribute_groups(attribute_codes: DataFrame, *groups: str) -> DataFrame:
    """Filter codes to the given groups, filling null ids, names and properties with empty strings."""
    return attribute_codes.where(col("attr_group").isin(*groups)).fillna("")


def build_attribute_dictionary(attribute_codes: DataFrame, *groups: str) -> DataFrame:
    """Keep the first code per group and id, counting the dropped duplicates in ``shadowed``."""
    codes = filter_attribute_groups(attribute_codes, *groups)
    deduplicated = first_per_key(
        codes, ["attr_group", "attr_id"], ["rec_no"], shadowed=count("*") - 1
    )
    return deduplicated.drop("rec_no")


def get_attribute_names(attribute_codes: DataFrame, group: str) -> DataFrame:
    """Return one ``attr_name`` per ``attr_id`` in a group, for use with ``join_attribute_name``."""
    names = build_attribute_dictionary(attribute_codes, group).select(
        "attr_id", "attr_name"
    )
    return broadcast_if_small(names)


def join_attribute_name(
    df: DataFrame, names: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add the name for the id in ``id_column``, or null if unknown. Null ids match the empty id."""
    lookup = names.toDF("_attr_id", output_column)
    return df.join(lookup, null_to_empty(id_column) == col("_attr_id"), "left").drop(
        "_attr_id"
    )


def audit_attribute_decoding(
    styles: DataFrame, attribute_codes: DataFrame
) -> DataFrame:
    """Compare the feed's name for each id in use with the name from its own attribute group."""
    id_counts = (
        styles.select("rem", "rem2")
        .fillna("")
        .unpivot([], ["rem", "rem2"], "field_name", "attr_id")
        .groupBy("field_name", "attr_id")
        .agg(count("*").alias("style_rows"))
    )
    id_counts = join_attribute_name(
        id_counts,
        get_attribute_names(attribute_codes, MATERIAL_ATTRIBUTE),
        "attr_id",
        "feed_name",
    )
    id_counts = join_attribute_name(
        id_counts,
        get_attribute_names(attribute_codes, FIT_ATTRIBUTE),
        "attr_id",
        "fit_name",
    )
    return id_counts.selectExpr(
        "field_name",
        "attr_id",
        "style_rows",
        "feed_name",
        "if(field_name = 'rem', feed_name, fit_name) AS own_name",
        """CASE
            WHEN own_name IS NULL THEN 'unknown'
            WHEN own_name = feed_name THEN 'ok'
            ELSE 'wrong_group'
        END AS status""",
    )
