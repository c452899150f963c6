"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from stockfeed.sources.tables import table_path

FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def raw_text_bytes() -> Column:
    """Return the bytes of the ``text`` column exactly as stored, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def is_held_out() -> Column:
    """Return whether a document is held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def row_key() -> Column:
    """Return a key that sorts by id, nulls last, breaking duplicate or null ids by text hash."""
    return struct(
        col("doc_id").isNull().alias("has_no_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def keep_one_per_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document per key in ``keys_df``, a single column of distinct ``row_key`` values."""
    key_col = unique_column_name(docs_df, "row_key")
    rank_col = unique_column_name(docs_df, "place")
    tiebreaker = struct(*map(quoted_col, docs_df.drop("text").columns)).cast("string")
    # Spark also applies this limit before the shuffle, so heavily duplicated rows do not cause skew.
    deduplicated_df = (
        docs_df.withColumn(key_col, row_key())
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
        )
        .where(col(rank_col) == 1)
    )
    return deduplicated_df.join(keys_df.toDF(key_col), key_col).drop(key_col, rank_col)
