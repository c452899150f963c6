"""Bucketed Parquet folders, which can be joined and grouped on their key without a shuffle.

Spark reads bucketing metadata only from the catalog. Each folder is registered as an external table
just long enough to open or write it, so no metastore is required and no entries are left behind.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockfeed.storage.files import FileSystem


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    with _temporary_catalog_table(spark, path, schema, key, buckets) as table_name:
        return spark.table(table_name).select("*")


def append_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Append one file per bucket that receives rows. Repartitioning and bucketing use the same hash."""
    spark = df.sparkSession
    FileSystem(spark, path).make_folder(path)
    with _temporary_catalog_table(
        spark, path, df.schema.toNullable().toDDL(), key, buckets
    ) as table_name:
        df.repartition(buckets, key).write.insertInto(table_name)


@contextmanager
def _temporary_catalog_table(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> Iterator[str]:
    table_name = f"spark_catalog.default.stockfeed_{uuid.uuid4().hex}"
    location = (
        FileSystem(spark, path).absolute(path).replace("\\", r"\\").replace("'", r"\'")
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet "
        f"CLUSTERED BY ({key}) INTO {buckets:d} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        # An explicit LOCATION makes the table external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")
