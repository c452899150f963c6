"""Publish DataFrames as plain Parquet, CSV or JSON folders."""

from pyspark.sql import DataFrame

from stockfeed.storage.publishing import staged_replace


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    with staged_replace(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def quarantine(rejected_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a job's rejected rows to ``quarantine/<name>``."""
    return publish_table(rejected_df, f"{output_dir}/quarantine/{name}")


def publish_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files, each with a header and RFC 4180 quoting.

    Lines end in LF so that values are written unchanged: with CRLF, Spark would also rewrite
    line breaks embedded in values.
    """
    with staged_replace(df.sparkSession, path) as staging_path:
        df.write.csv(
            staging_path,
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def publish_json(df: DataFrame, path: str) -> None:
    """Overwrite a folder of JSON Lines files, writing null fields explicitly."""
    with staged_replace(df.sparkSession, path) as staging_path:
        df.write.json(staging_path, ignoreNullFields=False)
