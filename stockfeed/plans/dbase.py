"""Load and audit the stock system's dBASE III files.

The load jobs read a ``landing_dir`` with one subfolder of files per table. If it is omitted, they
first restore the archived files to a new landing folder. The audits read the archive directly.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from stockfeed.config import BUSINESS_DATE, DEFAULT_CONFIG, FeedConfig
from stockfeed.plans.feed_job import run_feed_job
from stockfeed.sinks.tables import publish_table, quarantine
from stockfeed.sources import dbase
from stockfeed.sources.tables import Tables, read_table
from stockfeed.storage.workspace import (
    checkpoint,
    get_landing_folder,
    materialize,
    resolve_output_folder,
)


def stock_feed_from_dbase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish the feed using dBASE files for stock, styles, barcodes and the initial style list."""
    output_dir = resolve_output_folder(spark, output_dir)
    tables = Tables(spark, data_dir)
    if config.runs_on(run_date):
        landing_dir = landing_dir or _restore_archived_files(
            spark, data_dir, *dbase.DBASE_TABLES
        )
        tables = with_dbase_tables(tables, landing_dir, output_dir)
    return run_feed_job(tables, output_dir, config, run_date).feed


def with_dbase_tables(tables: Tables, landing_dir: str, output_dir: str) -> Tables:
    """Replace four tables with data from dBASE files; quarantine unreadable files and bad cells."""
    # List and read the files only once; the reports and tables reuse the materialized slices.
    raw_slices = dbase.read_slices(tables.spark, landing_dir, *dbase.DBASE_TABLES)
    slices = materialize(raw_slices, by=["source_table"])
    audits = {
        "unreadable_dbase_files": dbase.unreadable_files,
        "bad_dbase_cells": dbase.bad_cells,
    }
    with ThreadPoolExecutor() as pool:
        reports = pool.map(
            lambda name: quarantine(audits[name](slices), output_dir, name), audits
        )
        scans = {table: _scan_records(slices, table) for table in dbase.DBASE_TABLES}
        # Materialize these because the feed reads them twice and picks join strategies by size.
        scans |= {table: materialize(scans[table]) for table in ("styles", "barcodes")}
        list(reports)
    # Barcodes are ranked by file, then by record; the feed only needs rec_no to be orderable.
    scans["barcodes"] = scans["barcodes"].withColumn(
        "rec_no", struct("file_id", "record_no")
    )
    return tables.replace(**scans)


def load_dbase_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    table: str = "barcodes",
) -> DataFrame:
    """Load one table's dBASE files into a typed table, and quarantine unreadable files."""
    output_dir = resolve_output_folder(spark, output_dir)
    landing_dir = landing_dir or _restore_archived_files(spark, data_dir, table)
    slices = checkpoint(dbase.read_slices(spark, landing_dir, table))
    quarantine(dbase.unreadable_files(slices), output_dir, f"unreadable_{table}_files")
    return publish_table(_scan_records(slices, table), f"{output_dir}/dbase/{table}")


def dbase_stock_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load the stock files, whose schemas differ, into one typed table."""
    return load_dbase_table(spark, data_dir, output_dir, landing_dir, "branch_stock")


def dbase_styles_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load the style header files, converting their dates, prices and legacy-encoded text."""
    return load_dbase_table(spark, data_dir, output_dir, landing_dir, "styles")


def dbase_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is readable and matches its declared record count."""
    return dbase.file_audit(dbase.spread(_read_archived_slices(spark, data_dir)))


def dbase_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's fields and any schema drift between its files."""
    return dbase.schema_drift(_read_archived_slices(spark, data_dir))


def dbase_bad_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every numeric or date cell that cannot be parsed."""
    cells = dbase.bad_cells(dbase.spread(_read_archived_slices(spark, data_dir)))
    return quarantine(
        cells, resolve_output_folder(spark, output_dir), "bad_dbase_cells"
    )


def converted_header_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date and price of every style header."""
    typed_fields = dbase.fields_of("styles")
    fields = {
        "lastdelv_text": typed_fields["lastdelv"]._replace(kind="string"),
        "lastdelv": typed_fields["lastdelv"],
        "sell_text": typed_fields["sell"]._replace(kind="string"),
        "sell": typed_fields["sell"],
    }
    style_files = _read_archived_slices(spark, data_dir).where(
        "source_table = 'styles'"
    )
    return dbase.dbase_scan(dbase.spread(style_files), fields)


def _scan_records(slices: DataFrame, table: str) -> DataFrame:
    return dbase.dbase_scan(
        slices.where(col("source_table") == table), dbase.fields_of(table)
    )


def _read_archived_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbase.slice_files(read_table(spark, data_dir, "dbase_files"))


def _restore_archived_files(spark: SparkSession, data_dir: str, *tables: str) -> str:
    archive = read_table(spark, data_dir, "dbase_files")
    return dbase.land_dbase_files(archive, get_landing_folder(spark), *tables)
