"""Read input tables from ``<folder>/<name>.parquet`` with their declared schemas."""

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from stockfeed.functions.codes import BRANCH_FOLDER, decode_branch_folder
from stockfeed.functions.sizes import QUANTITY_COLUMNS
from stockfeed.storage.files import FileSystem
from stockfeed.storage.publishing import is_being_updated

STOCK_KEY = ("style_ref", "colour", "branch")
HEADER_VALUES = ("lastdelv", "sell", "rem", "rem2", "user1")
BULLETS = tuple(f"bullet_{number}" for number in range(1, 8))
COPY_CELLS = ("t2tref", "title", "description", *BULLETS)

_STOCK_RECORD_TYPES = dict.fromkeys(STOCK_KEY, "string") | dict.fromkeys(
    QUANTITY_COLUMNS, "int"
)

SCHEMAS: dict[str, dict[str, str]] = {
    "branch_stock": _STOCK_RECORD_TYPES,
    "styles": {
        "style_ref": "string",
        "lastdelv": "date",
        "sell": "decimal(12,2)",
        "rem": "string",
        "rem2": "string",
        "user1": "string",
    },
    "lookups": {"look_key": "string", "f1": "string", "f7": "string"},
    "attribute_codes": {
        "rec_no": "bigint",
        "attr_group": "string",
        "attr_id": "string",
        "attr_name": "string",
        "attr_property": "string",
    },
    "barcodes": {"rec_no": "bigint", "t2t_code": "string", "ean_code": "string"},
    "listed_styles": {"sku": "string"},
    "shop_exports": {
        "export_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "stock_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **_STOCK_RECORD_TYPES,
    },
    "product_copy": {"row_no": "bigint", **dict.fromkeys(COPY_CELLS, "string")},
    "copy_files": {"file_id": "bigint", "saved_at": "timestamp_ntz", "body": "string"},
    "dbase_files": {
        "file_id": "bigint",
        "source_table": "string",
        "file_bytes": "binary",
    },
}

# Limits micro-batch size when a stream catches up on a backlog; remaining files go to later batches.
FILES_PER_BATCH = 1000
_MAX_FILE_AGE = "3650000d"


class InputError(Exception):
    """An input table is missing or does not have its declared columns."""


class ConcurrentModificationError(InputError):
    """An input changed during a read, so the result may be inconsistent."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())


def get_schema_ddl(name: str) -> str:
    return to_ddl(SCHEMAS[name])


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column types."""
    null_columns = [
        f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in column_types.items()
    ]
    return spark.range(0).selectExpr(*null_columns)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def require_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path, raising if the table is missing or has an unfinished merge."""
    path = table_path(folder, name)
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise InputError(f"table {name} is missing: {path}")
    if is_being_updated(fs, path):
        raise InputError(
            f"table {name} is half updated; run the merge again if it has stopped"
        )
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns and cast them to their declared types. Invalid casts raise."""
    schema_overrides = _check_stored_schema(spark, folder, name)
    reader = spark.read.schema(to_ddl(SCHEMAS[name] | schema_overrides))
    return _conform_to_schema(
        reader.parquet(table_path(folder, name)), name, schema_overrides
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    schema_overrides = _check_stored_schema(spark, folder, name)
    path = table_path(folder, name)
    if FileSystem(spark, path).is_file(path):
        # The file stream source accepts a folder or a glob, but not a plain file path.
        path = table_path(folder, f"{{{name}}}")
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(SCHEMAS[name] | schema_overrides)
    )
    return _conform_to_schema(reader.parquet(path), name, schema_overrides)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a reader for files of any age. By default Spark skips any a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def _check_stored_schema(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Validate a table's stored schema and return the types that differ from the declared schema.

    With an explicit schema, the Parquet reader would silently fill a missing column with nulls.
    """
    path = require_table_path(spark, folder, name)
    declared = SCHEMAS[name]
    stored = {
        column.lower(): dtype for column, dtype in spark.read.parquet(path).dtypes
    }
    if missing := [column for column in declared if column not in stored]:
        raise InputError(f"table {name} lacks the columns {', '.join(missing)}")
    schema_overrides = {x: stored[x] for x in declared if stored[x] != declared[x]}
    is_partitioned_by_branch = BRANCH_FOLDER in stored and "branch" in declared
    return schema_overrides | (
        {BRANCH_FOLDER: "string"} if is_partitioned_by_branch else {}
    )


def _conform_to_schema(
    df: DataFrame, name: str, overridden_columns: Collection[str]
) -> DataFrame:
    """Cast columns to their declared types and derive ``branch`` from its partition column, if any.

    On a table partitioned by branch, any job's filter on ``branch`` then gets partition pruning.
    """
    declared = SCHEMAS[name]
    columns = {x: col(x).cast(declared[x]) for x in overridden_columns if x in declared}
    if BRANCH_FOLDER in overridden_columns:
        columns["branch"] = decode_branch_folder(col(BRANCH_FOLDER))
    return df.withColumns(columns).drop(BRANCH_FOLDER) if columns else df


class Tables:
    """A job's input tables by name. Each is loaded lazily from ``folder`` unless passed in."""

    branch_stock: DataFrame
    styles: DataFrame
    lookups: DataFrame
    attribute_codes: DataFrame
    barcodes: DataFrame
    listed_styles: DataFrame
    shop_exports: DataFrame
    stock_changes: DataFrame
    product_copy: DataFrame
    copy_files: DataFrame
    dbase_files: DataFrame

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **frames: DataFrame
    ) -> None:
        if unknown := frames.keys() - SCHEMAS.keys():
            raise TypeError(f"unknown tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self._folder = folder
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._folder is None:
                raise InputError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self._folder, name)
        return self._frames[name]

    def require(self, *names: str) -> None:
        """Open the named tables concurrently, so that a job fails fast before modifying anything."""
        with ThreadPoolExecutor() as pool:
            list(pool.map(partial(getattr, self), set(names) - self._frames.keys()))

    def replace(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced."""
        return Tables(self.spark, self._folder, **(self._frames | frames))
