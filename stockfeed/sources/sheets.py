"""Read and validate product description sheets saved as RFC 4180 CSV.

Spark's CSV reader applies one file's header to all files and silently repairs malformed quoting.
Each sheet has its own column order and must be rejected entirely if its quoting is malformed, so
sheets are validated and parsed with regular expressions. Large sheets are first split into
record-aligned blocks, which are validated in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    concat,
    get,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from stockfeed.config import SLICE_BYTES
from stockfeed.operators.skew import join_summary
from stockfeed.sources.csv_blocks import (
    ORDERED_FILE_WINDOW,
    FILE_WINDOW,
    read_record_blocks,
)
from stockfeed.sources.landing import to_file_listing, list_files, unpack_archive
from stockfeed.sources.tables import COPY_CELLS
from stockfeed.storage.workspace import checkpoint

# Sheet header names for the columns in COPY_CELLS.
HEADERS = (
    "T2TREF",
    "TITLE",
    "DESCRIPTION",
    *(f"Bullet {number}" for number in range(1, 8)),
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_QUOTING_PATTERN = rf"\A{_CELL_PATTERN}(?:(?:,|\r?\n){_CELL_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'

# Each flag is true for a file if it is true for all of its blocks.
_VALIDATION_COLUMNS = ("is_empty", "is_utf8", "is_well_quoted")


def land_sheets(copy_files: DataFrame, folder: str) -> str:
    """Restore archived sheets to a new landing folder under ``folder`` and return its path."""
    archive = copy_files.selectExpr(
        "concat(file_id, '.csv') AS name", "binary(body) AS content"
    )
    return unpack_archive(archive, folder)


def read_sheets(
    spark: SparkSession, folder: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Read a folder as ``validate_sheets`` output, splitting files over ``slice_bytes`` into blocks."""
    # The binaryFile source skips empty files, but they still have to be reported.
    empty_or_large = checkpoint(
        list_files(spark, folder).where(f"size = 0 OR size > {slice_bytes:d}")
    )
    files = spark.read.load(folder, "binaryFile")
    is_small = col("length") <= slice_bytes
    saved_at = col("modificationTime").cast("timestamp_ntz").alias("saved_at")
    small_files = to_file_listing(
        files.where(is_small), folder, saved_at, F.expr("string(content) AS body")
    )
    validated = validate_sheets(
        small_files.unionByName(
            empty_or_large.where("size = 0"), allowMissingColumns=True
        )
    )
    if empty_or_large.where("size > 0").isEmpty():
        return validated
    large_files = to_file_listing(files.where(~is_small), folder, saved_at)
    return validated.union(_validate_in_blocks(large_files, folder, slice_bytes))


def validate_sheets(sheets: DataFrame) -> DataFrame:
    """Parse each ``body`` into a block of ``records`` with its ``header`` and rejection ``reason``.

    ``reason`` is null for accepted sheets. ``start`` is the block's byte offset in its file, and
    ``earlier`` is the number of preceding records, including the header.
    """
    return _with_rejection_reason(
        _with_records(sheets.selectExpr("*", "0L AS start", "0L AS earlier"))
    )


def get_rejected_sheets(validated: DataFrame) -> DataFrame:
    return validated.where("start = 0 AND reason IS NOT NULL").select(
        "file_id", "reason"
    )


def scan_descriptions(validated: DataFrame) -> DataFrame:
    """Return the accepted sheets' records, numbered from 1, with ten cells mapped by header name."""
    column_indexes = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in HEADERS
    )
    records = validated.selectExpr(
        "*", f"array({column_indexes}) AS places"
    ).selectExpr(
        "file_id",
        "saved_at",
        "places",
        "earlier",
        "posexplode(if(reason IS NULL, records, NULL)) AS (index, record)",
    )
    return (
        records.where("earlier + index > 0")
        .withColumn("cells", _parse_leading_cells(col("record")))
        .selectExpr(
            "file_id",
            "saved_at",
            "earlier + index AS record_no",
            *[
                f"get(cells, places[{index}]) AS {name}"
                for index, name in enumerate(COPY_CELLS)
            ],
        )
    )


def _validate_in_blocks(files: DataFrame, folder: str, slice_bytes: int) -> DataFrame:
    """Validate blocks independently, then aggregate per file using one narrow row per block."""
    raw_blocks = read_record_blocks(files, folder, slice_bytes).withColumn(
        "body", F.expr("string(content)")
    )
    blocks = checkpoint(_with_records(raw_blocks.drop("content")))
    file_aggs = {
        "header": f"min_by(header, if(header IS NULL, NULL, start)) {FILE_WINDOW}",
        **{name: f"bool_and({name}) {FILE_WINDOW}" for name in _VALIDATION_COLUMNS},
    }
    summary = blocks.withColumn("records", size("records")).selectExpr(
        "file_name",
        "start",
        f"sum(records) {ORDERED_FILE_WINDOW} - records AS earlier",
        *(f"{expr} AS {name}" for name, expr in file_aggs.items()),
    )
    return _with_rejection_reason(
        join_summary(blocks.drop(*file_aggs), summary, ["file_name", "start"])
    )


def _with_records(blocks: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records``, ``header`` (the first record) and ``_VALIDATION_COLUMNS``."""
    body_without_bom = F.expr(
        r"if(start = 0, regexp_replace(body, r'\A\x{FEFF}', ''), body)"
    )
    parsed_blocks = blocks.withColumn("text", body_without_bom).withColumns(
        {
            "records": regexp_extract_all("text", lit(_RECORD_PATTERN), 0),
            "is_empty": F.expr("body IS NULL OR body = ''"),
            "is_utf8": is_valid_utf8("body"),
            "is_well_quoted": col("text").rlike(_VALID_QUOTING_PATTERN),
        }
    )
    return parsed_blocks.withColumn(
        "header", _parse_leading_cells(get("records", 0))
    ).drop("body", "text")


def _with_rejection_reason(blocks: DataFrame) -> DataFrame:
    reason = (
        when(col("is_empty"), "empty_file")
        .when(~col("is_utf8"), "not_utf8")
        .when(~col("is_well_quoted"), "broken_quoting")
        .when(
            ~array_sort("header").eqNullSafe(lit(sorted(HEADERS))), "unexpected_header"
        )
    )
    output_columns = ("file_id", "saved_at", "start", "earlier", "header", "records")
    return blocks.select(*output_columns, reason.alias("reason"))


def _parse_leading_cells(record: Column) -> Column:
    """Parse and unquote columns A to J of a record. Empty cells become null."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    return transform(F.slice(cells, 1, len(HEADERS)), _unquote)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(
        ~cell.isin("", '""'), when(cell.startswith('"'), unquoted).otherwise(cell)
    )
