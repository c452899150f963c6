"""Read feed files in parallel, even when the input is a single large file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit, regexp_extract_all

from stockfeed.functions.rendering import (
    FEED_COLUMNS,
    FEED_HEADER,
    FEED_TYPES,
    RECORD_END,
)
from stockfeed.operators.evaluation import with_columns_evaluated_once
from stockfeed.operators.ordering import (
    POSITION_COLUMN,
    RANGE_ID_COLUMN,
    with_row_number,
    with_running_total,
)
from stockfeed.sources.landing import require_folder
from stockfeed.storage.releases import current_release
from stockfeed.storage.workspace import checkpoint


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a feed file or folder as ``line``, with a per-file ``line_no``.

    Values may contain line breaks, which would force Spark's CSV reader to read each file in one
    task. Instead, split at every CRLF and merge lines wherever a quote is still open.
    """
    lines = checkpoint(_read_lines(spark, path))
    if _are_complete_records(lines):
        records = with_row_number(lines, "line_no", ["file"], many_groups=True)
    else:
        records = _merge_multiline_records(lines)
    return records.select("line_no", "line")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a published feed, single-file or chunked, into its nine typed columns."""
    lines = checkpoint(_read_lines(spark, path))
    records = lines if _are_complete_records(lines) else _merge_multiline_records(lines)
    cells = regexp_extract_all("line", lit(r'"((?:[^"]++|"")*+)"'), 1).alias("cells")
    columns = [
        f"""CAST(replace(cells[{index}], '""', '"') AS {dtype}) AS {name}"""
        for index, (name, dtype) in enumerate(FEED_TYPES.items())
    ]
    return records.where(col("line") != FEED_HEADER).select(cells).selectExpr(*columns)


def read_legacy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the legacy job's non-header lines as ``file``, ``line`` and ``cells`` (null if malformed).

    That job does not escape quotes in values, so CSV readers cannot parse its output. It also
    concatenates chunks, so headers repeat. Here every CRLF ends a line, and a line is a valid row
    if it is enclosed in quotes and splits into nine values on quote-comma-quote.
    """
    require_folder(spark, folder)
    lines = spark.read.text(
        folder, lineSep=RECORD_END, recursiveFileLookup=True
    ).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file", "value AS line"
    )
    is_quoted = """startswith(line, '"') AND endswith(line, '"')"""
    cells_sql = """split(substring(line, 2, length(line) - 2), '","')"""
    parsed_lines = with_columns_evaluated_once(
        lines.where(col("line") != FEED_HEADER), cells=cells_sql
    )
    is_valid_row = f"{is_quoted} AND size(cells) = {len(FEED_COLUMNS)}"
    return parsed_lines.withColumn("cells", expr(f"if({is_valid_row}, cells, NULL)"))


def parse_legacy_rows(lines: DataFrame) -> DataFrame:
    """Return the valid rows from ``read_legacy_lines`` as the feed's nine columns, all strings."""
    columns = (f"cells[{index}] AS {name}" for index, name in enumerate(FEED_COLUMNS))
    return lines.where("cells IS NOT NULL").selectExpr(*columns)


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    return lines.where("cells IS NULL").select("file", "line")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(current_release(spark, path), lineSep=RECORD_END).selectExpr(
        "value AS line",
        "_metadata.file_name AS file",
        f"_metadata.file_block_start AS {RANGE_ID_COLUMN}",
        f"monotonically_increasing_id() AS {POSITION_COLUMN}",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd_quotes""",
    )


def _are_complete_records(lines: DataFrame) -> bool:
    return lines.where("odd_quotes = 1").isEmpty()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    quote_states = with_running_total(
        lines, "odd_quotes", "toggles", ["file"], many_groups=True
    )
    flagged_lines = checkpoint(
        quote_states.withColumn("starts", expr("int((toggles - odd_quotes) % 2 = 0)"))
    )
    sorted_lines = expr(
        f"array_sort(collect_list(struct({RANGE_ID_COLUMN}, {POSITION_COLUMN}, line))).line"
    )
    return (
        with_running_total(
            flagged_lines, "starts", "line_no", ["file"], many_groups=True
        )
        .groupBy("file", "line_no")
        .agg(array_join(sorted_lines, RECORD_END).alias("line"))
    )
