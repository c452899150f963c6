"""Split large CSV files into record-aligned blocks, allowing for line breaks in quoted fields.

A task that starts in the middle of a file cannot tell whether it is inside quotes, so it scans its
slice under both assumptions and counts its quotes. The quote counts of the preceding slices then
determine which one was correct. This is the two-pass approach in Ge et al., "Speculative
Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

from pyspark.sql import DataFrame

from stockfeed.config import SLICE_BYTES
from stockfeed.operators.evaluation import with_columns_evaluated_once
from stockfeed.session import get_shuffle_partitions
from stockfeed.sources.landing import distribute_slices, with_content
from stockfeed.storage.workspace import checkpoint

# Windows over the slices of one file, which amount to one narrow row per few megabytes.
FILE_WINDOW = "OVER (PARTITION BY file_name)"
ORDERED_FILE_WINDOW = "OVER (PARTITION BY file_name ORDER BY start)"

_FIRST_RECORD_PATTERN = r'\A(?:[^"\n]++|"[^"]*+")*+\n'
# An opening quote is valid only at the start of a cell, or after another quote or a byte order mark.
_PLAUSIBLE_QUOTING_PATTERN = r'\A(?:[^"]++|(?<![^,\n"\xBF])"[^"]*+(?:"|\z))*+\z'


def read_record_blocks(
    files: DataFrame, folder: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Split the listed files after unquoted line feeds into blocks with ``start`` and ``content``.

    A file's quoting is valid if and only if it is valid in every block. A clearly malformed file is
    split regardless of quoting; otherwise a stray quote would turn the rest of it into one block.
    """
    slices = with_content(distribute_slices(files, slice_bytes), folder)
    decoded_slices = with_columns_evaluated_once(
        slices, text="decode(content, 'ISO-8859-1')"
    )
    outside_quotes_sql = _slice_scan_sql("")
    inside_quotes_sql = _slice_scan_sql('"')
    slice_stats = checkpoint(
        decoded_slices.selectExpr(
            *files.columns,
            "start",
            """octet_length(text) - octet_length(replace(text, '"')) AS quotes""",
            r"instr(text, '\n') AS line_end",
            f"array({outside_quotes_sql}, {inside_quotes_sql}) AS readings",
        )
    )
    preceding_quotes = f"(sum(quotes) {ORDERED_FILE_WINDOW} - quotes)"
    is_plausible = f"sum(quotes) {FILE_WINDOW} % 2 = 0 AND bool_and(reading.is_plausible) {FILE_WINDOW}"
    blocks = (
        slice_stats.selectExpr("*", f"readings[int({preceding_quotes} % 2)] AS reading")
        .selectExpr("*", f"if({is_plausible}, reading.record_end, line_end) AS skipped")
        .where("start = 0 OR skipped > 0")
        .selectExpr(*files.columns, "if(start = 0, 0, start + skipped) AS start")
        .selectExpr("*", f"coalesce(lead(start) {ORDERED_FILE_WINDOW}, size) AS stop")
    )
    return with_content(
        blocks.repartition(get_shuffle_partitions(files.sparkSession)), folder
    )


def _slice_scan_sql(prefix: str) -> str:
    """Build SQL that scans a slice's ``text`` as if preceded by ``prefix`` (a quote or empty)."""
    text = f"concat('{prefix}', text)"
    return f"""struct(
        length(regexp_extract({text}, r'{_FIRST_RECORD_PATTERN}', 0)) - {len(prefix)} AS record_end,
        {text} RLIKE r'{_PLAUSIBLE_QUOTING_PATTERN}' AS is_plausible
    )"""
