"""Run SQL statements over the stock tables."""

import re
from collections.abc import Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from stockfeed.sources.tables import Tables

STOCK_TABLES = (
    "branch_stock",
    "styles",
    "lookups",
    "barcodes",
    "attribute_codes",
    "listed_styles",
)

# Match quoted text and comments so that semicolons inside them are ignored.
_COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED_PATTERN = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?:[;\s]|{_COMMENT_PATTERN})*\Z",
    re.DOTALL,
)


def run_parameterized_query(
    tables: Tables,
    statement: str,
    params: Sequence = (),
    table_names: Sequence[str] = STOCK_TABLES,
) -> DataFrame:
    """Run a Spark SQL query over ``table_names``, binding ``params`` to its ``?`` placeholders.

    Parameters are bound as literals after parsing, so they cannot inject SQL. Table names are
    scoped to this query and do not affect session views. A trailing semicolon and comments are
    allowed. Raises on invalid SQL and on anything other than a single query, such as DESCRIBE.
    """
    tables.require(*table_names)
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in table_names)
    query = (
        _TRAILING_SEMICOLON_PATTERN.sub(r"\1", statement)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    frames = {name: getattr(tables, name) for name in table_names}
    try:
        return tables.spark.sql(
            f"WITH {ctes} (\n{query}\n)", args=list(params), **frames
        )
    except ParseException as error:
        error.add_note(
            "Only a single query is taken: SELECT, WITH, VALUES, FROM or TABLE."
        )
        raise
