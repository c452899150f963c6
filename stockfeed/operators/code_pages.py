"""Compare how code pages decode the same bytes. Input strings hold one Latin-1 character per byte."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from stockfeed.functions.cells import decoded


def count_non_ascii_values(
    records: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences (``cells``) per column of each value containing a byte above 0x7F."""
    return (
        records.unpivot([], list(columns), "column_name", "value")
        .where("octet_length(value) > length(value)")
        .groupBy(lit(table_name).alias("table_name"), "column_name", "value")
        .agg(count("*").alias("cells"))
    )


def decode_with_encodings(
    value_counts: DataFrame, encodings: Mapping[int, str]
) -> DataFrame:
    """Decode each ``count_non_ascii_values`` row once per code page; undefined bytes become U+FFFD."""
    decoded_structs = ", ".join(
        f"struct({code_page:d} AS code_page, {decoded('value', encoding)} AS decoded)"
        for code_page, encoding in encodings.items()
    )
    return value_counts.selectExpr(
        "table_name",
        "column_name",
        "hex(encode(value, 'ISO-8859-1')) AS raw_hex",
        f"inline(array({decoded_structs}))",
        "cells",
    )
