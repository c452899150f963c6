"""Figures for each column of some tables, by which a copy can be checked against its source."""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockfeed.session import estimate_task_count
from stockfeed.sources.tables import to_ddl

ROWS_PER_TASK = 500_000

# A cell goes into the column for its type, so that one aggregate serves all tables.
_VALUE_COLUMN_TYPES = {
    "text": "string",
    "whole": "bigint",
    "amount": "decimal(18,2)",
    "day": "date",
}
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "int": "whole",
    "bigint": "whole",
    "decimal": "amount",
    "date": "day",
}


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows, nulls, distinct values, least and greatest value and any sum of every column."""
    cells = reduce(
        DataFrame.union,
        (_count_column_values(name, rows) for name, rows in tables.items()),
    )
    column = ["table_name", "column_name"]
    size = reduce(DataFrame.union, (rows.select() for rows in tables.values())).count()
    tasks = estimate_task_count(cells.sparkSession, size, ROWS_PER_TASK)
    dealt = cells.repartition(tasks, *column, *_VALUE_COLUMN_TYPES)
    values = dealt.groupBy(*column, *_VALUE_COLUMN_TYPES).agg(
        F.sum("rows").alias("rows")
    )

    def as_text(template: str) -> str:
        return f"coalesce({', '.join(f'string({template.format(cell)})' for cell in _VALUE_COLUMN_TYPES)})"

    number = "coalesce(CAST(whole AS decimal(21,2)), amount)"
    return values.groupBy(*column).agg(
        expr("sum(rows) AS row_count"),
        expr(f"sum(if({as_text('{}')} IS NULL, rows, 0)) AS null_count"),
        expr(f"count({as_text('{}')}) AS distinct_count"),
        expr(f"{as_text('min({})')} AS min_value"),
        expr(f"{as_text('max({})')} AS max_value"),
        expr(f"sum({number} * CAST(rows AS decimal(16,0))) AS total"),
    )


def _count_column_values(name: str, rows: DataFrame) -> DataFrame:
    """The values of each column with their ``rows``, counted batch by batch.

    That shrinks common values before the shuffle, yet no task holds all those of a unique column.
    Each column also has a null of no weight, so that an empty table shows.
    """
    own = {
        column: _VALUE_COLUMN_BY_TYPE[kind.partition("(")[0]]
        for column, kind in rows.dtypes
    }
    types = StructType.fromDDL(
        f"column_name string, rows bigint, {to_ddl(_VALUE_COLUMN_TYPES)}"
    )
    schema = to_arrow_schema(types)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column, cell in own.items():
                values, counts = batch[column].value_counts().flatten()
                nulls = {
                    field.name: pa.nulls(len(values), field.type) for field in schema
                }
                names = pa.repeat(pa.scalar(column, pa.string()), len(values))
                filled = nulls | {"column_name": names, "rows": counts, cell: values}
                yield pa.record_batch(list(filled.values()), schema=schema)

    typed = rows.selectExpr(
        *(f"CAST({x} AS {_VALUE_COLUMN_TYPES[own[x]]}) AS {x}" for x in own)
    )
    blank = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(own))).alias("column_name"), lit(0).alias("rows")
    )
    cells = typed.mapInArrow(count, types).unionByName(blank, allowMissingColumns=True)
    return cells.withColumn("table_name", lit(name))
